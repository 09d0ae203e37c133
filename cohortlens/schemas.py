"""Declared schemas of the input tables and the fixed class list."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve demographic classes in sorted (code point) order; the class index is the position.
CLASSES = ["F23-", "F24-26", "F27-28", "F29-32", "F33-42", "F43+",
           "M22-", "M23-26", "M27-28", "M29-31", "M32-38", "M39+"]

# Column names used for class probabilities in prediction tables, in class order.
CLASS_COLUMNS = ["f23_minus", "f24_26", "f27_28", "f29_32", "f33_42", "f43_plus",
                 "m22_minus", "m23_26", "m27_28", "m29_31", "m32_38", "m39_plus"]

PHONES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("phone_brand", T.StringType()),
    T.StructField("device_model", T.StringType()),
])

DEVICE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("is_installed", T.ByteType()),
    T.StructField("is_active", T.ByteType()),
])

APP_LABELS = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("label_id", T.IntegerType()),
])

LABEL_CATEGORIES = T.StructType([
    T.StructField("label_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

TRAIN = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("group", T.StringType()),
])

TEST = T.StructType([T.StructField("device_id", T.StringType())])

TIMEZONE_OFFSETS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("offset", T.IntegerType()),
])

_POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

TIMEZONE_POLYGONS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("polygon_id", T.LongType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(_POINT))),
])

MODEL_PREDICTIONS = T.StructType(
    [T.StructField("run_name", T.StringType()), T.StructField("device_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in CLASS_COLUMNS]
)

TABLES: dict[str, T.StructType] = {
    "phone_brand_device_model": PHONES,
    "device_events": DEVICE_EVENTS,
    "app_events": APP_EVENTS,
    "app_labels": APP_LABELS,
    "label_categories": LABEL_CATEGORIES,
    "gender_age_train": TRAIN,
    "gender_age_test": TEST,
    "timezone_offsets": TIMEZONE_OFFSETS,
    "timezone_polygons": TIMEZONE_POLYGONS,
    "model_predictions": MODEL_PREDICTIONS,
}

# Declared text widths (in characters) of the raw load; flags must be 0 or 1 and
# label_id / age must fit a 32-bit integer.
TEXT_WIDTHS = {
    "device_id": 40, "phone_brand": 40, "device_model": 40, "app_id": 40,
    "category": 80, "gender": 1, "group": 10,
}
FLAG_COLUMNS = ("is_installed", "is_active")
INT32_COLUMNS = ("label_id", "age")

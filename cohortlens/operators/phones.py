"""Phone table operators: first row per device, integer codes and phone tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.tokens import brand_model_cross, token
from cohortlens.operators.indexing import sorted_index


def first_phone_per_device(phones: DataFrame) -> DataFrame:
    """One row per device: brand and model of its first row in stored order.

    ``phones`` carries ``_file`` and ``_row`` (see ``with_stored_order``). ``min_by`` runs as a
    partial aggregate, so a device with many rows costs one row per task before the shuffle.
    """
    order = F.struct("_file", "_row")
    first = F.min_by(F.struct("phone_brand", "device_model"), order)
    return phones.groupBy("device_id").agg(first.alias("_p")).select(
        "device_id", F.col("_p.phone_brand").alias("phone_brand"),
        F.col("_p.device_model").alias("device_model"))


def value_codes(df: DataFrame, column: str) -> DataFrame:
    """``(value, code)``: distinct non-null values numbered 0.. in code-point order."""
    vals = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return sorted_index(vals, ["value"], "code")


def phone_dictionaries(first_phones: DataFrame) -> DataFrame:
    """Codes of brands and of models of the deduplicated phones, as ``(kind, value, code)``."""
    out = None
    for kind in ("phone_brand", "device_model"):
        part = value_codes(first_phones, kind).select(F.lit(kind).alias("kind"), "value", "code")
        out = part if out is None else out.unionByName(part)
    return out


def encode_phones(first_phones: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace brand and model by their codes (null when missing)."""
    out = first_phones
    for kind in ("phone_brand", "device_model"):
        codes = dictionaries.where(F.col("kind") == kind).select(
            F.col("value").alias(kind), F.col("code").alias(f"_{kind}_code"))
        out = out.join(codes, kind, "left").drop(kind).withColumnRenamed(f"_{kind}_code", kind)
    return out.select("device_id", "phone_brand", "device_model")


def phone_cross_tokens(devices: DataFrame, first_phones: DataFrame, sep: str = "") -> DataFrame:
    """Brand, model and brand-model cross tokens of each device (``nan`` when missing)."""
    joined = devices.join(first_phones, "device_id", "left")
    return joined.select(
        "device_id",
        token("phone_brand", "phone_brand").alias("brand_token"),
        token("device_model", "device_model").alias("model_token"),
        token("concated", brand_model_cross("phone_brand", "device_model", sep)).alias("cross_token"))

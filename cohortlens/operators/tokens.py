"""Sparse token features: ``(device_id, feature, value)`` rows and their vocabulary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ids import pack_ids, packed_keys, same_packed, unpack_ids
from cohortlens.functions.tokens import token
from cohortlens.operators.events import fully_recorded
from cohortlens.operators.indexing import sorted_index
from cohortlens.operators.labels import app_label_pairs

TOKEN_COLUMNS = ["device_id", "feature", "value"]
# A vocabulary has a row per feature; above this it is not broadcast.
MAX_BROADCAST_FEATURES = 1_000_000


def _packed_device_apps(events: DataFrame, app_events: DataFrame) -> DataFrame:
    """The rows of :func:`device_apps` with packed ids.

    The inner join with app_events already requires an app row, so no separate semi join is
    needed; the distinct runs partially before its shuffle.
    """
    ev = pack_ids(fully_recorded(events).select("event_id", "device_id"), "device_id")
    return ev.join(pack_ids(app_events.select("event_id", "app_id"), "app_id"), "event_id").select(
        *packed_keys("device_id", "app_id")).distinct()


def _packed_device_labels(dev_apps: DataFrame, app_labels: DataFrame) -> DataFrame:
    """``(device_id, label_id)`` from and with packed ids.

    Keys are compared null-safely: otherwise Spark would filter ``dev_apps`` for this join alone, and compute it
    a second time where its other rows are needed as well.
    """
    pairs = pack_ids(app_label_pairs(app_labels).where(F.col("app_id").isNotNull()), "app_id")
    return dev_apps.join(pairs, same_packed(dev_apps, pairs, "app_id")).select(*packed_keys("device_id"), "label_id").distinct()


def device_apps(events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Distinct ``(device_id, app_id)`` over fully recorded events that have apps."""
    return unpack_ids(_packed_device_apps(events, app_events), "device_id", "app_id")


def device_labels(dev_apps: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Distinct ``(device_id, label_id)`` of the labels of each device's apps."""
    return unpack_ids(_packed_device_labels(pack_ids(dev_apps, "device_id", "app_id"), app_labels), "device_id")


def phone_tokens(devices: DataFrame, first_phones: DataFrame) -> DataFrame:
    """``phone_brand:`` and ``device_model:`` tokens of each device (``nan`` when missing)."""
    j = devices.select("device_id").join(first_phones, "device_id", "left")
    arr = F.array(token("phone_brand", "phone_brand"), token("device_model", "device_model"))
    return j.select("device_id", F.explode(arr).alias("feature"), F.lit(1.0).alias("value"))


def as_tokens(df: DataFrame, namespace: str, column: str) -> DataFrame:
    return df.select("device_id", token(namespace, column).alias("feature"), F.lit(1.0).alias("value"))


def stack_tokens(*families: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f.select(*TOKEN_COLUMNS) for f in families])


def token_features(devices: DataFrame, first_phones: DataFrame, events: DataFrame,
                   app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Brand, model, app and label tokens, one row per distinct ``(device_id, feature)``.

    The families have disjoint prefixes and each is distinct already, so their union is
    distinct without another shuffle.
    """
    apps = _packed_device_apps(events, app_events)
    labels = unpack_ids(_packed_device_labels(apps, app_labels), "device_id")
    apps = unpack_ids(apps, "device_id", "app_id")
    return stack_tokens(phone_tokens(devices, first_phones),
                        as_tokens(apps, "app_id", "app_id"),
                        as_tokens(labels, "label_id", "label_id"))


def feature_vocabulary(tokens: DataFrame) -> DataFrame:
    """``(feature, idx, devices)``: features in code-point order with their device counts."""
    counts = tokens.groupBy("feature").agg(F.count_distinct("device_id").alias("devices"))
    return sorted_index(counts, ["feature"], "idx").select("feature", "idx", "devices")


def token_cells(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sparse matrix entries ``(device_id, idx, value)``, summing repeated cells."""
    vocabulary = vocabulary.select("feature", "idx")
    if vocabulary.count() <= MAX_BROADCAST_FEATURES:
        vocabulary = F.broadcast(vocabulary)
    numbered = pack_ids(tokens.join(vocabulary, "feature"), "device_id")
    summed = numbered.groupBy(*packed_keys("device_id"), "idx").agg(F.sum("value").alias("value"))
    return unpack_ids(summed, "device_id").select("device_id", "idx", "value")


def prune_features(tokens: DataFrame, train: DataFrame, test: DataFrame, min_support: int = 1) -> DataFrame:
    """The token rows of features that at least ``min_support`` train and as many test devices have.

    Rows of devices in neither list stay as well, as long as their feature does.
    """
    def listed(devices: DataFrame, flag: str) -> DataFrame:
        return devices.select("device_id", F.lit(True).alias(flag)).distinct()

    marked = tokens.join(listed(train, "_train"), "device_id", "left").join(listed(test, "_test"), "device_id", "left")
    kept = marked.groupBy("feature").agg(F.count("_train").alias("a"), F.count("_test").alias("b")).where(
        (F.col("a") >= min_support) & (F.col("b") >= min_support))
    return tokens.join(kept.select("feature"), "feature", "left_semi").select("device_id", "feature", "value")


def feature_shift(tokens: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """How much more common each feature is among train devices than among test devices.

    ``z`` compares the shares of devices with the feature, in standard errors under equal shares. It is null if
    every listed device has the feature, or if a list is empty. Features of other devices alone are left out.
    """
    lists = train.select("device_id", F.lit(True).alias("in_train")).unionByName(
        test.select("device_id", F.lit(False).alias("in_train"))).dropna().distinct()
    sizes = {r.in_train: r["count"] for r in lists.groupBy("in_train").count().collect()}
    n, m = sizes.get(True, 0), sizes.get(False, 0)
    counts = tokens.select("device_id", "feature").join(lists, "device_id").groupBy("feature").agg(
        F.count_if("in_train").alias("train_devices"), F.count_if(~F.col("in_train")).alias("test_devices"))
    z = F.lit(None).cast("double")
    if n and m:
        a, b = F.col("train_devices"), F.col("test_devices")
        share = (a + b) / (n + m)
        z = F.when(a + b < n + m, (a / n - b / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m)))
    return counts.withColumn("z", z)

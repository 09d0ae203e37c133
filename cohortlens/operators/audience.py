"""Expected audience of each app: labelled devices as they are, all others by their predicted classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ids import pack_ids, packed_keys, same_packed, unpack_ids
from cohortlens.functions.targets import class_index
from cohortlens.operators.events import event_devices
from cohortlens.schemas import CLASS_COLUMNS, CLASSES


def class_expectations(train: DataFrame, predictions: DataFrame) -> DataFrame:
    """``(device_id, label, p)``: the class shares each device counts with; label is null for unlabelled ones."""
    labels = train.select("device_id", class_index("group").alias("label")).dropDuplicates(["device_id"])
    means = predictions.distinct().groupBy("device_id").agg(F.array(*[F.avg(c) for c in CLASS_COLUMNS]).alias("_mean"))
    own = F.array(*[(F.col("label") == i).cast("double") for i in range(len(CLASSES))])
    return labels.withColumn("_known", F.lit(True)).join(means, "device_id", "full").select(
        "device_id", "label", F.when(F.col("_known"), F.when(F.col("label").isNotNull(), own)).otherwise(F.col("_mean")).alias("p")
    ).where(F.col("p").isNotNull())


def app_audience(app_events: DataFrame, events: DataFrame, train: DataFrame, predictions: DataFrame) -> DataFrame:
    """Labelled and expected devices per app and class, with the class's share of the app's devices.

    Each app and device is one pair before the classes are joined. The sums of an app are formed in every task
    first, so the app that most devices have costs one row per task.
    """
    owners = pack_ids(event_devices(events).where(F.col("device_id").isNotNull()), "device_id")
    pairs = pack_ids(app_events.select("event_id", "app_id"), "app_id").join(owners, "event_id").select(
        *packed_keys("app_id", "device_id")).distinct()
    expected = pack_ids(class_expectations(train, predictions), "device_id")
    n = range(len(CLASSES))
    sums = pairs.join(expected, same_packed(pairs, expected, "device_id")).groupBy(*packed_keys("app_id")).agg(
        *[F.count_if(F.col("label") == i).alias(f"n{i}") for i in n], *[F.sum(F.col("p")[i]).alias(f"p{i}") for i in n])
    total = sum((F.col(f"p{i}") for i in n), F.lit(0.0))
    rows = [F.struct(F.lit(c).alias("group"), F.col(f"n{i}").alias("labelled_devices"), F.col(f"p{i}").alias("expected_devices"),
                     F.when(total > 0, F.col(f"p{i}") / total).alias("share")) for i, c in enumerate(CLASSES)]
    return unpack_ids(sums, "app_id").select("app_id", F.inline(F.array(*rows)))

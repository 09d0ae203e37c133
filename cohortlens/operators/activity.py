"""Per-device activity: event count, mean location and hour-of-day histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ids import pack_ids, packed_keys, unpack_ids
from cohortlens.functions.time import hour_counts
from cohortlens.operators.events import distinct_events


def device_event_stats(events: DataFrame) -> DataFrame:
    """``(device_id, counts, mean_longitude, mean_latitude, hours)`` over distinct events.

    One aggregate computes all statistics; its partial stage runs before the shuffle, so a
    device holding a large share of the events costs one row per task, not a hot partition.
    Means skip null coordinates and are null when a device has none.
    """
    number, text = packed_keys("device_id")
    once = distinct_events(pack_ids(events, "device_id")).where(F.col(number).isNotNull() | F.col(text).isNotNull())
    stats = once.groupBy(number, text).agg(
        F.count(F.lit(1)).alias("counts"),
        F.avg("longitude").alias("mean_longitude"),
        F.avg("latitude").alias("mean_latitude"),
        hour_counts("timestamp").alias("hours"),
    )
    return unpack_ids(stats, "device_id")


def listed_devices(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct devices of the train and test lists, with ``is_train``."""
    t = train.select("device_id", F.lit(True).alias("is_train"))
    s = test.select("device_id", F.lit(False).alias("is_train"))
    return t.unionByName(s).groupBy("device_id").agg(F.max("is_train").alias("is_train"))


def device_activity(devices: DataFrame, events: DataFrame, missing: float = -1) -> DataFrame:
    """Activity of each listed device; a device without events gets ``missing`` everywhere."""
    stats = device_event_stats(events)
    j = devices.select("device_id").join(stats, "device_id", "left")
    m = F.lit(missing)
    return j.select(
        "device_id",
        F.coalesce("counts", m.cast("bigint")).alias("counts"),
        F.coalesce("mean_longitude", m.cast("double")).alias("mean_longitude"),
        F.coalesce("mean_latitude", m.cast("double")).alias("mean_latitude"),
        F.coalesce("hours", F.array_repeat(m.cast("bigint"), 24)).alias("hours"),
    )


def hour_vector(events: DataFrame) -> DataFrame:
    """24-slot hour-of-day event counts of every device that has events."""
    return device_event_stats(events).select("device_id", "hours")

"""Incremental token table: merge the app and label tokens of new events by key.

The table holds distinct ``(device_id, feature, value = 1.0)`` rows, split into hash buckets
by device. A batch of events (with their app events) adds the tokens of its complete events;
merging by ``(device_id, feature)`` makes re-merging a batch a no-op, and the result does
not depend on how the events were cut into batches or in which order they came. A merge log
records the event range of every merged batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.tokens import TOKEN_COLUMNS, as_tokens, device_apps, device_labels, phone_tokens
from cohortlens.streaming.upsert import BUCKET, read_keyed, upsert, write_batch

KEYS = ["device_id", "feature"]


def start_table(path: str, devices: DataFrame, first_phones: DataFrame) -> None:
    """Create (or reset) the table with the phone tokens of the listed devices."""
    rows = phone_tokens(devices, first_phones)
    upsert(rows, os.path.join(path, "tokens"), KEYS, bucket_keys=["device_id"])


def batch_tokens(events: DataFrame, app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """App and label tokens of the complete events of one batch."""
    apps = device_apps(events, app_events)
    return as_tokens(apps, "app_id", "app_id").unionByName(
        as_tokens(device_labels(apps, app_labels), "label_id", "label_id"))


def merge_batch(path: str, events: DataFrame, app_events: DataFrame, app_labels: DataFrame,
                lo: int, hi: int) -> None:
    """Merge the events with ``lo <= event_id < hi`` (and their app events) into the table."""
    in_range = (F.col("event_id") >= F.lit(lo)) & (F.col("event_id") < F.lit(hi))
    new = batch_tokens(events.where(in_range), app_events.where(in_range), app_labels)
    upsert(new, os.path.join(path, "tokens"), KEYS, bucket_keys=["device_id"])
    log = new.sparkSession.createDataFrame([(lo, hi)], "lo bigint, hi bigint").withColumn(
        "merged_at", F.current_timestamp())
    # One log folder per range: merging the same range again replaces its entry.
    write_batch(log, os.path.join(path, "merge_log"), abs(hash((lo, hi))) % (2 ** 31))


def event_ranges(events: DataFrame, pieces: int) -> list[tuple[int, int]]:
    """Half-open event-id ranges that cover every event, cut near equal-count quantiles; none without events."""
    qs = [i / pieces for i in range(1, pieces)]
    cuts = sorted(set(int(v) for v in events.approxQuantile("event_id", qs, 0.001)))
    lo_hi = events.agg(F.min("event_id"), F.max("event_id")).first()
    if lo_hi[0] is None:
        return []
    bounds = [lo_hi[0]] + [c for c in cuts if lo_hi[0] < c <= lo_hi[1]] + [lo_hi[1] + 1]
    return list(zip(bounds[:-1], bounds[1:]))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    df = read_keyed(spark, os.path.join(path, "tokens"))
    return df.drop(BUCKET).select(*TOKEN_COLUMNS)


def merged_ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "merge_log")).select("lo", "hi", "merged_at")

"""Event-level operators: dedup, filters, orphans and per-event lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import hour_start

EVENT_COLUMNS = ["event_id", "device_id", "timestamp", "longitude", "latitude"]
APP_EVENT_COLUMNS = ["event_id", "app_id", "is_installed", "is_active"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id. Rows sharing an event_id are exact copies, so any one is kept."""
    return events.dropDuplicates(["event_id"])


def event_devices(events: DataFrame) -> DataFrame:
    """``(event_id, device_id)`` once per event; device_id may be null."""
    return events.select("event_id", "device_id").dropDuplicates(["event_id"])


def active_app_events(app_events: DataFrame) -> DataFrame:
    """App events whose app was in active use (``is_active = 1``); repeats stay."""
    return app_events.where(F.col("is_active") == 1)


def fully_recorded(events: DataFrame) -> DataFrame:
    """Events with device, time and both coordinates present."""
    return events.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def complete_events(events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Distinct, fully recorded events that have at least one app_events row."""
    seen = app_events.select("event_id")
    return distinct_events(fully_recorded(events)).join(seen, "event_id", "left_semi")


def app_event_devices(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """Every app_events row with the device of its event (null for orphans)."""
    return app_events.join(event_devices(events), "event_id", "left").select(
        *APP_EVENT_COLUMNS, "device_id")


def orphan_app_events(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """App event ids missing from the event log, with their row and app counts."""
    orphans = app_events.join(events.select("event_id"), "event_id", "left_anti")
    return orphans.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("app_id").alias("apps"))


DEFAULT_SPAN = (dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 8))


def split_by_span(events: DataFrame, start: dt.datetime = DEFAULT_SPAN[0],
                  end: dt.datetime = DEFAULT_SPAN[1]) -> tuple[DataFrame, DataFrame]:
    """Distinct events inside ``[start, end)`` and, separately, the misdated ones."""
    once = distinct_events(events).select(*EVENT_COLUMNS)
    ts = F.col("timestamp")
    inside = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    return once.where(inside), once.where(~inside | ts.isNull())


def device_event_history(events: DataFrame, app_events: DataFrame, device_id: str) -> DataFrame:
    """All events of one device with the sorted distinct apps (and active apps) seen at each."""
    mine = distinct_events(events.where(F.col("device_id") == F.lit(device_id)))
    apps = (app_events.join(mine.select("event_id"), "event_id", "left_semi")
            .groupBy("event_id").agg(
                F.array_sort(F.collect_set("app_id")).alias("apps"),
                F.array_sort(F.collect_set(F.when(F.col("is_active") == 1, F.col("app_id"))))
                .alias("active_apps")))
    empty = F.array().cast("array<string>")
    return mine.join(apps, "event_id", "left").select(
        "event_id", "timestamp", "longitude", "latitude",
        F.coalesce("apps", empty).alias("apps"),
        F.coalesce("active_apps", empty).alias("active_apps"))


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Distinct events and devices per calendar hour of the stored timestamp."""
    once = distinct_events(events)
    return (once.groupBy(hour_start(F.col("timestamp")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")))

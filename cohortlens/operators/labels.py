"""App-label operators: label joins, label presence per event and label sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ids import pack_ids, packed_keys, same_packed, unpack_ids
from cohortlens.functions.tokens import token
from cohortlens.operators.events import APP_EVENT_COLUMNS, active_app_events, event_devices


def app_label_pairs(app_labels: DataFrame) -> DataFrame:
    """Distinct ``(app_id, label_id)`` with a non-null label."""
    return app_labels.where(F.col("label_id").isNotNull()).select("app_id", "label_id").distinct()


def label_app_events(app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Each app event once per distinct label of its app; unlabelled apps keep a null label."""
    return app_events.join(app_label_pairs(app_labels), "app_id", "left").select(
        *APP_EVENT_COLUMNS, "label_id")


def event_label_presence(app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Distinct ``(event_id, label_id)`` of labels carried by an actively used app.

    App events are spread by event before each becomes one row per label. A task then holds only the labels of its
    share of the events, and that share shrinks with ``spark.sql.shuffle.partitions``.
    """
    parts = int(app_events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    active = pack_ids(active_app_events(app_events).select("event_id", "app_id"), "app_id").repartition(parts, "event_id")
    pairs = pack_ids(app_label_pairs(app_labels).where(F.col("app_id").isNotNull()), "app_id")
    return active.join(pairs, same_packed(active, pairs, "app_id")).select("event_id", "label_id").distinct()


def device_label_activity(events: DataFrame, app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Per device and label, the distinct events with an active app of that label."""
    devices = event_devices(events).where(F.col("device_id").isNotNull())
    counts = (event_label_presence(app_events, app_labels).join(pack_ids(devices, "device_id"), "event_id")
              .groupBy(*packed_keys("device_id"), "label_id").agg(F.count(F.lit(1)).alias("events")))
    return unpack_ids(counts, "device_id").select("device_id", "label_id", "events")


def app_label_sets(app_labels: DataFrame) -> DataFrame:
    """Sorted distinct ``label_id:N`` tokens per app (empty when all its labels are null)."""
    t = F.when(F.col("label_id").isNotNull(), token("label_id", "label_id"))
    return app_labels.groupBy("app_id").agg(F.array_sort(F.collect_set(t)).alias("labels"))


def event_app_sets(app_events: DataFrame) -> DataFrame:
    """Sorted distinct ``app_id:X`` tokens per event, whatever the flags."""
    return app_events.groupBy("event_id").agg(
        F.array_sort(F.collect_set(token("app_id", "app_id"))).alias("apps"))


def event_label_sets(app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Per event, the sorted union of the label tokens of all its apps."""
    joined = app_events.select("event_id", "app_id").join(app_label_pairs(app_labels), "app_id", "left")
    t = F.when(F.col("label_id").isNotNull(), token("label_id", "label_id"))
    return joined.groupBy("event_id").agg(F.array_sort(F.collect_set(t)).alias("labels"))


def clean_categories(label_categories: DataFrame) -> DataFrame:
    """Delete every comma and double quote from category names; nothing else changes."""
    return label_categories.select(
        "label_id", F.regexp_replace("category", '[,"]', "").alias("category"))

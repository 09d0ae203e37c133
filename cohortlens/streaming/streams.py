"""The streaming jobs. Each runs its queries until the available input is consumed.

Every query keeps its progress and state under ``checkpoint``; running a job again with
the same checkpoint resumes after the last finished micro-batch, and the keyed upserts make
a replayed batch harmless. Without a watermark the dedup state keeps every key, which is
what "late rows, however late, still count once" requires; the state lives in RocksDB.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.ids import pack_ids, packed_keys, unpack_ids
from cohortlens.functions.time import hour_start
from cohortlens.functions.time import hour_counts
from cohortlens.operators.events import EVENT_COLUMNS, distinct_events
from cohortlens.operators.localize import NO_ZONE, with_local_hour
from cohortlens.operators.spatial import with_zone
from cohortlens.session import checkpoint_root
from cohortlens.sources.load import problems, typed
from cohortlens.streaming.sources import app_event_stream, event_stream, use_rocksdb_state
from cohortlens.streaming.upsert import BUCKET, read_batches, read_keyed, upsert, write_batch


def _start(df: DataFrame, name: str, checkpoint: str, handle, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .foreachBatch(handle).trigger(availableNow=True).start())


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table a stream keeps; without rows, but with the columns of ``like``, if nothing ever arrived."""
    df = read_keyed(spark, path)
    return spark.createDataFrame([], like.schema) if df is None else df.drop(BUCKET)


# ---- per-device activity --------------------------------------------------------------------

def stream_device_activity(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Counts, mean location and hour counts per device, upserted by ``device_id``."""
    use_rocksdb_state(spark)
    once = event_stream(spark, source, max_files).dropDuplicates(["event_id"])
    agg = once.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("counts"), F.avg("longitude").alias("mean_longitude"),
        F.avg("latitude").alias("mean_latitude"), hour_counts("timestamp").alias("hours"))
    table = os.path.join(out, "device_activity")
    _await(_start(agg, "device_activity", checkpoint, lambda b, _: upsert(b, table, ["device_id"])))
    return _read(spark, table, agg)


# ---- hourly volume --------------------------------------------------------------------------

def stream_hourly_volume(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Distinct events and devices per event-time hour; late rows update their own hour.

    Two queries share the source: one dedups events, one dedups (hour, device) pairs. Each
    keeps an exact count per hour, and the hour tables are joined at the end (one row per
    hour, so the join is small).
    """
    use_rocksdb_state(spark)
    hour = hour_start(F.col("timestamp")).alias("window_start")
    ev = event_stream(spark, source, max_files)
    events = (ev.dropDuplicates(["event_id"]).groupBy(hour).agg(F.count(F.lit(1)).alias("events")))
    devices = (ev.where(F.col("device_id").isNotNull()).select(hour, "device_id").dropDuplicates()
               .groupBy("window_start").agg(F.count(F.lit(1)).alias("devices")))
    t_ev, t_dev = os.path.join(out, "events_by_hour"), os.path.join(out, "devices_by_hour")
    _await(_start(events, "events_by_hour", checkpoint, lambda b, _: upsert(b, t_ev, ["window_start"], 8)),
           _start(devices, "devices_by_hour", checkpoint, lambda b, _: upsert(b, t_dev, ["window_start"], 8)))
    return _read(spark, t_ev, events).join(_read(spark, t_dev, devices), "window_start", "left").select(
        "window_start", "events", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


# ---- device-app pairs -----------------------------------------------------------------------

def stream_device_apps(spark: SparkSession, source: str, events: DataFrame, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Per (device, app): distinct events, distinct active events and first sighting.

    App events stream in and look up their device in the static event log. Each micro-batch merges its
    sightings, one per device, app and event, into a keyed table, which tells repeats from new ones. The pairs
    of the touched buckets are then counted anew and merged by device and app, so a replayed batch changes nothing.
    """
    lookup = pack_ids(distinct_events(events).where(F.col("device_id").isNotNull())
                      .select("event_id", "device_id", "timestamp"), "device_id")
    pair = packed_keys("device_id", "app_id")
    seen_at, pairs_at = os.path.join(out, "sightings"), os.path.join(out, "device_apps")

    def once(rows: DataFrame, *others: str) -> DataFrame:
        return rows.groupBy(*pair, "event_id", *others).agg(F.max("active").alias("active"), F.min("timestamp").alias("timestamp"))

    def merged(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else once(old.unionByName(new), BUCKET)

    def counted(seen: DataFrame) -> DataFrame:
        return unpack_ids(seen.groupBy(*pair).agg(
            F.count(F.lit(1)).alias("events"), F.count_if("active").alias("active_events"),
            F.min("timestamp").alias("first_seen")), "device_id", "app_id")

    def handle(batch: DataFrame, _: int) -> None:
        active = F.coalesce(F.col("is_active") == 1, F.lit(False)).alias("active")
        rows = pack_ids(batch.select("event_id", "app_id", active), "app_id").join(lookup, "event_id")
        touched = upsert(once(rows), seen_at, [*pair, "event_id"], bucket_keys=pair, rebuild=merged)
        seen = read_keyed(batch.sparkSession, seen_at)
        upsert(counted(seen.where(F.col(BUCKET).isin(touched))), pairs_at, ["device_id", "app_id"])

    _await(_start(app_event_stream(spark, source, max_files), "device_apps", checkpoint, handle, mode="append"))
    none = spark.createDataFrame([], "device_id string, app_id string, events bigint, active_events bigint, first_seen timestamp_ntz")
    return _read(spark, pairs_at, none).select(none.columns)


# ---- typed app-event ingest -----------------------------------------------------------------

def stream_app_events_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Typed app events (flags as booleans) and a quarantine of rows with invalid flags.

    Each micro-batch owns one folder in each output, so a replayed batch replaces its own
    rows: every input row lands exactly once, in one of the two tables.
    """
    good_path, bad_path = os.path.join(out, "app_events"), os.path.join(out, "app_events_quarantine")
    checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("_p", F.filter(problems(batch), lambda p: p["column_name"].isin(
            "is_installed", "is_active")))
        # Split once and materialise, so both writes see the same rows.
        checked = marked.checkpoint(eager=True)
        write_batch(typed(checked.where(F.size("_p") == 0).drop("_p")), good_path, batch_id)
        bad = checked.where(F.size("_p") > 0).select(
            "event_id", "app_id", "is_installed", "is_active", F.col("_p")[0]["column_name"].alias("column_name"),
            F.col("_p")[0]["reason"].alias("reason"), F.to_json("_p").alias("problems"))
        write_batch(bad, bad_path, batch_id)

    rows = app_event_stream(spark, source, max_files)
    _await(_start(rows, "app_events_ingest", checkpoint, handle, mode="append"))
    return read_batches(spark, good_path, typed(rows).schema)


# ---- localization ---------------------------------------------------------------------------

def stream_localize_events(spark: SparkSession, source: str, polygons: DataFrame, offsets: DataFrame,
                           out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Localized events, kept equal to the batch localization as events arrive.

    The table is bucketed by device, so all events of a device share a bucket. Each
    micro-batch re-localizes the buckets it touches from their stored events plus its new
    ones: repeats are dropped by ``event_id``, each device's home zone is recomputed, and a
    late event that gives a device its first zone also fills that device's earlier events.
    """
    table = os.path.join(out, "localized_events")

    def rebuild(old: DataFrame | None, new: DataFrame) -> DataFrame:
        fresh = with_zone(new.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS, BUCKET), polygons,
                          out="own_zone")
        if old is not None:
            kept = old.select(*EVENT_COLUMNS, "own_zone", BUCKET)
            fresh = kept.unionByName(fresh.join(kept.select("event_id"), "event_id", "left_anti"))
        having = fresh.where(F.col("own_zone").isNotNull() & F.col("device_id").isNotNull())
        homes = having.groupBy("device_id").agg(F.min(F.struct("event_id", "own_zone"))["own_zone"]
                                                .alias("home_zone"))
        zoned = fresh.join(homes, "device_id", "left").withColumn(
            "timezone", F.coalesce("own_zone", "home_zone", F.lit(NO_ZONE)))
        return with_local_hour(zoned, offsets).select(*EVENT_COLUMNS, "own_zone", "timezone", "local_hour",
                                                      BUCKET)

    def handle(batch: DataFrame, _: int) -> None:
        upsert(batch, table, ["event_id"], bucket_keys=["device_id"], rebuild=rebuild)

    events = event_stream(spark, source, max_files)
    _await(_start(events, "localize_events", checkpoint, handle, mode="append"))
    none = events.select(*EVENT_COLUMNS, F.lit("").alias("timezone"), F.lit(0).alias("local_hour"))
    return _read(spark, table, none).select(*EVENT_COLUMNS, "timezone", "local_hour")

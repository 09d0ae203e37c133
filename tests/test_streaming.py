"""Streams fed in pieces, stopped and restarted, end equal to the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.sources.tables import Tables
from cohortlens.streaming import streams
from cohortlens.operators.activity import device_event_stats
from tests.compare import assert_frames_close
from tests.conftest import data_dir

PIECES = 4


def _split(spark, table_file, folder, first, last):
    """Write pieces ``first..last`` of a table, cut by stored row position, as their own files."""
    df = spark.read.parquet(table_file).withColumn("_row", F.col("_metadata.row_index"))
    n = df.count()
    for i in range(first, last + 1):
        lo, hi = n * i // PIECES, n * (i + 1) // PIECES
        part = df.where((F.col("_row") >= lo) & (F.col("_row") < hi)).drop("_row")
        part.coalesce(1).write.parquet(os.path.join(folder, f"piece-{i:03d}"))


def _feed(spark, base, table, run):
    """Run a stream over the first half, restart it on the same checkpoint, then add the rest.

    The second half also repeats the last piece of the first half under a new name, so the
    stream sees re-sent rows across a restart.
    """
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="stream-")
    src_glob = os.path.join(src, "piece-*")
    file = os.path.join(base, f"{table}.parquet")
    _split(spark, file, src, 0, 1)
    run(src_glob, os.path.join(work, "out"), os.path.join(work, "ck"))
    _split(spark, file, src, 2, PIECES - 1)
    os.rename(os.path.join(src, "piece-001"), os.path.join(src, "piece-001-moved"))
    _split(spark, file, src, 1, 1)
    return run(src_glob, os.path.join(work, "out"), os.path.join(work, "ck"))


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_localize_stream_matches_batch(spark, odd):
    t = Tables(spark, odd)
    got = _feed(spark, odd, "device_events", lambda s, o, c: streams.stream_localize_events(
        spark, s, t.polygons, t.offsets, o, c, max_files=1))
    assert_frames_close(got, jobs.localize_events(spark, odd))


def test_activity_stream_matches_batch(spark, odd):
    got = _feed(spark, odd, "device_events",
                lambda s, o, c: streams.stream_device_activity(spark, s, o, c, max_files=1))
    assert_frames_close(got, device_event_stats(Tables(spark, odd).events))
    assert got.where(F.aggregate("hours", F.lit(0).cast("bigint"), lambda a, x: a + x) != F.col("counts")).count() == 0


def test_hourly_stream_matches_batch(spark, odd):
    got = _feed(spark, odd, "device_events",
                lambda s, o, c: streams.stream_hourly_volume(spark, s, o, c, max_files=1))
    assert_frames_close(got, jobs.hourly_event_volume(spark, odd))


def test_device_apps_stream_matches_batch(spark, odd):
    t = Tables(spark, odd)
    got = _feed(spark, odd, "app_events",
                lambda s, o, c: streams.stream_device_apps(spark, s, t.events, o, c, max_files=1))
    want = jobs.stream_device_apps_upsert(spark, odd)
    assert_frames_close(got, want)


def test_device_apps_stream_keeps_no_second_copy_of_its_sightings(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(odd, "app_events.parquet")
    streams.stream_device_apps(spark, source, Tables(spark, odd).events, f"{work}/out", f"{work}/ck")
    assert not [path for path, _, _ in os.walk(f"{work}/ck") if path.endswith("/state")]


def test_ingest_stream_lands_every_row_once(spark, odd):
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.parquet(os.path.join(odd, "app_events.parquet"))
    # Made-up invalid flags for the test: every 97th event gets is_installed = 5.
    bad = raw.withColumn("is_installed", F.when(F.col("event_id") % 97 == 0, F.lit(5).cast("tinyint"))
                         .otherwise(F.col("is_installed")))
    bad.repartition(3).write.parquet(os.path.join(src, "piece-000"))
    good = streams.stream_app_events_ingest(spark, os.path.join(src, "piece-*"), os.path.join(work, "out"),
                                            os.path.join(work, "ck"), max_files=1)
    quarantined = spark.read.parquet(os.path.join(work, "out", "app_events_quarantine"))
    assert good.count() + quarantined.count() == raw.count()
    assert quarantined.count() == raw.where(F.col("event_id") % 97 == 0).count()
    assert dict(good.dtypes)["is_active"] == "boolean"

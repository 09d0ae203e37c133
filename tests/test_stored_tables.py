"""Hours ignore the session's time zone, and jobs store the tables they return."""

import datetime as dt
import tempfile

from cohortlens import jobs
from cohortlens.operators.events import hourly_event_volume
from tests.conftest import data_dir


def test_hours_are_cut_by_the_stored_clock(spark):
    rows = [(1, "a", dt.datetime(2025, 3, 9, 2, 30, 5, 7), 0.0, 0.0)]  # a time that New York skips
    events = spark.createDataFrame(rows, "event_id long, device_id string, timestamp timestamp_ntz, longitude double, "
                                         "latitude double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r) for r in hourly_event_volume(events).collect()] == [(dt.datetime(2025, 3, 9, 2), 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_event_log_and_quarantine_are_replaced_by_a_rerun(spark):
    dest = tempfile.mkdtemp(prefix="events-")
    clean = jobs.dedup_device_events(spark, data_dir("odd"), dest).count()
    again = jobs.dedup_device_events(spark, data_dir("odd"), dest).count()
    quarantine = spark.read.parquet(f"{dest}/device_events_quarantine.parquet")
    total = spark.read.parquet(f"{data_dir('odd')}/device_events.parquet").select("event_id").distinct().count()
    assert clean == again and clean + quarantine.count() == total

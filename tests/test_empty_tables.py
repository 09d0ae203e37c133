"""Jobs on empty tables give no rows."""

import tempfile

from cohortlens import jobs
from cohortlens.schemas import TABLES


def test_lookups_and_merges_of_an_empty_log(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.device_event_history(spark, folder).collect() == []
    assert jobs.app_audience(spark, folder).collect() == []
    assert jobs.prune_features(spark, folder).collect() == []


def test_streams_and_merges_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.stream_device_activity, jobs.stream_hourly_volume, jobs.stream_device_apps_upsert,
                jobs.stream_app_events_ingest, jobs.stream_localize_events, jobs.merge_new_event_tokens):
        assert job(spark, folder).collect() == []

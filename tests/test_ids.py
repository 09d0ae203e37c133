"""Packed ids: every text comes back as it was, and large shuffles carry ids as numbers."""

import re

import pytest

from cohortlens import jobs
from cohortlens.functions.ids import pack_ids, packed_keys, unpack_ids
from cohortlens.operators import activity, phones, reports, tokens
from cohortlens.sources.tables import Tables
from tests.conftest import data_dir


def test_packed_ids_come_back_and_stay_distinct(spark):
    ids = ["1", "01", "+1", " 1", "1.0", "-0", "0", "", "x", None, "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    packed = pack_ids(spark.createDataFrame([(i,) for i in ids + ids], "id string"), "id").cache()
    assert packed.select(*packed_keys("id")).distinct().count() == len(ids)
    assert sorted(unpack_ids(packed.distinct(), "id").collect(), key=str) == sorted([(i,) for i in ids], key=str)
    assert packed.where("id is not null").distinct().count() == 4


def test_apps_and_labels_share_one_join_of_the_logs(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = tokens.token_features(activity.listed_devices(t.train, t.test), phones.first_phone_per_device(t.phones),
                                 t.events, t.app_events, t.app_labels)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReadSchema: struct<event_id:bigint,app_id:string>") == 1


def _exchange_keys(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


@pytest.mark.parametrize("name", ["app_reach", "app_audience"])
def test_app_reports_shuffle_packed_ids(spark, name):
    assert any("_app_id_text" in keys for keys in _exchange_keys(getattr(jobs, name)(spark, data_dir("sf0.001"))))


def test_matrix_cells_are_summed_by_feature_number(spark):
    rows = spark.createDataFrame([("5", "a", 1.0), ("5", "a", 2.0), ("x", "b", 1.0), ("x", "c", 1.0)],
                                 "device_id string, feature string, value double")
    cells = tokens.token_cells(rows, spark.createDataFrame([("a", 0), ("b", 1)], "feature string, idx int"))
    assert sorted(cells.collect()) == [("5", 0, 3.0), ("x", 1, 1.0)]
    assert set(_exchange_keys(cells)) == {"device_id, _device_id_text, idx"}


def test_label_activity_spreads_event_labels_once(spark):
    keys = _exchange_keys(jobs.device_label_activity(spark, data_dir("sf0.001")))
    assert "event_id, label_id" not in keys and "device_id, _device_id_text, label_id" in keys


def test_label_presence_spreads_app_events_before_their_labels(spark):
    keys = _exchange_keys(jobs.event_label_presence(spark, data_dir("sf0.001")))
    assert "event_id" in keys and "event_id, label_id" not in keys


def test_device_profile_counts_label_events_without_their_ids(spark):
    keys = _exchange_keys(jobs.device_profile(spark, data_dir("sf0.001")))
    assert "device_id, _device_id_text, label_id" in keys
    assert not [k for k in keys if "label_id" in k and "event_id" in k]


def test_quality_report_counts_packed_rows(spark):
    rows = spark.createDataFrame([(1, "7"), (1, "7"), (1, "07"), (None, None), (None, None)], "event_id long, app_id string")
    found = {r["check"]: r["count"] for r in reports._profile("t", rows).collect()}
    assert found == {"rows": 5, "repeated_rows": 2, "null_event_id": 2, "null_app_id": 2}
    assert any("_app_id_text" in keys for keys in _exchange_keys(reports._profile("t", rows)))
    assert {r["count"] for r in reports._profile("t", rows.limit(0)).collect()} == {0}

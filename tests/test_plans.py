"""Physical plans of the relational jobs: no Cartesian products, no Python rows, pushed filters."""

import pytest

from cohortlens import jobs
from tests.conftest import data_dir

RELATIONAL = ["active_app_events", "complete_events", "app_event_devices", "orphan_app_events",
              "dedup_device_events", "hourly_event_volume", "label_app_events", "event_label_presence",
              "device_label_activity", "event_label_sets", "first_phone_per_device", "device_activity",
              "device_apps", "device_labels", "token_features", "locate_timezone", "localize_events",
              "device_home_zone", "wide_features", "app_reach", "label_reach", "brand_group_mix",
              "device_coverage", "device_profile", "data_quality_report", "validate_submissions",
              "approx_app_reach", "approx_top_apps", "approx_events_per_device_quantiles", "blend_predictions",
              "anova_scores"]
BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_plan_has_no_cartesian_product_or_python_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [b for b in BANNED if b in plan], plan


def test_active_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.active_app_events(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,1)]" in plan
    hist = _plan(jobs.device_activity(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<device_id:string>" in hist  # the lists read only their id column

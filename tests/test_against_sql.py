"""Each job equals its reference SQL on the sf0.01 tables and on the odd tables."""

import pytest

from cohortlens import jobs
from cohortlens.ml import metrics_sql, predictions_sql, prepare_sql
from cohortlens.operators import (activity_sql, audience_sql, events_sql, labels_sql, localize_sql, phones_sql, reports_sql,
                                  spatial_sql, tokens_sql, wide_sql)
from cohortlens.sources import load_sql
from cohortlens.streaming import streams_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "active_app_events": events_sql.ACTIVE_APP_EVENTS,
    "complete_events": events_sql.COMPLETE_EVENTS,
    "device_event_history": events_sql.DEVICE_EVENT_HISTORY,
    "app_event_devices": events_sql.APP_EVENT_DEVICES,
    "orphan_app_events": events_sql.ORPHAN_APP_EVENTS,
    "dedup_device_events": events_sql.DEDUP_DEVICE_EVENTS,
    "hourly_event_volume": events_sql.HOURLY_EVENT_VOLUME,
    "clean_label_categories": labels_sql.CLEAN_LABEL_CATEGORIES,
    "label_app_events": labels_sql.LABEL_APP_EVENTS,
    "event_label_presence": labels_sql.EVENT_LABEL_PRESENCE,
    "device_label_activity": labels_sql.DEVICE_LABEL_ACTIVITY,
    "app_label_sets": labels_sql.APP_LABEL_SETS,
    "event_app_sets": labels_sql.EVENT_APP_SETS,
    "event_label_sets": labels_sql.EVENT_LABEL_SETS,
    "first_phone_per_device": phones_sql.FIRST_PHONE_PER_DEVICE,
    "phone_dictionaries": phones_sql.PHONE_DICTIONARIES,
    "phone_cross_tokens": phones_sql.PHONE_CROSS_TOKENS,
    "device_activity": activity_sql.DEVICE_ACTIVITY,
    "hour_vector": activity_sql.HOUR_VECTOR,
    "device_apps": tokens_sql.DEVICE_APPS,
    "device_labels": tokens_sql.DEVICE_LABELS,
    "token_features": tokens_sql.TOKEN_FEATURES,
    "prune_features": tokens_sql.PRUNE_FEATURES,
    "feature_shift": tokens_sql.FEATURE_SHIFT,
    "app_audience": audience_sql.APP_AUDIENCE,
    "feature_vocabulary": tokens_sql.FEATURE_VOCABULARY,
    "sparse_device_vectors": tokens_sql.SPARSE_DEVICE_VECTORS,
    "locate_timezone": spatial_sql.LOCATE_TIMEZONE,
    "localize_events": localize_sql.LOCALIZE_EVENTS,
    "device_home_zone": localize_sql.DEVICE_HOME_ZONE,
    "localize_events_iana": localize_sql.LOCALIZE_EVENTS_IANA,
    "device_local_hours": localize_sql.DEVICE_LOCAL_HOURS,
    "app_reach": reports_sql.APP_REACH,
    "label_reach": reports_sql.LABEL_REACH,
    "brand_group_mix": reports_sql.BRAND_GROUP_MIX,
    "device_coverage": reports_sql.DEVICE_COVERAGE,
    "data_quality_report": reports_sql.DATA_QUALITY_REPORT,
    "validate_submissions": reports_sql.VALIDATE_SUBMISSIONS,
    "device_profile": reports_sql.DEVICE_PROFILE,
    "population": prepare_sql.POPULATION,
    "training_targets": prepare_sql.TRAINING_TARGETS,
    "class_prior_loss": prepare_sql.CLASS_PRIOR_LOSS,
    "holdout_split": prepare_sql.HOLDOUT_SPLIT,
    "stratified_folds": prepare_sql.STRATIFIED_FOLDS,
    "anova_scores": prepare_sql.ANOVA_SCORES,
    "select_top_features": prepare_sql.SELECT_TOP_FEATURES,
    "prediction_log_loss": metrics_sql.PREDICTION_LOG_LOSS,
    "blend_predictions": predictions_sql.BLEND_PREDICTIONS,
    "wide_features": wide_sql.WIDE_FEATURES,
    "load_raw_tables": load_sql.LOAD_RAW_TABLES,
    "load_with_quarantine": load_sql.LOAD_WITH_QUARANTINE,
    "merge_new_event_tokens": tokens_sql.TOKEN_FEATURES,
    "stream_localize_events": streams_sql.STREAM_LOCALIZE_EVENTS,
    "stream_device_activity": streams_sql.STREAM_DEVICE_ACTIVITY,
    "stream_hourly_volume": streams_sql.STREAM_HOURLY_VOLUME,
    "stream_device_apps_upsert": streams_sql.STREAM_DEVICE_APPS_UPSERT,
    "stream_app_events_ingest": streams_sql.STREAM_APP_EVENTS_INGEST,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    base = data_dir(tables)
    assert_same(getattr(jobs, name)(spark, base), duck(base), CASES[name])

"""Validated loads: refusal on a bad value, typed output, and one place for every row."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.sources import load
from tests.conftest import data_dir


def _raw_copy(spark, base, dest, names, mutate=None):
    """Copy raw tables, optionally altering one of them, so a test can load its own input."""
    for n in names:
        df = spark.read.parquet(os.path.join(base, f"{n}.parquet"))
        if mutate and n in mutate:
            df = mutate[n](df)
        df.write.mode("overwrite").parquet(os.path.join(dest, f"{n}.parquet"))


def test_strict_load_refuses_and_names_the_column(spark):
    src = data_dir("odd")
    dest = tempfile.mkdtemp(prefix="store-")
    with pytest.raises(load.LoadRefused, match="phone_brand_device_model.device_model|label_categories.category"):
        load.load_tables(spark, src, dest)
    assert not os.listdir(dest)


def test_clean_tables_load_with_boolean_flags(spark):
    src = tempfile.mkdtemp(prefix="raw-")
    names = ["app_events", "gender_age_test"]
    _raw_copy(spark, data_dir("sf0.001"), src, names)
    dest = tempfile.mkdtemp(prefix="store-")
    report = load.load_tables(spark, src, dest, tables=names).collect()
    assert all(r.written and r.bad_rows == 0 for r in report)
    typed = spark.read.parquet(os.path.join(dest, "app_events"))
    assert dict(typed.dtypes)["is_active"] == "boolean"
    assert typed.count() == spark.read.parquet(os.path.join(src, "app_events.parquet")).count()


def test_quarantine_takes_each_bad_row_once_and_reruns_replace(spark):
    src = tempfile.mkdtemp(prefix="raw-")
    # Made-up defects for the test: a flag of 2 and an over-long app id on some rows.
    mutate = {"app_events": lambda df: df.withColumn(
        "is_active", F.when(F.col("event_id") % 50 == 0, F.lit(2).cast("tinyint")).otherwise(F.col("is_active"))
    ).withColumn("app_id", F.when(F.col("event_id") % 100 == 0, F.concat(F.col("app_id"), F.lit("x" * 40)))
                 .otherwise(F.col("app_id")))}
    _raw_copy(spark, data_dir("sf0.001"), src, ["app_events"], mutate)
    dest = tempfile.mkdtemp(prefix="store-")
    q1 = load.load_with_quarantine(spark, src, dest, tables=["app_events"]).count()
    q2 = load.load_with_quarantine(spark, src, dest, tables=["app_events"]).count()
    assert q1 == q2 > 0
    raw = spark.read.parquet(os.path.join(src, "app_events.parquet"))
    bad_rows = raw.where((F.col("event_id") % 50 == 0)
                         | (F.col("event_id") % 100 == 0)).count()
    good = spark.read.parquet(os.path.join(dest, "app_events")).count()
    assert good + bad_rows == raw.count()
    quarantine = spark.read.parquet(os.path.join(dest, "_quarantine"))
    assert {r.reason for r in quarantine.collect()} == {"bad_flag", "too_long"}
    kept = quarantine.select("table_name", F.from_json("raw_row", raw.schema).alias("r")).where("r.event_id % 100 <> 0")
    want = raw.where((F.col("event_id") % 50 == 0) & (F.col("event_id") % 100 != 0))
    assert kept.select("r.*").exceptAll(want).isEmpty() and kept.count() == want.count()

"""Results do not depend on partitioning, and folds spread every class evenly."""

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.sources.tables import Tables
from tests.compare import assert_frames_close
from tests.conftest import data_dir

JOBS = ["device_activity", "first_phone_per_device", "token_features", "localize_events", "stratified_folds",
        "feature_vocabulary"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_under_other_partitionings(spark, name):
    base = data_dir("odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(jobs, name)(spark, base)
            results.append(spark.createDataFrame(df.collect(), df.schema))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_close(results[0], results[1])


def test_class_sizes_per_fold_differ_by_at_most_one(spark):
    base = data_dir("sf0.01")
    folds = jobs.stratified_folds(spark, base, k=7, seed=3)
    train = Tables(spark, base).train.select("device_id", "group")
    sizes = folds.join(train, "device_id").groupBy("group", "fold").count()
    spread = sizes.groupBy("group").agg((F.max("count") - F.min("count")).alias("d"), F.count("fold").alias("f"))
    bad = spread.where((F.col("d") > 1) | ((F.col("f") < 7) & (F.col("d") > 0))).collect()
    assert not bad

"""Keyed tables: a stop during a write changes nothing, and a repeated batch counts once."""

import glob
import tempfile

import pytest

from cohortlens.streaming import upsert as keyed


def _rows(spark, path):
    return sorted((r.k, r.v) for r in keyed.read_keyed(spark, path).collect())


def _batch(spark, low, high, value):
    return spark.createDataFrame([(k, value) for k in range(low, high)], "k long, v string")


def test_a_stop_before_the_switch_keeps_the_old_rows(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="keyed-")
    keyed.upsert(_batch(spark, 0, 50, "old"), path, ["k"], 4)
    before = _rows(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(keyed, "_switch", stop)
        keyed.upsert(_batch(spark, 25, 75, "new"), path, ["k"])
    assert _rows(spark, path) == before == [(k, "old") for k in range(50)]
    for _ in range(2):  # the batch comes again after a restart
        keyed.upsert(_batch(spark, 25, 75, "new"), path, ["k"])
        assert _rows(spark, path) == [(k, "old") for k in range(25)] + [(k, "new") for k in range(25, 75)]


def test_untouched_buckets_stay_and_a_first_empty_batch_makes_a_table(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    keyed.upsert(_batch(spark, 0, 0, ""), path, ["k"], 16)
    assert _rows(spark, path) == []
    keyed.upsert(_batch(spark, 0, 40, "a"), path, ["k"])
    keyed.upsert(_batch(spark, 7, 8, "b"), path, ["k"])
    assert _rows(spark, path) == [(k, "b" if k == 7 else "a") for k in range(40)]


def test_a_bucket_is_one_file_however_many_tasks_made_its_rows(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    keyed.upsert(_batch(spark, 0, 4000, "a").repartition(8), path, ["k"], 4, rebuild=lambda _, new: new.repartition(8))
    assert len(_rows(spark, path)) == 4000
    assert len(glob.glob(f"{path}/*/*/*.parquet")) == 4

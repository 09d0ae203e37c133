"""Comma-separated files keep every value; the texts are made up for the test."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError

from cohortlens.schemas import TABLES
from cohortlens.sources import csv_files
from tests.conftest import data_dir

TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "two\nlines", "cr\r\nlf", "a\\b", "é 中文", "null", "\t", "#x", ",", "\\\""]


def test_odd_texts_survive_in_any_column_order(spark):
    rows = [(i, t, TEXTS[-i - 1]) for i, t in enumerate(TEXTS)] * 2 + [(None, None, None)]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t.csv"
    csv_files.write_csv(df.select("b", "n", "a"), path)
    back = csv_files.read_csv(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_tables_survive_and_a_rerun_replaces_them(spark):
    folder, dest = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="typed-")
    tables = ["device_events", "label_categories"]
    for name in tables:
        df = spark.read.schema(TABLES[name]).parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        csv_files.write_csv(df.select(*reversed(df.columns)), f"{folder}/{name}.csv")
    for _ in range(2):
        counts = csv_files.import_csv_files(spark, folder, dest, tables).collect()
    for name in tables:
        given = spark.read.schema(TABLES[name]).parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        loaded = spark.read.parquet(f"{dest}/{name}.parquet")
        assert loaded.exceptAll(given).isEmpty() and given.exceptAll(loaded).isEmpty()
        assert {c.rows for c in counts if c.table_name == name} == {given.count()}


def test_misfits_stop_the_import(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in (("value", "label_id,app_id\nx,a\n"), ("fields", "app_id,label_id\na,1,2\n"), ("names", "app_id,label\na,1\n")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    for name, error in (("value", Py4JJavaError), ("fields", Py4JJavaError), ("names", csv_files.HeaderMismatch)):
        with pytest.raises(error):
            csv_files.read_csv(spark, f"{folder}/{name}.csv", TABLES["app_labels"]).collect()

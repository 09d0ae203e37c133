"""Typed reads of the input tables.

Every table is one Parquet file (or folder) named after it under a base path. Reads use the
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the file and 0-based row position of each row.

    Together they give the stored order of a Parquet table independent of how the scan
    is split, so "first row in stored order" is well defined.
    """
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row", F.col("_metadata.row_index"))


class Tables:
    """Lazy accessors for the input tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.base, "device_events")

    @property
    def phones(self) -> DataFrame:
        return with_stored_order(read_table(self.spark, self.base, "phone_brand_device_model"))

    @property
    def train(self) -> DataFrame:
        return read_table(self.spark, self.base, "gender_age_train")

    @property
    def test(self) -> DataFrame:
        return read_table(self.spark, self.base, "gender_age_test")

    @property
    def polygons(self) -> DataFrame:
        return read_table(self.spark, self.base, "timezone_polygons")

    @property
    def offsets(self) -> DataFrame:
        return read_table(self.spark, self.base, "timezone_offsets")

"""Comma-separated files: written so that nothing is lost, and read strictly by header name.

A null is an empty field and an empty text two double quotes. Texts with commas, quotes or line breaks stand in
quotes, with inner quotes doubled. Files may hold line breaks in quotes, so each file is read by one task; large
tables should come as folders of many files, as ``write_csv`` makes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schemas import TABLES
from cohortlens.sources.load import RAW_TABLES
from cohortlens.sources.writers import write_table

FORMAT = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# What an empty field is read as, before it becomes null. It must differ from an empty text and from any real one.
NO_VALUE = "\0no value\0"


class HeaderMismatch(ValueError):
    """A file's header lacks a column of its table, repeats one or has another one."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as comma-separated files with a header, replacing an earlier one."""
    df.write.mode("overwrite").options(**FORMAT, emptyValue='""', timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated files with the given columns in any order; the result has the schema's order.

    Reading stops with an error at a value that doesn't fit its type, at a row with too few or
    too many fields, and at a file whose header differs from the first one's.
    """
    options = {**FORMAT, "multiLine": "true", "emptyValue": "", "nullValue": NO_VALUE, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
    header = spark.read.options(**options).csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise HeaderMismatch(f"{path} has the columns {header}, not {schema.names}")
    stored = T.StructType([schema[name] for name in header])
    return spark.read.options(**options, mode="FAILFAST", enforceSchema="false").schema(stored).csv(path).select(*schema.names)


def column_counts(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls, distinct_values)`` of every column."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(c).alias(f"n_{c}") for c in df.columns], *[F.count_distinct(c).alias(f"d_{c}") for c in df.columns])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                        (F.col("rows") - F.col(f"n_{c}")).alias("nulls"), F.col(f"d_{c}").alias("distinct_values"))
               for c in df.columns]
    return counts.select(F.inline(F.array(*entries)))


def import_csv_files(spark: SparkSession, folder: str, dest: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Load ``folder/<table>.csv`` into typed tables under ``dest``, replacing earlier ones; counts of every column."""
    loaded = [(name, write_table(read_csv(spark, f"{folder}/{name}.csv", TABLES[name]), dest, name)) for name in tables]
    return reduce(DataFrame.unionByName, [column_counts(df, name) for name, df in loaded])

"""Stores a job's result as a Parquet table and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``folder/name.parquet``, replacing an earlier run's table, and return the stored rows."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

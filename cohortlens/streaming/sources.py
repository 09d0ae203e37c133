"""Streaming reads of the event and app-event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import APP_EVENTS, DEVICE_EVENTS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedup and aggregate state on local disk instead of the JVM heap, unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """The source path to stream: a folder as is; a single file as a glob matching only it.

    The file source needs a folder as its base; a one-file glob (``[d]evice_events.parquet``)
    makes the file's folder the base while reading nothing else.
    """
    if not _is_file(spark, path):
        return path
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, file or glob), oldest first."""
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(stream_path(spark, path))


def event_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, path, DEVICE_EVENTS, max_files)


def app_event_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, path, APP_EVENTS, max_files)

"""Keyed upserts into a Parquet table split into hash buckets.

A micro-batch rewrites only the buckets its keys fall in: it reads those buckets, replaces
the rows whose keys it carries (or rebuilds them with a caller's function), and writes them
to a new folder. A small state file then names the folder of every bucket; it appears in one
step, so a stop at any time leaves either the old table or the new one. Upserting the same batch
twice gives the same table, so a stream that replays a batch neither loses nor doubles rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import drop_work, work_path

BUCKET = "_bucket"
_made: set[str] = set()  # bucket folders and state files that this run wrote


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as an object of it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _names(spark: SparkSession, pattern: str) -> list[str]:
    files, target = _located(spark, pattern)
    return [f.getPath().getName() for f in files.globStatus(target) or []]


def _state(spark: SparkSession, path: str) -> dict | None:
    """The latest state of a table: its number, bucket count, schema and the folder of each bucket."""
    names = _names(spark, f"{path}/_states/*.json")
    return json.loads(spark.read.text(f"{path}/_states/{max(names)}").first()[0]) if names else None


def _switch(spark: SparkSession, path: str, old: dict | None, new: dict) -> None:
    """Make ``new`` the table's state; then delete what this run wrote and no state needs any more."""
    files, draft = _located(spark, f"{path}/_states/.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(new).encode()))
    out.close()
    name = f"{path}/_states/{new['number']:012d}.json"
    if not files.rename(draft, _located(spark, name)[1]):
        raise RuntimeError(f"another writer changed the table at {path}")
    _made.update([name, *(f"{path}/{folder}" for folder in new["live"].values())])
    if old:
        past = {f"{path}/{folder}" for folder in set(old["live"].values()) - set(new["live"].values())}
        for gone in _made & (past | {f"{path}/_states/{old['number']:012d}.json"}):
            files.delete(_located(spark, gone)[1], True)
            _made.remove(gone)


def _live(spark: SparkSession, path: str, state: dict, touched: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of some buckets, with their bucket column."""
    schema = StructType.fromJson(state["schema"])
    folders = [f"{path}/{f}" for b, f in state["live"].items() if touched is None or int(b) in touched]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` (with its bucket column), or None before the first write."""
    path = path.rstrip("/")
    state = _state(spark, path)
    return _live(spark, path, state) if state else None


def upsert(batch: DataFrame, path: str, keys: list[str], buckets: int | None = None,
           bucket_keys: list[str] | None = None,
           rebuild: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None) -> list[int]:
    """Merge ``batch`` into the table at ``path`` by ``keys``; a table has one writer at a time.

    ``bucket_keys`` (default ``keys``) choose the bucket; rows that must be rebuilt together
    (all events of a device, say) share a bucket by sharing these keys. ``rebuild(old,
    new)`` returns the new content of the touched buckets; by default batch rows replace the
    stored rows with the same keys. The list of touched buckets is bounded by ``buckets``,
    which defaults to ``spark.sql.shuffle.partitions`` at the table's first write; later
    writes keep the count the table already has. A first batch without rows makes an empty table.
    Returns the touched buckets.
    """
    spark, path = batch.sparkSession, path.rstrip("/")
    state = _state(spark, path)
    buckets = state["buckets"] if state else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The batch is computed once, however often it is read below.
    placed = batch.withColumn(BUCKET, bucket_of(bucket_keys or keys, buckets))
    staged = work_path(spark, "batch")
    placed.write.parquet(staged)
    new = spark.read.schema(placed.schema).parquet(staged)
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    if state and not touched:
        drop_work(spark, staged)
        return touched
    old = _live(spark, path, state, touched) if state else None
    if rebuild is not None:
        merged = rebuild(old, new)
    elif old is None:
        merged = new
    else:
        merged = old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    version = f"_version=v{uuid.uuid4().hex}"
    # Gathered by bucket first, or every task would write a small file into every bucket.
    merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{version}")
    live = {b: folder for b, folder in (state["live"] if state else {}).items() if int(b) not in touched}
    live |= {name.split("=")[1]: f"{version}/{name}" for name in _names(spark, f"{path}/{version}/{BUCKET}=*")}
    _switch(spark, path, state, {"number": state["number"] + 1 if state else 0, "buckets": buckets,
                                 "schema": merged.schema.jsonValue(), "live": live})
    drop_work(spark, staged)
    return touched


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_batch` stored at ``path``; none before the first batch."""
    try:
        return spark.read.parquet(path).select(schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append-like write that is idempotent per batch: batch ``n`` owns folder ``_batch=n``."""
    (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))

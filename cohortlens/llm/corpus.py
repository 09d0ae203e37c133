"""Helpers shared by the text operators: reads, folds, stored intermediates and fast word splits."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import drop_work, work_path

# ASCII capitals to small letters, every other byte unchanged. Splitting the result on ASCII
# white space gives the words [^\x20\x09-\x0D]+ of the text.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, with the schema it was written with."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of the id as text, modulo ``folds``. Null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The lineage ends there: a lost executor costs no recomputation, and later reads of some
    columns scan only those.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored`, with a function that deletes the table and the shuffles behind earlier tables.

    Call it once everything that reads the rows is stored itself.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.parquet(path)

    def drop() -> None:
        drop_work(spark, path)
        # Shuffle files go when the driver's JVM collects what refers to them, which may be long after their last use.
        gc.collect()
        spark._jvm.System.gc()

    return spark.read.schema(df.schema).parquet(path), drop


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers stay alive between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, A-Z in lower case; none for a null text."""
    return text.encode().translate(LOWER).split() if text else []


def sample_of_each(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents of each label, or of all if it has fewer.

    The rows are picked by a hash of the id, so a rerun picks the same ones. Rows without an id,
    a text or a label are left out.
    """
    docs = docs.select("doc_id", "text", F.col(label).alias("label")).dropna()
    sizes = docs.groupBy("label").agg(F.count("label").alias("_size"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return docs.join(F.broadcast(sizes), "label").where(share * F.col("_size") < rows).select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, or of all if there are fewer.

    The rows are picked by a hash of the id, so a rerun picks the same ones. Only the picked
    ids are broadcast. Rows without an id, a text or a label are left out.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("label")).dropna().distinct()
    total = labels.count()
    if total > rows:
        labels = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
    return (docs.select("doc_id", "text").dropna().join(F.broadcast(labels), F.col("doc_id") == F.col("_id"))
            .select("text", "label"))

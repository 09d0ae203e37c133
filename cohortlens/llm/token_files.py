"""Token-id files: ORC tables of encoded documents in id order, read back stripe by stripe.

Ids are an ORC list of integers, so stripes hold them run-length encoded. Row indexes and a
Bloom filter on ``doc_id`` let a lookup skip stripes and row groups by metadata alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.encoding import encoder, read_spec
from cohortlens.session import work_path

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1_000


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    becomes the end id alone. Null ids come first; rows that share an id all stay, next to each
    other. Each file also keeps ``part`` (its place in the order) and ``part_start`` (ids
    before the document in its file), so positions need no second pass over the ids.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, at = encoder(spec.value), 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 1_000):
                rows = batch.slice(lo, 1_000)
                data = [d + end for d in tokens.encode(rows.column(1).to_pylist())]
                sizes = np.fromiter((len(d) // 4 for d in data), dtype=np.int64, count=len(data))
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.Array.from_buffers(pa.int32(), int(offsets[-1]),
                                                                     [None, pa.py_buffer(b"".join(data))]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(at + offsets[:-1]), pa.array(sizes), ids],
                    names=["doc_id", "part_start", "n_tokens", "ids"])
                at += int(offsets[-1])
        tokens.forget()

    tie = F.xxhash64("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id", tie)
               .sortWithinPartitions("doc_id", tie))
    (ordered.mapInArrow(encode, f"doc_id {kind}, part_start long, n_tokens long, ids array<int>")
     .select(F.spark_partition_id().alias("part"), "*")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true").option("orc.row.index.stride", ROWS_PER_INDEX)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Only one row per file is summed up to place the files after one another.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return (rows.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with their count and the crc32 of the ids as little-endian 32-bit numbers."""
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = np.asarray(ids.values).astype("<u4", copy=False).view(np.uint8)
            offsets = np.asarray(ids.offsets).astype(np.int64)
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode a corpus to token files, and list what the files hold for each document."""
    path = work_path(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_corpus(spark, folder, "documents"), path, tokenizer_file, end_id=2)
    return id_checksums(read_token_files(spark, path))

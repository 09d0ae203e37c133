"""Best-fit packing of encoded documents into fixed-size training sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import give_back_memory, read_corpus, stored
from cohortlens.llm.encoding import CACHED_UNITS, encoder, read_spec
from cohortlens.llm.packing_plan import packing_plan

SEQUENCE_TOKENS = 2048
BROADCAST_SHARES = 1_000_000  # rows of first numbers, three integers each, that every task may hold


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0,
                 keep_ids: bool = True, cached_units: int = CACHED_UNITS) -> DataFrame:
    """Encode every text, add ``end_id``, and cut documents longer than ``size`` into pieces.

    A null or empty text is the end id alone. All pieces of a cut document but its first are
    full. ``shard`` and ``turn`` number the pieces of one length within the task that made them.
    Each task keeps the ids of up to ``cached_units`` words; fewer take less memory and more time.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "turn"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, turns = encoder(spec.value), TaskContext.get().partitionId(), Counter()
        tokens.limit = cached_units
        for batch in batches:
            for lo in range(0, batch.num_rows, 1_000):
                part = batch.slice(lo, 1_000)
                rows, data = [], []
                for row, ids in enumerate(tokens.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    stop = n % size or size
                    start = piece = 0
                    while start < n:
                        own = ids[4 * start:4 * stop]
                        rows.append((row, piece, start, stop - start, zlib.crc32(own), turns[stop - start]))
                        turns[stop - start] += 1
                        if keep_ids:
                            data.append(own)
                        start, stop, piece = stop, stop + size, piece + 1
                made = np.array(rows, dtype=np.int64).reshape(-1, 6).T
                columns = [part.column(0).take(pa.array(made[0])), pa.array(made[1], pa.int32()),
                           *(pa.array(x) for x in made[2:5]), pa.array(np.full(len(rows), shard)), pa.array(made[5])]
                if keep_ids:
                    offsets = np.concatenate([[0], np.cumsum(made[3])])
                    flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(data))])
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat))
                yield pa.RecordBatch.from_arrays(columns, names=names)
        tokens.forget()
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, shard long, turn long"
        + ", ids array<int>" * keep_ids)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, in as few sequences as possible.

    ``pieces`` comes from :func:`token_pieces` and must be stored, so that its numbering stays.
    Only the histogram of lengths, at most ``size`` rows, reaches the Spark driver. Every piece
    finds its place from its number among the pieces of its length.
    """
    spark = pieces.sparkSession
    shares = stored(pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n")), "length-shares")
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(counts, size) or [(0, 0, 0, 0, 0)],
                                 "length long, first long, last long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shares.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # Beyond the bound the pieces move to their first numbers, but are not sorted.
    firsts = F.broadcast(firsts) if shares.count() <= BROADCAST_SHARES else firsts.hint("shuffle_hash")
    number = F.col("base") + F.col("turn")
    placed = pieces.join(firsts, ["length", "shard"]).join(F.broadcast(plan), "length").where(
        (number >= F.col("first")) & (number < F.col("last")))
    keep = [c for c in pieces.columns if c not in ("shard", "turn")]
    return placed.select(*keep, (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_corpus(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document of a corpus lies in the packed sequences."""
    pieces = token_pieces(read_corpus(spark, folder, "documents"), tokenizer_file or default_tokenizer(),
                          keep_ids=False)
    return pack(stored(pieces, "token-pieces"))

"""Ranked lexical search: the documents that match each query text best, by BM25-like integer scores.

One pass over the corpus keeps, of every document, its length and its counts of the query terms.
The documents are then searched in blocks. A block's postings are sorted by impact, and each query
reads its lists from the highest impact down (no random access). What was read is a document's lower
bound; the next impact of every list not yet read for it gives the upper bound. Reading goes on until
no other document can reach the best ones, ties included, and their scores are final. The best of
all blocks are merged per query.

Terms are stretches of ASCII letters and digits and of all characters outside ASCII; only A-Z is
lower-cased. Queries are rows with a key and a text. Rows with an equal key are one query of all their
different texts; a query without terms has no results. Documents without text or terms are never found
and don't count. Every document row is ranked, also repeated ones; equal scores are ordered by id,
null ids last. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus, stored

QUERY_CHARS = 8_000_000   # queries searched in one pass over the corpus
BLOCK_DOCUMENTS = 1 << 15
FIRST_READ = 256          # entries read from every list at first; each further read is twice as long
OPEN_SCORES = 1 << 22     # (document, list) pairs tracked one by one

# Term characters, A-Z as small letters; a blank for every other one.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

Posting = tuple[np.ndarray, np.ndarray]  # documents of a list and what each gains, highest first


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms, and numbers and counts of the vocabulary's terms in each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ends, found, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.extend(counts.keys())
                times.extend(counts.values())
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
                ["doc_id", "n_terms", "terms", "times"])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def best_documents(lists: list[Posting], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, all that tie with the last one included, and their final scores."""
    low = np.zeros(n_docs, dtype=np.int64)
    depth, step = 0, FIRST_READ

    def next_gains() -> np.ndarray:
        return np.array([gains[depth] if depth < len(gains) else 0 for _, gains in lists], dtype=np.int64)

    def floor(scores: np.ndarray) -> int:
        return max(int(np.partition(scores, -k)[-k]), 1) if len(scores) >= k else 1

    while True:  # until no document that was never read can be among the best
        for docs, gains in lists:
            low[docs[depth:depth + step]] += gains[depth:depth + step]
        depth, step = depth + step, 2 * step
        ahead = next_gains()
        left, least = int(ahead.sum()), floor(low)
        if left == 0:
            found = np.flatnonzero(low >= least)
            return found, low[found]
        if left < least:
            found = np.flatnonzero(low + left >= least)
            if len(found) * len(lists) <= OPEN_SCORES:
                break
    place = np.full(n_docs, -1)
    place[found] = np.arange(len(found))
    unread = np.ones((len(found), len(lists)), dtype=bool)
    for i, (docs, _) in enumerate(lists):
        seen = place[docs[:depth]]
        unread[seen[seen >= 0], i] = False
    score = low[found]
    active = np.ones(len(found), dtype=bool)
    while (unread[active] & (ahead > 0)).any():  # until the scores of the best are final
        for i, (docs, gains) in enumerate(lists):
            if ahead[i]:
                at = place[docs[depth:depth + step]]
                hit = at >= 0
                score[at[hit]] += gains[depth:depth + step][hit]
                unread[at[hit], i] = False
        depth, step = depth + step, 2 * step
        ahead = next_gains()
        active &= score + unread @ ahead >= floor(score)
    return found[active], score[active]


def search_blocks(counts: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int,
                  k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the best ``k`` documents of each block of the corpus for each query."""
    shared = counts.sparkSession.sparkContext.broadcast(
        [(np.array(list(q.keys()), dtype=np.int64), np.array(list(q.values()), dtype=np.int64)) for q in queries])

    def search(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        size = block.column("n_terms").to_numpy()
        term_lists = block.column("terms").combine_chunks()
        term = term_lists.flatten().to_numpy()
        tf = block.column("times").combine_chunks().flatten().to_numpy()
        doc = np.repeat(np.arange(len(size)), term_lists.value_lengths().to_numpy())
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * size[doc] * n_docs // n_terms))
        order = np.lexsort((-impact, term))
        doc, impact = doc[order], impact[order]
        start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        ids = block.column("doc_id").combine_chunks()
        id_order = np.empty(len(ids), dtype=np.int64)  # null ids last
        id_order[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        for number, (wanted, times) in enumerate(shared.value):
            lists = [(doc[a:b], impact[a:b] * gain) for a, b, gain in
                     zip(start[wanted], start[wanted + 1], times * weights[wanted]) if a < b and gain]
            if lists:
                found, score = best_documents(lists, len(size), k)
                top = np.lexsort((id_order[found], -score))[:k]
                out.append((number, found[top], score[top]))
        rows = np.concatenate([f for _, f, _ in out]) if out else np.empty(0, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _, _ in out], [len(f) for _, f, _ in out]).astype(np.int32)),
             ids.take(pa.array(rows)), pa.array(np.concatenate([s for _, _, s in out]) if out else rows)],
            ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_DOCUMENTS:
                yield search(pa.Table.from_batches(held))
                held = []
        if held:
            yield search(pa.Table.from_batches(held))

    return counts.mapInArrow(run, "query int, doc_id long, score long")


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ranking of a set of queries that fits in memory."""
    spark = docs.sparkSession
    rows = queries.collect()
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(r["_text"].encode())) for r in rows]
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in counts.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    keys = spark.createDataFrame([(i, r["_key"]) for i, r in enumerate(rows)],
                                 queries.select(F.lit(0).alias("query"), "_key").schema)
    found = search_blocks(counts, wanted, weights, n_docs, max(n_terms, 1), k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(keys, "query").select("_key", "rank", "doc_id", "score"))


def top_documents(docs: DataFrame, queries: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query text.

    ``queries`` has ``key`` and ``text``; ``docs`` has ``doc_id`` and ``text``. More queries than
    ``QUERY_CHARS`` characters are searched in several passes.
    """
    texts = queries.select(F.col(key).alias("_key"), "text").dropna(subset=["text"])
    texts = texts.groupBy("_key").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("_text"))
    chars = texts.agg(F.coalesce(F.sum(F.length("_text")), F.lit(0))).first()[0]
    passes = max(1, -(-chars // QUERY_CHARS))
    found = [_search(docs, texts.where(F.pmod(F.xxhash64("_key"), F.lit(passes)) == i), k) for i in range(passes)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("_key", key)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return top_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"), "item_id")

"""Finds passages of benchmark items in documents with a prefix-filtered set join.

An item's windows of consecutive words are its sets. A text that holds a whole window also
holds the window's rarest word, so that word alone is joined with the texts. The place of the
rare word bounds where the window can start, and the words there are then compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import free_name, read_corpus, stored

WINDOW_WORDS = 10
BLOCK_CHARS = 50_000_000  # benchmark text that is broadcast at a time
HITS = "n_words long, starts array<int>, ends array<int>, items array<string>"

# Letters A-Z in lower case; every other ASCII character that is no letter or digit is a gap.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def word_frequency(docs: DataFrame, wanted: set[bytes]) -> Counter:
    """In how many texts each wanted word occurs, counted over all documents."""
    words = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words.value.intersection(plain_words(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    rows = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.word): r.n for r in rows.collect()})


def prefix_index(items: list[tuple[str | None, list[bytes]]], frequency: Counter, size: int) -> dict:
    """``{rarest word: {(its place in the window, the window): item ids}}``."""
    index: dict = defaultdict(lambda: defaultdict(set))
    for item, words in items:
        for at in range(max(1, len(words) - size + 1) if words else 0):
            window = tuple(words[at:at + size])
            rare = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
            index[window[rare]][rare, window].add(item)
    return {word: [(at, list(window), sorted(x for x in ids if x is not None))
                   for (at, window), ids in windows.items()] for word, windows in index.items()}


def _merge(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _search(text: str | None, index: dict, spans: list[tuple[int, int]], items: set[str]) -> tuple:
    """One text's hits in an index, added to the spans and items found before."""
    words = plain_words(text)
    found = index.keys() & set(words)
    if found:
        for place, word in enumerate(words):
            if word in found:
                for at, window, ids in index[word]:
                    start = place - at
                    if start >= 0 and words[start:start + len(window)] == window:
                        spans.append((start, start + len(window)))
                        items.update(ids)
    joined = _merge(spans)
    return len(words), [s for s, _ in joined], [e for _, e in joined], sorted(items)


def find_items(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW_WORDS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add column ``name``: the words of each text, the spans that benchmark items cover, and their ids.

    ``docs`` needs ``text`` and keeps all its rows and columns. A null or empty text has no
    words and no hits. Rows of ``benchmark`` that share an ``item_id`` are one item; a row without
    an id marks words but is not listed. An item shorter than ``window`` counts as a whole. A benchmark
    of more than ``block_chars`` characters is searched in several passes, with the same result.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for k in range(blocks):
        own = [(r.item, plain_words(r.text)) for r in
               items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]
        frequency = word_frequency(docs, {w for _, words in own for w in words})
        index = sc.broadcast(prefix_index(own, frequency, window))

        @F.pandas_udf(HITS)
        def first_pass(texts: pd.Series) -> pd.DataFrame:
            rows = [_search(t, index.value, [], set()) for t in texts]
            return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

        @F.pandas_udf(HITS)
        def next_pass(texts: pd.Series, hits: pd.DataFrame) -> pd.DataFrame:
            rows = [_search(t, index.value, list(zip(s, e)), set(i)) for t, s, e, i in
                    zip(texts, hits["starts"], hits["ends"], hits["items"])]
            return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

        docs = docs.withColumn(name, next_pass("text", name) if k else first_pass("text"))
        if k + 1 < blocks:
            docs = stored(docs, "benchmark-hits")
    return docs


def n_hit(hits: Column) -> Column:
    """Words of a text that benchmark passages cover."""
    return F.aggregate(F.zip_with(hits["ends"], hits["starts"], lambda e, s: (e - s).cast("long")),
                       F.lit(0).cast("long"), lambda a, b: a + b)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    name = free_name(docs, "benchmark_hits")
    return find_items(docs, benchmark, name).where(F.size(F.col(name)["starts"]) == 0).drop(name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    hits = find_items(docs, read_corpus(spark, folder, "benchmark"), "hits")
    h = F.col("hits")
    return hits.select("doc_id", h["n_words"].alias("n_words"), n_hit(h).alias("n_hit"),
                       F.size(h["items"]).cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", h["items"]), 256).alias("items_sha256"),
                       (F.size(h["starts"]) > 0).alias("contaminated"),
                       h["starts"].alias("hit_starts"), h["ends"].alias("hit_ends"))

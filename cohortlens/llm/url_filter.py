"""Judges page addresses against lists of hosts and paths with a cascade of Bloom filters.

A Bloom filter alone confuses some keys. Since every key that the corpus can ask for is known,
the next filter holds exactly the keys that the last one confuses, and so on until none is
left. Looking a key up is then exact, and needs neither the list nor a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus, stored

# Action, and the host with the start of the path that it holds for.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
# Hosts with one of these words in their name are listed as unwanted.
UNWANTED = ["adult", "ads-", "bets", "casino", "malware", "phishing", "pills", "porn", "spam", "viagra"]
BITS_PER_KEY, HASHES = 10, 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
Level = tuple[int, int, np.ndarray]  # depth, bits, and the filter as 64-bit words


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def address_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains with starts of the path, longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda s: s.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit("second"))


def _place(level: Level, i: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key's ``i``-th bit; every level mixes anew, so keys confused once part later."""
    depth, bits, _ = level
    mixed = (first.view(np.uint64) + np.uint64(i + HASHES * depth) * second.view(np.uint64)) * _MIX
    return (mixed >> np.uint64(20)) % np.uint64(bits)


def _has(level: Level, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    words = level[2]
    out = np.ones(len(first), dtype=bool)
    for i in range(HASHES):
        at = _place(level, i, first, second)
        out &= (words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return out


def bloom_level(keys: DataFrame, count: int, depth: int) -> Level:
    """One filter over ``first`` and ``second`` hashes, OR-ed together on the executors."""
    bits = 64 * (count * BITS_PER_KEY // 64 + 1)

    def positions(batches):
        for batch in batches:
            words = np.zeros(bits // 64, dtype=np.uint64)
            for i in range(HASHES):
                at = _place((depth, bits, words), i, batch["first"].to_numpy(), batch["second"].to_numpy())
                np.bitwise_or.at(words, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(words)
            yield pd.DataFrame({"word": used, "bits": words[used].view(np.int64)})

    rows = (keys.select("first", "second").mapInPandas(positions, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[rows["word"]] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return depth, bits, words


def passes_level(level: Broadcast):
    """Whether one filter lets a key through, as a function of its two hashes."""

    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_has(level.value, first.to_numpy(), second.to_numpy()))

    return passes


def build_cascade(universe: DataFrame, listed: Column) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` (distinct ``key``) are listed."""
    sc = universe.sparkSession.sparkContext
    first, second = key_hashes(F.col("key"))
    keys = stored(universe.select(first.alias("first"), second.alias("second"), listed.alias("listed")), "url-keys")
    inside, outside, levels = keys.where("listed"), keys.where("not listed"), []
    while count := inside.count():
        levels.append(bloom_level(inside, count, len(levels)))
        confused = passes_level(sc.broadcast(levels[-1]))
        inside, outside = stored(outside.where(confused("first", "second")), "url-confused"), inside
    return levels


def is_listed(cascade: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Exact membership of keys of the universe: the first filter without the key decides."""
    out = np.full(len(first), len(cascade) % 2 == 1)
    open_ = np.ones(len(first), dtype=bool)
    for depth, level in enumerate(cascade):
        gone = open_ & ~_has(level, first, second)
        out[gone] = depth % 2 == 1
        open_ &= ~gone
    return out


def judge(pages: DataFrame, rules: list[tuple[str, str]], unwanted: list[str]) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` to ``page_id``, ``url``.

    Without a rule, a page is blocked if its host is listed as unwanted. A null address, or one
    without ``://``, has an empty host and path, fits no rule and is allowed. If a rule is both
    allowed and blocked, it blocks.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    lengths = sorted({len(k) - k.index("/") for _, k in rules}) or [1]
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = address_keys(F.col("host"), F.col("path"), lengths)
    asked = pages.select("host", F.explode_outer(keys).alias("key"))
    universe = stored(asked.select("key").union(asked.select("host")).where("key is not null").distinct(), "url-universe")
    key = F.col("key")
    blocked = [k for action, k in rules if action == "block"]
    is_host = ~key.contains("/")
    rule_filters = spark.sparkContext.broadcast(build_cascade(universe, key.isin([k for _, k in rules])))
    block_filters = spark.sparkContext.broadcast(build_cascade(
        universe, key.isin(blocked) | is_host & F.lit(any(unwanted)) & key.rlike("|".join(unwanted) or "$^")))

    @F.pandas_udf("int")
    def fitting(first: pd.Series, second: pd.Series) -> pd.Series:
        """Place of the first (longest) key that is a rule, from 1; 0 without one."""
        sizes = first.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series(np.zeros(len(first), dtype=np.int32))
        hit = is_listed(rule_filters.value, np.concatenate(first.to_numpy()).astype(np.int64),
                        np.concatenate(second.to_numpy()).astype(np.int64))
        starts = np.cumsum(sizes) - sizes
        return pd.Series([int(np.argmax(h)) + 1 if (h := hit[a:a + n]).any() else 0 for a, n in zip(starts, sizes)],
                         dtype=np.int32)

    @F.pandas_udf("boolean")
    def blocks(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(is_listed(block_filters.value, first.to_numpy(), second.to_numpy()))

    place = fitting(F.transform("keys", lambda k: key_hashes(k)[0]), F.transform("keys", lambda k: key_hashes(k)[1]))
    found = pages.withColumn("keys", keys).withColumn("place", place).withColumn(
        "rule", F.when(F.col("place") > 0, F.try_element_at("keys", F.col("place"))))
    decisive = F.coalesce("rule", "host")
    return found.select("page_id", "host", "path", "rule",
                        F.when(blocks(*key_hashes(decisive)), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page of a corpus."""
    return judge(read_corpus(spark, folder, "pages"), RULES, UNWANTED)

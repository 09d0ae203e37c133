"""Quality rules learned as a decision list: ordered threshold conjunctions over text statistics.

Sequential covering grows one conjunction at a time on part of the labelled documents, prunes it
on the rest, removes what it covers and goes on. The result is a readable Spark expression.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import free_name, labelled_sample, read_corpus
from cohortlens.llm.text_statistics import COUNTS, SHARES, text_statistics

SAMPLE_ROWS = 20_000
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
MIN_PRECISION = 0.7  # share of rejected documents in a rule's cover that must be of low quality
_LOG = logging.getLogger(__name__)


class Threshold(NamedTuple):
    """One threshold: ``name`` is at least (or at most) ``bound``."""
    name: str
    at_least: bool
    bound: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] >= self.bound if self.at_least else rows[self.name] <= self.bound

    def column(self, stats: Column) -> Column:
        return stats[self.name] >= self.bound if self.at_least else stats[self.name] <= self.bound


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for test in rule:
        out &= test.holds(rows)
    return out


def _best_test(rows: dict[str, np.ndarray], bad: np.ndarray, within: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the largest information gain for the documents still covered."""
    p0, n0 = (within & bad).sum(), (within & ~bad).sum()
    best: tuple[float, Threshold | None] = (0.0, None)
    if not p0 or not n0:
        return best
    base = np.log2(p0 / (p0 + n0))
    for name, values in rows.items():
        own = values[within]
        order = np.argsort(own, kind="stable")
        own, hit = own[order], bad[within][order]
        cuts = np.flatnonzero(np.diff(own)) + 1  # only between different values
        if not len(cuts):
            continue
        below = np.concatenate([[0], np.cumsum(hit)])[cuts]
        for at_least, pos, size in ((False, below, cuts), (True, p0 - below, len(own) - cuts)):
            gain = pos * (np.log2(np.maximum(pos, 1e-9) / size) - base)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                best = float(gain[k]), Threshold(name, at_least, float((own[cuts[k] - 1] + own[cuts[k]]) / 2))
    return best


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_tests: int = 4,
                seed: int = 7) -> list[Rule]:
    """Ordered rules whose documents are mostly bad; none if the labels hold a single class."""
    rng = np.random.default_rng(seed)
    left, rules = np.ones(len(bad), dtype=bool), []
    growing = rng.random(len(bad)) < 2 / 3
    while len(rules) < max_rules and (left & bad).any():
        within, rule = left & growing, ()
        while len(rule) < max_tests:
            gain, test = _best_test(rows, bad, within)
            if test is None:
                break
            rule, within = (*rule, test), within & test.holds(rows)
        if not rule:
            break

        def worth(r: Rule, part: np.ndarray) -> float:
            cover = _covers(r, rows, len(bad)) & part
            return ((cover & bad).sum() - (cover & ~bad).sum()) / max(1, cover.sum())

        check = left & ~growing
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: worth(r, check))
        cover = _covers(rule, rows, len(bad)) & left
        if (cover & bad).sum() < max(3, MIN_PRECISION * cover.sum()):
            break
        rules.append(rule)
        left &= ~cover
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from the statistics of a bounded sample of documents with a ``quality`` label."""
    stats = labelled_sample(docs, labels, "quality", sample_rows).select(
        text_statistics("text").alias("s"), (F.col("label") == 0).alias("bad")).select("s.*", "bad").toPandas()
    stats = stats[~base_failed_rows(stats)].sort_values([*COUNTS, *SHARES, "bad"])  # the base rules judge the others
    rules = learn_rules({c: stats[c].to_numpy(dtype=float) for c in SHARES}, stats["bad"].to_numpy(dtype=bool))
    _LOG.info("quality rules: %s", rules)
    return rules


def base_failed_rows(stats):
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def base_failed(stats: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return base_failed_rows(stats)


def kept(stats: Column, rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that fits decides."""
    out = F.when(base_failed(stats), False)
    for rule in rules:
        fits = rule[0].column(stats)
        for test in rule[1:]:
            fits &= test.column(stats)
        out = out.when(fits, False)
    return out.otherwise(True)


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and every learned rule, unchanged.

    Null, empty and very short texts go. Without usable labels only the base limits hold.
    """
    name = free_name(docs, "text_statistics")
    rules = fit_rules(docs, labels)
    return docs.withColumn(name, text_statistics("text")).where(kept(F.col(name), rules)).drop(name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the base limits and the learned rules keep it."""
    docs = read_corpus(spark, folder, "documents")
    rules = fit_rules(docs, read_corpus(spark, folder, "labels"))
    s = F.col("s")
    return docs.select("doc_id", text_statistics("text").alias("s")).select(
        "doc_id", *(s[c].alias(c) for c in COUNTS), base_failed(s).alias("base_failed"), kept(s, rules).alias("kept"))

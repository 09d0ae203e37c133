"""The impact-ordered search against scoring every document, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import ranked_search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def by_scoring_all(docs, items, k=10):
    """Rank every document for every item from the definition."""
    bags = [(i, Counter(split(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    rows = []
    for item, text in items:
        scores = []
        for (i, bag), size in zip(bags, sizes):
            m = 25 + 75 * size * n // max(total, 1)
            score = 0
            for t in split(text):
                df = sum(t in b for _, b in bags)
                if bag[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    score += w * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k])]
    return rows


@pytest.mark.parametrize("first_read, block", [(1, 40), (256, 1 << 15)])
def test_search_equals_scoring_every_document(spark, odd_docs, monkeypatch, first_read, block):
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(50 + i, prose(i % 70, 30)) for i in range(120)]
    items = [(1, prose(3, 20)), (2, "Ba-KE, ba éè 中文!"), (None, prose(9, 12)), (4, "..."), (5, "absent"),
             (6, prose(8, 30) + " " + prose(60, 30))]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = spark.createDataFrame(items + [items[0], (7, None)], "item_id long, text string")
    found = [tuple(r) for r in ranked_search.top_documents(table, rows, "item_id").collect()]
    assert sorted(found, key=str) == sorted(by_scoring_all(docs, items), key=str)


def test_reading_by_impact_finds_the_best_of_random_lists(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    rng = np.random.default_rng(7)
    for trial in range(60):
        n, k = 300, random.Random(trial).choice([1, 3, 10])
        full, lists = np.zeros(n, dtype=np.int64), []
        for _ in range(rng.integers(1, 8)):
            docs = rng.choice(n, rng.integers(1, n), replace=False)
            gains = np.sort(rng.integers(1, 6 if trial % 2 else 10 ** 6, len(docs)))[::-1]
            full[docs] += gains
            lists.append((docs, gains))
        found, score = ranked_search.best_documents(lists, n, k)
        least = np.sort(full)[-k]
        assert set(np.flatnonzero(full >= max(least, 1))) <= set(found)
        assert (full[found][full[found] >= least] == score[full[found] >= least]).all()


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "ba ke")], "item_id long, text string")
    for d, q in ((docs, one), (docs, items), (one.withColumnRenamed("item_id", "doc_id"), items)):
        result = ranked_search.top_documents(d, q, "item_id")
        assert result.collect() == [] and result.columns == ["item_id", "rank", "doc_id", "score"]

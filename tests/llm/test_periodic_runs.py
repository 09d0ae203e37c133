"""Periodic runs against comparing a text with itself at every lag; all texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from cohortlens.llm import periodic_runs
from tests.llm.conftest import prose


def runs_by_definition(words):
    """Every maximal stretch at every lag, with the smallest period of each."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def thue_morse(n):
    return [str(bin(i).count("1") % 2) for i in range(n)]


def texts():
    rng = random.Random(3)
    unique = [f"w{i}" for i in range(1000)]
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, ["a", "b"] * 60 + ["a"] + ["a", "b"] * 60)
    yield (list("ab") * 30 + ["a"]) * 4 + list("abc") * 50 + list("acb") * 40
    yield ["a"] * 90 + ["b"] + ["a"] * 90 + ["b"] + ["a"] * 90 + ["c"] + ["a"] * 91
    yield (list("aab") * 12 + ["a"]) * 2 + (list("aab") * 12 + ["a"]) * 3
    yield from (fibonacci(900), thue_morse(900), unique[:40] * 2 + unique[41:80] + unique[:40] * 3)
    for trial in range(60):  # runs inside runs, with few different words
        part = rng.choices("ab" if trial % 2 else unique[:6], k=rng.randint(1, 12))
        for _ in range(rng.randint(1, 4)):
            part = part * rng.randint(1, 6) + rng.choices("abc", k=rng.randint(0, 3))
        yield rng.choices("ab", k=5) + part[:900]
    for p in (31, 32, 33, 63, 64, 65, 127, 200):
        yield unique[500:507] + (unique[:p] * 3)[:2 * p + rng.randint(0, p)] + unique[600:610]


def test_runs_of_a_block_equal_the_definition():
    every = list(texts())
    number = {}
    ends = np.cumsum([len(t) + 1 for t in every]) - 1
    words = np.array([number.setdefault(w, len(number)) for i, t in enumerate(every) for w in [*t, (i,)]])
    want = [(s + end - len(t), n, q) for t, end in zip(every, ends) for s, n, q in runs_by_definition(t)]
    assert [tuple(r) for r in periodic_runs.word_runs(words, ends).tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("block", [10, 250_000])
def test_summary_of_odd_documents(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", block)
    line = prose(8, 40)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100, "x " + " ".join([line] * 4) + " y"), (101, " a " * 20)]
    rows = periodic_runs.run_summary(spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)).collect()
    want = []
    for i, text in docs:
        words = (text or "").encode().split()
        runs = sorted(runs_by_definition(words), key=lambda r: (r[0], r[2]))
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest()))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert periodic_runs.run_summary(odd_docs.limit(0)).collect() == []

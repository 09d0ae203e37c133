"""Filters, searches and models against brute-force versions on small texts made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (decontamination, language, language_model, licenses, near_duplicates, quality_classifier,
                            quality_rules, url_filter)
from cohortlens.llm.corpus import lower_words, stored
from cohortlens.llm.text_statistics import repeated_words
from tests.llm.conftest import prose


def test_repeated_words_equals_comparing_all_windows():
    for text in (prose(1, 50) + " " + prose(1, 50), "a b " * 30, prose(2, 9), "", prose(3, 20) + " x " + prose(3, 12)):
        words = text.encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert repeated_words(words) == len(hit)


def test_rules_find_the_threshold_that_separates_the_labels():
    x, noise = np.linspace(0, 1, 400), np.sin(np.arange(400))
    rules = quality_rules.learn_rules({"x": x, "noise": noise}, x > 0.7)
    assert len(rules) == 1 and rules[0][0].name == "x" and abs(rules[0][0].bound - 0.7) < 0.02
    assert quality_rules.learn_rules({"x": x}, np.zeros(400, dtype=bool)) == []


def test_filters_keep_columns_and_survive_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    poor = quality_rules.without_poor(odd_docs, labels)
    assert poor.columns == odd_docs.columns
    assert {r.doc_id for r in poor.collect()} == {0, 1, 2, 3, 4, 5, 13, None}  # long enough, no repeated passage
    assert quality_classifier.without_rejected(odd_docs, labels).columns == odd_docs.columns


def test_classifier_separates_capitals_from_prose(spark):
    texts = [(prose(i, 50) if i % 2 else prose(i, 50).upper(), i % 2) for i in range(200)]
    model = quality_classifier.fit_neighbours(spark.createDataFrame(texts, "text string, label int"))
    scores = quality_classifier.vote(model, [prose(999, 40), prose(998, 40).upper(), None, ""])
    assert scores[0] > 0.9 and scores[1] < 0.1 and ((0 <= scores) & (scores <= 1)).all()


@pytest.mark.parametrize("tree_bytes", [16 << 20, 3000])
def test_near_duplicates_equal_comparing_all_pairs(spark, odd_docs, monkeypatch, tree_bytes):
    monkeypatch.setattr(near_duplicates, "TREE_BYTES", tree_bytes)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None]
    long = prose(50, 90).split()
    for i in range(60):  # a chain of copies, each a little further from the first
        docs.append((100 + i, " ".join(long[i // 3:] + prose(51, i).split())))
    last = prose(90, 200).split()
    docs += [(200, " ".join(last)), (None, " ".join(last[8:])), (201, " ".join(last[16:])), (None, docs[60][1]), (None, None)]
    docs += [(None, prose(91, 70))] * 2  # a text and links that only rows without an id have
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := lower_words(t)) else set() for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(docs, group) if h == g and i is not None), default=None) for g in group}
    rows = near_duplicates.duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", 3, 90)
    got = rows.collect()
    assert least[group[-6]] == 200
    assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == Counter(
        (i, len(s), least[g]) for (i, _), s, g in zip(docs, sets, group))
    kept = near_duplicates.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} >= {0, 4, 5, 6, 7, None}
    assert near_duplicates.duplicate_groups(odd_docs.limit(0), "doc_id").count() == 0


def test_shared_keys_link_every_name_to_the_smallest():
    keys, names, links = near_duplicates.shared_keys(np.array([5, -1, 5, 5, 7, -1]), np.array([3, 9, 2, 3, 4, 9]))
    assert (keys.tolist(), names.tolist()) == ([-1, 5, 7], [9, 2, 4])
    assert links.to_numpy().tolist() == [[3, 2]]
    assert all(len(x) == 0 for x in near_duplicates.shared_keys(*np.zeros((2, 0), dtype=np.int64)))


@pytest.mark.parametrize("block", [50_000_000, 300])
def test_benchmark_search_equals_comparing_all_windows(spark, odd_docs, block):
    words = prose(1, 120).split()
    items = [(1, " ".join(words[20:45])), (2, "one"), (3, None), (4, prose(70, 30)), (None, "one two"),
             (5, "x " + " ".join(words[40:49])), (6, " ".join(words[60:72]).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(odd_docs, benchmark, "hits", block_chars=block).collect()
    for row in found:
        text, hit, ids = decontamination.plain_words(row.text), set(), set()
        for item, passage in items:
            own = decontamination.plain_words(passage)
            for k in range(max(1, len(own) - 9)) if own else ():
                window = own[k:k + 10]
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids |= {str(item)} - {"None"}
        spans = {i for s, e in zip(row.hits.starts, row.hits.ends) for i in range(s, e)}
        assert (row.hits.n_words, spans, row.hits.items) == (len(text), hit, sorted(ids))


def test_license_notices_are_found_when_wrapped_or_repeated():
    notices = licenses.Notices(licenses.NOTICES)
    text = f"{prose(1, 30)}\nReleased under\nthe MIT License. {prose(2, 30)} Released under the MIT license\n{prose(3, 9)}"
    assert [(n, c, f) for n, c, f, _ in notices.find(text, 0.8)] == [("MIT", 1.0, 30), ("MIT", 1.0, 65)]
    assert notices.find(prose(4, 500), 0.8) == notices.find(None, 0.8) == []
    assert licenses.patience(list("abcde"), list("xbcye")) == [(1, 1), (2, 2), (4, 4)]


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"), ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"), ("Released under the ISC License", "ISC"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"), ("Released under the Other License", None),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "BSD clauses")])
def test_license_variants_are_told_apart(text, name):
    found = licenses.Notices(licenses.NOTICES).find(f"{prose(1, 30)} {text}. {prose(2, 30)}", 0.8)
    assert [n for n, *_ in found] == ([name] if name else [])


def test_license_notice_is_found_without_its_longest_words():
    text = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the "
            "Software without limitation")
    assert [n for n, *_ in licenses.Notices(licenses.NOTICES).find(text, 0.8)] == ["MIT permission"]


def test_urls_get_the_longest_rule(spark):
    urls = ["http://a.example.net/en/1", "https://B.EXAMPLE.net/de/?q=/en/", "http://example.com/de/x#y", None, "no address",
            "ftp://x.org/fr/", "http://spam-site.com/", "http://net/", "http://net", "http://internet/", "a://b://net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    actions = {k: a for a, k in url_filter.RULES}
    for r in url_filter.judge(pages, url_filter.RULES, url_filter.UNWANTED).collect():
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [k for k in actions if f".{host}".endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/"):])]
        rule = max(fit, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (actions[rule] if rule else "block" if "spam" in host else "allow")


def test_language_falls_back_to_shorter_grams(spark):
    rows = [("der hund und die katze", "de"), ("the dog and the cat", "en")] * 5
    model = language.fit_languages(spark.createDataFrame(rows, "text string, label string"))
    texts = ["der katzen", "the dogs", None, "12 !?", ""]
    got = language.predict(model, texts, language._Scores(model))
    assert [p for p, _ in got] == ["de", "en", "und", "und", "und"] and all(0 <= s <= 1 for _, s in got)


def test_rare_languages_are_learned_from_a_large_corpus(spark, tmp_path):
    # Invented languages, made up for the test: one has 6,000 texts, the other 6.
    rows = [(i, prose(i, 12), "aa") for i in range(6_000)]
    rows += [(i, f"vexu zyq wyx {i} vexu jyx", "zz") for i in range(6_000, 6_006)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = language.document_languages(spark, str(tmp_path)).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id < 6_000 else "zz") for r in got)


@pytest.mark.parametrize("known", [(200_000, 1_000_000), (200_000, 5), (7, 5)])
def test_language_model_counts_and_normalises(spark, odd_docs, known):
    counts = stored(language_model.word_counts(odd_docs), "test-words")
    model = language_model.fit(odd_docs, counts, *known)
    texts = [r.text for r in odd_docs.collect()]
    n = Counter(w for t in texts for w in [*lower_words(t), b""])
    total, types = sum(n.values()), len(n)
    if types <= known[0]:
        own = model.known
        weights = {(r.context, r.word): r.weight for r in model.weights.collect()}
        kept = list(language_model._KEPT)
        for c in (0, 1, types - 1):
            context = np.full(types + 1, c)
            served = np.vstack([own.served[:, kept], np.zeros(len(kept))])  # the last row is any new word
            rest = language_model._shared_part(own.opened[context][:, [k + 1 for k in kept]], served, own)
            seen = sum(weights.get((c, w), 0) for w in range(types))
            assert math.isclose((rest.sum() + seen) / (language_model.STRENGTH + own.counts[c]), 1, abs_tol=1e-6)
    rows = language_model.score_texts(odd_docs, model).collect()
    want = sorted(sum(math.log10((n[w] + 0.1) / (total + 0.1 * (types + 1))) for w in [*lower_words(t), b""]) for t in texts)
    assert np.allclose(sorted(r.base_score for r in rows), want) and all(r.n_known == r.n_tokens for r in rows)
    assert all(r.score < 0 for r in rows)
    new = spark.createDataFrame([(1, "entirely unseen words")], "doc_id long, text string")
    assert language_model.score_texts(new, model).select(F.col("n_known")).first()[0] == 1


@pytest.mark.parametrize("known_words", [200_000, 10])
def test_language_model_keeps_evidence_of_rare_pairs(spark, known_words):
    # Invented words, made up for the test; all second words end alike.
    docs = spark.createDataFrame([(i, f"a{i}x b{i}x") for i in range(5_000)] * 2, "doc_id long, text string")
    model = language_model.fit(docs, stored(language_model.word_counts(docs), "test-words"), known_words)
    asked = spark.createDataFrame([(1, "a4000x b4000x"), (2, "a4000x b4001x")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(asked, model).collect()}
    assert score[1] > score[2] + 2


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for size in (3, 12, 60, 200, 400, 900, 3000):
        for _ in range(60):  # two sets that are just similar enough
            union = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
            apart = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
            cut = rng.integers(0, len(apart) + 1)
            a, b = np.delete(union, apart[:cut]), np.delete(union, apart[cut:])
            assert np.intersect1d(near_duplicates.part_keys(a, percent), near_duplicates.part_keys(b, percent)).size

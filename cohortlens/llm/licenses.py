"""Finds license notices in texts by patience alignment with known notices.

Words that occur once in both the passage and the notice are anchors. Their longest increasing
subsequence splits both into gaps, which are aligned the same way. The share of the notice that
is aligned tells how much of it the text holds, however it is wrapped or slightly reworded.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.corpus import read_corpus
from cohortlens.llm.decontamination import plain_words

MIN_COVERAGE = 0.8
# Words that tell licenses apart, besides numbers. They must agree wherever a notice is found.
_TELLING = frozenset(
    b"affero apache artistic boost bsd by cc cc0 commons eclipse european general gnu isc lesser library mit mozilla "
    b"nc nd noderivatives noderivs noncommercial sa sharealike wtfpl zero zlib".split())
_COMMON = frozenset([b"by", b"general", b"library", b"mit"])  # telling words that ordinary texts are full of


def _usual_notices() -> dict[str, str]:
    """Usual wording of license notices. A name's second word tells notices of one license apart."""
    out = {
        "Apache-1.1": "Licensed under the Apache License, Version 1.1",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "Artistic-2.0": "Licensed under the Artistic License 2.0",
        "BSD": "Use of this source code is governed by a BSD-style license",
        "BSD license": "Released under the BSD License",
        "BSD clauses": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met",
        "BSD-2-Clause": "Released under the BSD 2-Clause License",
        "BSD-3-Clause": "Released under the BSD 3-Clause License",
        "BSD-3-Clause endorsement": "may be used to endorse or promote products derived from this software without "
                                    "specific prior written permission",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
        "CC0-1.0": "Licensed under CC0 1.0",
        "CC0-1.0 name": "Creative Commons Zero 1.0 Universal",
        "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
        "EPL-1.0 version": "made available under the terms of the Eclipse Public License 1.0",
        "EPL-2.0": "made available under the terms of the Eclipse Public License v2.0",
        "EPL-2.0 version": "made available under the terms of the Eclipse Public License 2.0",
        "EUPL-1.2": "Licensed under the European Union Public Licence, version 1.2",
        "ISC": "Released under the ISC License",
        "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                          "without fee is hereby granted",
        "MIT": "Released under the MIT License",
        "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                          "software and associated documentation files, to deal in the Software without restriction",
        "MPL-1.1": "subject to the Mozilla Public License Version 1.1",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Unlicense": "This is free and unencumbered software released into the public domain",
        "WTFPL": "Released under the WTFPL License",
        "Zlib": "Released under the zlib License",
        "reserved": "All rights reserved",
    }
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    for kind in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA"):
        long = "-".join(parts[p] for p in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out[f"CC-{kind}-{version}"] = f"Licensed under CC {kind} {version}"
            out[f"CC-{kind}-{version} name"] = f"Creative Commons {long} {version}"
            if "ND" in kind:
                older = long.replace("NoDerivatives", "NoDerivs")
                out[f"CC-{kind}-{version} derivs"] = f"Creative Commons {older} {version}"
    for short, name, versions in (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)),
                                  ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
        work = f"This work is licensed under the GNU {name} Public License"
        program = ("is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   f"{name} Public License as published by the Free Software Foundation")
        out[short], out[f"{short} program"] = work, program  # no version given
        for v in versions:
            full = v if "." in v else f"{v}.0"
            out[f"{short}-{full}"] = f"{work}, version {v}"
            out[f"{short}-{full} program"] = f"{program}, either version {v} of the License"
    return out


NOTICES = _usual_notices()


def _tells(word: bytes) -> bool:
    return word in _TELLING or word.strip(b"v").isdigit()


def patience(a: list, b: list, at: int = 0, bt: int = 0) -> list[tuple[int, int]]:
    """Places ``(in a, in b)`` of aligned words, in order."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    start = [(at + i, bt + i) for i in range(head)]
    end = [(at + len(a) - i, bt + len(b) - i) for i in range(tail, 0, -1)]
    a, b, at, bt = a[head:len(a) - tail], b[head:len(b) - tail], at + head, bt + head
    once_a, once_b = Counter(a), Counter(b)
    place = {w: i for i, w in enumerate(b) if once_b[w] == 1}
    pairs = [(i, place[w]) for i, w in enumerate(a) if once_a[w] == 1 and w in place]
    ends: list[int] = []  # smallest last place in b of an increasing run of each length
    runs: list[int] = []  # which pair that is
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        size = bisect_left(ends, j)
        before[k] = runs[size - 1] if size else -1
        ends[size:size + 1], runs[size:size + 1] = [j], [k]
    anchors, k = [], runs[-1] if runs else -1
    while k >= 0:
        anchors.append(pairs[k])
        k = before[k]
    middle, i, j = [], 0, 0
    for x, y in reversed(anchors):
        middle += patience(a[i:x], b[j:y], at + i, bt + j) + [(at + x, bt + y)]
        i, j = x + 1, y + 1
    if anchors:
        middle += patience(a[i:], b[j:], at + i, bt + j)
    return start + middle + end


class Notices:
    """Known notices, indexed by words that point out where to align.

    A telling word must be there, so one is enough. Other notices have their longest words, one
    more than may be missing.
    """

    def __init__(self, notices: dict[str, str], min_coverage: float = MIN_COVERAGE):
        self.words = {name: plain_words(text) for name, text in notices.items()}
        self.markers: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            missing = len(words) - math.ceil(min_coverage * len(words) - 1e-9)
            sure = [w for w in words if w in _TELLING and w not in _COMMON]
            for word in sure[:1] or sorted(set(words), key=lambda w: (-len(w), w))[:missing + 1]:
                self.markers[word].append((name, words.index(word)))

    @staticmethod
    def _agree(words: list[bytes], notice: list[bytes], pairs: list[tuple[int, int]]) -> bool:
        """Whether the telling words of the notice are those between the first and last aligned word."""
        return [w for w in words[pairs[0][0]:pairs[-1][0] + 1] if _tells(w)] == [w for w in notice if _tells(w)]

    def find(self, text: str | None, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """``(notice, coverage, first word, last word)``; of overlapping ones the fullest match."""
        words = plain_words(text)
        found, hits = self.markers.keys() & set(words), []
        if not found:
            return []
        for place, word in enumerate(words):
            for name, at in self.markers[word] if word in found else ():
                notice = self.words[name]
                slack = 2 + len(notice) // 4
                low = max(0, place - at - slack)
                pairs = patience(words[low:place - at + len(notice) + slack], notice, low)
                coverage = len(pairs) / len(notice)
                if (coverage >= min_coverage and pairs[-1][0] - pairs[0][0] < len(notice) + slack
                        and self._agree(words, notice, pairs)):
                    hits.append((len(pairs), coverage, name, pairs[0][0], pairs[-1][0]))
        best: list[tuple[str, float, int, int]] = []
        for _, coverage, name, first, last in sorted(set(hits), key=lambda h: (-h[0] * h[1], h[2], h[3])):
            if all(last < f or first > t for _, _, f, t in best):
                best.append((name, coverage, first, last))
        return sorted(best, key=lambda h: h[2])


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per notice found in a text of ``doc_id``, ``text``.

    ``coverage`` is the share of the notice's words that the text holds in order, between
    ``first_word`` and ``last_word``. Null and empty texts have no notice.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = notices or NOTICES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Notices(known, min_coverage)
        for batch in batches:
            rows = [(k, *hit) for k, text in enumerate(batch["text"]) for hit in index.find(text, min_coverage)]
            out = pd.DataFrame(rows, columns=["row", "license", "coverage", "first_word", "last_word"])
            out.insert(0, "doc_id", batch["doc_id"].take(out["row"].astype(int)).to_numpy())
            yield out.drop(columns="row")

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document of a corpus."""
    return scan_licenses(read_corpus(spark, folder, "documents"))

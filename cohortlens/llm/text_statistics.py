"""Statistics of whole texts that quality rules are written in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.corpus import give_back_memory

REPEAT_WINDOW = 8
_SPACES, _SYMBOLS, _CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "capital_share", "mark_share", "dup_line_share", "repeat_share", "distinct_share",
          "mean_word_chars"]


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words in windows of ``size`` (a power of two) words that occur twice or more in the text."""
    if len(words) <= size:
        return 0
    first: dict[bytes, int] = {}
    codes = np.array(list(map(first.setdefault, words, range(len(words)))), dtype=np.int64)
    step = 1
    while step < size:  # codes of windows twice as long, equal only for equal words
        _, codes = np.unique(codes[:-step] << 32 | codes[step:], return_inverse=True)
        if codes.max() + 1 == len(codes):
            return 0
        step *= 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    n, size = len(words), len(data)

    def count(characters: bytes) -> int:
        return size - len(data.translate(None, characters))

    chars = len(text or "") - count(_SPACES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols, dup, repeat = count(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    return (n, chars, symbols, dup, repeat, symbols * per_char, count(_CAPITALS) * per_char,
            count(_MARKS) * per_char, dup / max(len(lines), 1), repeat * per_word, len(set(words)) * per_word,
            chars * per_word)


def text_statistics(text: Column | str) -> Column:
    """Struct of counts and shares of each whole text; all zero for a null or empty one."""

    @F.pandas_udf(", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES]))
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([_measure(t) for t in texts], columns=COUNTS + SHARES)
        give_back_memory()
        return rows

    return measure(text)

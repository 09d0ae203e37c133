"""Language of texts by word frequency, with shorter and shorter character n-grams for new words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import id_fold, read_corpus, sample_of_each, stored

SAMPLE_ROWS = 1_000  # documents of each language to learn from
MIN_COUNT = 3  # rarer words and n-grams are left out, but not of languages with so few texts:
FEW_TEXTS = 10
LONGEST_GRAM = 5
UNKNOWN = "und"
_CACHED_WORDS = 500_000
# Everything in ASCII that is no letter separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """``tables[n]`` has the log frequencies per language of n-grams, ``tables[0]`` of whole words."""
    languages: list[str]
    tables: list[dict[str, np.ndarray]]


def _words(text: str | None) -> list[str]:
    return text.lower().encode().translate(_LETTERS).decode().split() if text else []


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams with its ends marked."""
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Count words and n-grams per language in a sample with ``text`` and ``label`` (the language)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            words: Counter = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words.update((label, w) for w in _words(text))
                counts[label, -1, ""] += 1
            for (label, word), n in words.items():
                counts[label, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        counts[label, size, gram] += n
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["label", "size", "gram", "n"])

    counted = stored(sample.mapInPandas(count, "label string, size int, gram string, n long")
                     .groupBy("label", "size", "gram").agg(F.sum("n").alias("n")), "language-counts")
    few = counted.where((F.col("size") < 0) & (F.col("n") < FEW_TEXTS)).select("label", F.lit(True).alias("few"))
    rows = (counted.where(F.col("size") >= 0).join(F.broadcast(few), "label", "left")
            .where((F.col("n") >= MIN_COUNT) | F.col("few")).drop("few").toPandas())
    languages = sorted(rows["label"].unique())
    tables: list[dict[str, np.ndarray]] = []
    for size in range(LONGEST_GRAM + 1):
        own = rows[rows["size"] == size]
        grams, at = np.unique(own["gram"].to_numpy(dtype=object), return_inverse=True)
        counts = np.zeros((len(grams), len(languages)))
        counts[at, np.searchsorted(languages, own["label"])] = own["n"]
        total = np.maximum(counts.sum(axis=0), 1)
        # What a language lacks weighs the same in all, however few texts one has.
        tables.append(dict(zip(grams, np.log(counts / total + 0.1 / total.max()))) if len(grams) else {})
    return LanguageModel(languages, tables)


def word_scores(model: LanguageModel, word: str) -> np.ndarray:
    """Log frequency of a word per language; of its longest known n-grams if the word is new."""
    known = model.tables[0].get(word)
    if known is not None:
        return known
    for size in range(LONGEST_GRAM, 0, -1):
        found = [s for g in _grams(word, size) if (s := model.tables[size].get(g)) is not None]
        if found:
            return np.add.reduce(found) / len(found)
    return np.zeros(len(model.languages))


class _Scores:
    """Scores of the words met so far, kept in one matrix; it starts anew when full."""

    def __init__(self, model: LanguageModel):
        self.model, self.row, self.matrix = model, {}, np.zeros((_CACHED_WORDS, len(model.languages)))

    def total(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.row)
        if len(self.row) + len(new) > len(self.matrix):
            self.row.clear()
            new = set(words)
        if len(new) > len(self.matrix):
            return sum(word_scores(self.model, w) for w in words)
        for word in new:
            self.matrix[len(self.row)] = word_scores(self.model, word)
            self.row[word] = len(self.row)
        return self.matrix[list(map(self.row.__getitem__, words))].sum(axis=0)


def predict(model: LanguageModel, texts, scores: _Scores) -> list[tuple[str, float]]:
    """Language and its share of the total probability for each text."""
    out = []
    for text in texts:
        words = _words(text)
        if not model.languages or not any(w.isalpha() for w in words) and not any(map(str.isalpha, text or "")):
            out.append((UNKNOWN, 0.0))
            continue
        total = scores.total(words)
        best = int(np.argmax(total))
        out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
    return out


def language(model: LanguageModel, spark: SparkSession, text: Column | str) -> Column:
    """Struct ``lang_pred``, ``score``; ``und`` and 0 for a text that is null or has no letter."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        scores = _Scores(own)
        for texts in batches:
            yield pd.DataFrame(predict(own, texts, scores), columns=["lang_pred", "score"])

    return predicted(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those never learned from."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = docs.where(id_fold(F.col("doc_id"), 5) != 0)
    model = fit_languages(sample_of_each(learned, "lang", SAMPLE_ROWS))
    return docs.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       language(model, spark, "text").alias("p")).select("doc_id", "held_out", "p.*")

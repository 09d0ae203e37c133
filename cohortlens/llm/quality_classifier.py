"""Quality scores by nearest-neighbour voting among labelled documents in a latent space.

Terms are pairs of neighbouring bytes plus a few marks of style. A truncated singular value
decomposition of the labelled documents gives the latent vectors; each document is compared
with all of them in blocks, exactly, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import give_back_memory, id_fold, labelled_sample, read_corpus

SAMPLE_ROWS = 8_000
TERMS, MARKS = 2048, 3
MARK_WEIGHT = 10  # a few marks against thousands of byte pairs
DIMENSIONS, NEIGHBOURS = 48, 25
KEEP_FROM = 0.3
_BLOCK = 128  # texts compared at once; each needs a row of all similarities


class Neighbours(NamedTuple):
    """Latent vectors of the labelled documents (unit length), their labels and the projection."""
    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts) -> np.ndarray:
    """Damped term frequencies of each text, one row per text."""
    out = np.zeros((len(texts), TERMS + MARKS), dtype=np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode()
        if len(data) < 2:
            continue
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
        pairs = ((codes[:-1] << 8 | codes[1:]) * np.uint32(2654435761)) >> np.uint32(21)
        row[:TERMS] = np.bincount(pairs, minlength=TERMS) / (len(data) - 1)
        words = data.split()
        n = max(1, len(words))
        row[TERMS:] = (sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(words)) / n,
                       sum(map(bytes.isupper, words)) / n)
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _leading_axes(rows: np.ndarray, seed: int = 3) -> np.ndarray:
    """The strongest right singular vectors, by subspace iteration from random ones."""
    axes = np.random.default_rng(seed).standard_normal((rows.shape[1], DIMENSIONS + 16)).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd((rows @ axes).T @ (rows @ axes))
    return np.ascontiguousarray((axes @ turn.T)[:, :DIMENSIONS])


def fit_neighbours(sample: DataFrame) -> Neighbours:
    """The latent space and vectors of a bounded sample with ``text`` and ``label`` (0 or 1)."""

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype(float),
                                "terms": [r.astype(np.float16).tobytes() for r in term_counts(batch["text"])]})

    rows = sample.mapInPandas(terms, "label double, terms binary").toPandas().sort_values(["terms", "label"])
    if rows.empty:
        rows = pd.DataFrame({"label": [0.5], "terms": [np.zeros(TERMS + MARKS, np.float16).tobytes()]})
    matrix = np.frombuffer(b"".join(rows["terms"]), dtype=np.float16).reshape(len(rows), -1).astype(np.float32)
    weights = 1 / (matrix.std(axis=0) + 0.01)
    weights[TERMS:] *= MARK_WEIGHT
    weighted = matrix * weights
    projection = _leading_axes(weighted)
    return Neighbours(weights, projection, _unit(weighted @ projection), rows["label"].to_numpy(dtype=np.float32))


def vote(model: Neighbours, texts) -> np.ndarray:
    """Share of the nearest neighbours' similarity that speaks for label 1."""
    out = np.empty(len(texts))
    k = min(NEIGHBOURS, len(model.labels))
    for lo in range(0, len(texts), _BLOCK):
        own = _unit((term_counts(texts[lo:lo + _BLOCK]) * model.weights) @ model.projection)
        near = own @ model.vectors.T
        top = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6) ** 4
        out[lo:lo + _BLOCK] = (weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(out, 0.0, 1.0)


def quality_score(model: Neighbours, spark: SparkSession, text: Column | str) -> Column:
    """Score of a text column, 0 to 1; null and empty texts are scored like an empty one."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = vote(Neighbours(*shared.value), texts.tolist())
        give_back_memory()
        return pd.Series(scores)

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """Learn from labelled documents outside fold 0 of 5, which stays for measuring accuracy."""
    return fit_neighbours(labelled_sample(docs, labels.where(id_fold(F.col("doc_id"), 5) != 0), "quality",
                                          sample_rows))


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, unchanged."""
    model = fit_on_labels(docs, labels)
    return docs.where(quality_score(model, docs.sparkSession, "text") >= KEEP_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document; ``held_out`` marks those never learned from."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_corpus(spark, folder, "labels"))
    return docs.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       quality_score(model, spark, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))

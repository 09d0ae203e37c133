"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with their columns;
the last one returns the packed token pieces. ``folder`` holds the ``labels`` and ``benchmark``
tables. Rows without text are treated as empty documents, which the quality rules drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from cohortlens.llm.corpus import read_corpus, stored

ENCODER_UNITS = 150_000  # words whose ids a task keeps; Python workers of earlier stages hold memory as well


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    return quality_classifier.without_rejected(docs, read_corpus(spark, folder, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base limits or a learned rule."""
    return quality_rules.without_poor(docs, read_corpus(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word n-grams."""
    return near_duplicates.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and give every piece, with its token ids, a place in a sequence."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), cached_units=ENCODER_UNITS)
    return packing.pack(stored(pieces, "token-pieces"))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus in ``folder``; every stage's result is stored before the next."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

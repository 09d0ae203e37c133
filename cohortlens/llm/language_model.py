"""Scores texts with a hierarchical Pitman-Yor model of words given the word before.

Every word is a context of its own: a restaurant whose customers are the words seen after it. Its
tables are the customers of one parent restaurant that all contexts share. How many tables serve
each word is sampled by Gibbs sweeps, and the predictions of the sweeps are averaged.

The counts of word pairs are a stored table. A sweep seats each pair in a task, given the table
counts of its two words, and passes on only how many tables each word now has. So the pairs of a
frequent word are spread over tasks. Tasks hold the counts of the most frequent words and pairs;
the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import id_fold, lower_words, read_corpus, stored

KNOWN_WORDS = 200_000  # most frequent words whose counts every task holds; the others are joined
KNOWN_PAIRS = 1_000_000  # the same for pairs of words, at most
SWEEPS, BURN_IN = 6, 2
DISCOUNT, STRENGTH = 0.75, 1.0
END = b""  # the end of a text, which no word equals
SMOOTHING = 0.1
_TEXTS = 500  # texts whose words are looked up together
_POSITIVE = (1 << 63) - 1
_KEPT = range(BURN_IN, SWEEPS)  # sweeps whose predictions are averaged


class Known(NamedTuple):
    """What every task holds: frequent words by falling count, and frequent pairs by key.

    ``opened[:, k]`` are the tables in a word's own restaurant after ``k`` sweeps, ``served[:, k]``
    those that serve it elsewhere; ``tables[k]`` is their total.
    """
    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    opened: np.ndarray
    served: np.ndarray
    tables: np.ndarray
    pairs: np.ndarray
    pair_weights: np.ndarray


class Restaurants(NamedTuple):
    """``rare`` has the counts of all other words, ``weights`` what each pair adds to its shared part."""
    known: Known
    rare: DataFrame
    weights: DataFrame


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs over all texts, and how many texts end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(lower_words(text))
            counts[END] += len(batch)
            if len(counts) > 1_000_000:
                yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})
                counts.clear()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of word codes."""
    return context * np.int64(0x1E3779B97F4A7C15) + word * np.int64(0x42B2AE3D27D4EB4F)


class _Codes:
    """Words as numbers: the rank of a known word, a negative 63-bit hash of any other."""

    def __init__(self, words: list[bytes]):
        self.rank = {w: i for i, w in enumerate(words)}

    def of(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts and words of all texts, and where each text starts. Every text ends with END."""
        split = [[*lower_words(t), END] for t in texts]
        words = list(chain.from_iterable(split))
        code = np.fromiter(map(self.rank.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        new = np.flatnonzero(code < 0)
        if len(new):
            others = np.empty(len(new), dtype=object)
            others[:] = [words[i] for i in new]
            code[new] = pd.util.hash_array(others, categorize=False).view(np.int64) | np.int64(-1 << 63)
        starts = np.cumsum([0, *map(len, split)])[:-1]
        return np.roll(code, 1), code, starts


def pair_counts(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """How often each ``word`` follows each ``context``, by codes."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), _TEXTS):
                context, word, _ = codes.of(batch["text"][lo:lo + _TEXTS])
                _, first, n = np.unique(pair_key(context, word), return_index=True, return_counts=True)
                yield pd.DataFrame({"context": context[first], "word": word[first], "n": n})

    return (docs.select("text").mapInPandas(count, "context long, word long, n long").groupBy("context", "word")
            .agg(F.sum("n").alias("n")))


def seat(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating the customers of each dish again, given everyone else's seats.

    ``new_table`` is the weight of opening a table. Customers sit down one by one at first, then
    in growing groups, since one more customer hardly changes the odds of a large table.
    """
    tables = np.ones(len(customers))
    seated, active = np.ones(len(customers), dtype=np.int64), np.flatnonzero(customers > 1)
    while len(active):
        now, group = seated[active], np.minimum(np.maximum(1, seated[active] // 8), customers[active] - seated[active])
        odds = new_table[active] / (now - DISCOUNT * tables[active] + new_table[active])
        tables[active] += rng.binomial(group, np.clip(odds, 0, 1))
        tables[active] = np.minimum(tables[active], now + group)
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


def parent_share(served: np.ndarray, tables: float, types: int) -> np.ndarray:
    """Probability of words in the shared restaurant; 0 tables stand for all words never seen."""
    return (np.where(served > 0, served - DISCOUNT, 0) + (STRENGTH + DISCOUNT * types) / (types + 1)) / (
        STRENGTH + tables)


def _held(codes: np.ndarray, known: np.ndarray, joined: pd.Series) -> np.ndarray:
    """Counts of known words from the array all tasks hold, of others as joined; 0 for new words."""
    out = joined.fillna(0).to_numpy(dtype=float, copy=True)
    at = codes >= 0
    out[at] = known[codes[at]]
    return out


def _with_rare(rows: DataFrame, rare: DataFrame, of_context: list[str], of_word: list[str]) -> DataFrame:
    """Add the counts of rare contexts and words to rows of pairs; null for known and new words.

    Known words get a key that matches nothing and differs by pair, so no frequent word is gathered.
    """
    for side, columns in (("context", of_context), ("word", of_word)):
        key = F.when(F.col(side) < 0, F.col(side)).otherwise(F.xxhash64("context", "word").bitwiseAND(F.lit(_POSITIVE)))
        other = rare.select(F.col("word").alias("_key"), *[F.col(c).alias(f"{side}_{c}") for c in columns])
        rows = rows.withColumn("_own", key).join(other, F.col("_own") == F.col("_key"), "left").drop("_own", "_key")
    return rows


def _all_pairs(pairs: DataFrame, rare: DataFrame, sweeps: list[int]) -> DataFrame:
    """Pairs with the table counts of their rare words; pairs of known words are not moved."""
    of_context, of_word = [f"opened{k}" for k in sweeps], [f"served{k}" for k in sweeps]
    known = (F.col("context") >= 0) & (F.col("word") >= 0)
    none = {f"{side}_{c}": F.lit(None).cast("double")
            for side, columns in (("context", of_context), ("word", of_word)) for c in columns}
    return pairs.where(known).withColumns(none).unionByName(
        _with_rare(pairs.where(~known), rare, of_context, of_word))


def _seated(batch: pd.DataFrame, known: Known, sweep: int) -> np.ndarray:
    """Tables of each pair in a sweep. The same batch gets the same seats each time."""
    context, word = batch["context"].to_numpy(), batch["word"].to_numpy()
    opened = _held(context, known.opened[:, sweep], batch[f"context_opened{sweep}"])
    served = _held(word, known.served[:, sweep], batch[f"word_served{sweep}"])
    rng = np.random.default_rng([sweep, len(batch), int(context[0]) & _POSITIVE, int(word[0]) & _POSITIVE])
    return seat(batch["n"].to_numpy(), (STRENGTH + DISCOUNT * opened) * parent_share(
        served, known.tables[sweep], known.types), rng)


def _sweep(pairs: DataFrame, rare: DataFrame, known: Known, sweep: int) -> DataFrame:
    """Tables that the repeated pairs of each word have after a sweep."""
    shared = pairs.sparkSession.sparkContext.broadcast(tuple(known))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Known(*shared.value)
        sums = np.zeros((2, len(own.words)))
        for batch in batches:
            if len(batch):
                now = _seated(batch, own, sweep)
                for k, side in enumerate(("context", "word")):
                    code = batch[side].to_numpy()
                    at = code >= 0
                    sums[k] += np.bincount(code[at], now[at], minlength=len(own.words))
                    other = np.zeros((2, int((~at).sum())))
                    other[k] = now[~at]
                    yield pd.DataFrame({"word": code[~at], "opened": other[0], "served": other[1]})
        used = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"word": used, "opened": sums[0, used], "served": sums[1, used]})

    return (_all_pairs(pairs, rare, [sweep]).mapInPandas(tables, "word long, opened double, served double")
            .groupBy("word").agg(F.sum("opened").alias("opened"), F.sum("served").alias("served")))


def _pair_weights(pairs: DataFrame, rare: DataFrame, known: Known) -> DataFrame:
    """Customers of each repeated pair less the discount of its tables, averaged over the kept sweeps."""
    shared = pairs.sparkSession.sparkContext.broadcast(tuple(known))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Known(*shared.value)
        for batch in batches:
            if len(batch):
                tables = sum(_seated(batch, own, k) for k in _KEPT) / len(_KEPT)
                yield batch[["context", "word", "n"]].assign(weight=batch["n"] - DISCOUNT * tables)

    return _all_pairs(pairs, rare, list(_KEPT)).mapInPandas(
        weigh, "context long, word long, n long, weight double")


def fit(docs: DataFrame, counts: DataFrame, known_words: int = KNOWN_WORDS,
        known_pairs: int = KNOWN_PAIRS) -> Restaurants:
    """Learn from the texts of ``docs`` and their stored :func:`word_counts`."""
    top = counts.orderBy(F.desc("n"), "word").limit(known_words).toArrow()
    words, word_n = top["word"].to_pylist(), top["n"].to_numpy().astype(np.float64)
    size = counts.agg(F.sum("n").alias("tokens"), F.count("n").alias("types")).first()
    pairs = stored(pair_counts(docs, words), "word-pairs")
    once = F.sum((F.col("n") == 1).cast("double"))
    own = pairs.groupBy("context").agg(F.count("n").cast("double").alias("opened0"), once.alias("opened_once"))
    seats = stored(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("n").cast("double").alias("served0"),
                                             once.alias("served_once"))
                   .join(own.withColumnRenamed("context", "word"), "word"), "word-tables")
    rare = seats.where(F.col("word") < 0)
    first = seats.where(F.col("word") >= 0).toPandas().sort_values("word")
    opened, served = np.zeros((2, len(words), SWEEPS + 1))
    opened[:, 0], served[:, 0] = first["opened0"], first["served0"]
    tables = np.zeros(SWEEPS + 1)
    tables[0] = seats.agg(F.sum("served0")).first()[0] or 0
    known = Known(words, word_n, size.tokens or 0, size.types, opened, served, tables,
                  np.zeros(0, np.int64), np.zeros(0))
    repeated = pairs.where(F.col("n") > 1)
    single = float(seats.agg(F.sum("served_once")).first()[0] or 0)
    for k in range(SWEEPS):
        now = stored(_sweep(repeated, rare, known, k), "sweep")
        moved = now.where(F.col("word") >= 0).toArrow()
        at = moved["word"].to_numpy()
        opened[:, k + 1], served[:, k + 1] = first["opened_once"], first["served_once"]
        opened[at, k + 1] += moved["opened"].to_numpy()
        served[at, k + 1] += moved["served"].to_numpy()
        tables[k + 1] = single + (now.agg(F.sum("served")).first()[0] or 0)
        rare = stored(rare.join(now, "word", "left").withColumns({
            f"{c}{k + 1}": F.col(f"{c}_once") + F.coalesce(c, F.lit(0.0)) for c in ("opened", "served")})
            .drop("opened", "served"), "rare-words")
    weights = stored(_pair_weights(repeated, rare, known), "pair-weights")
    sizes = weights.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    fit_in = sizes["n"][sizes["count"].cumsum() <= known_pairs]
    if len(fit_in):
        held = weights.where(F.col("n") >= int(fit_in.min())).toArrow()
        key = pair_key(held["context"].to_numpy(), held["word"].to_numpy())
        order = np.argsort(key)
        known = known._replace(pairs=key[order], pair_weights=held["weight"].to_numpy()[order])
    return Restaurants(known, rare, weights.drop("n").unionByName(
        pairs.where(F.col("n") == 1).select("context", "word", F.lit(1 - DISCOUNT).alias("weight"))))


def _shared_part(opened: np.ndarray, served: np.ndarray, known: Known) -> np.ndarray:
    """Weight of words by the shared restaurant alone, from one column for each kept sweep."""
    return sum((STRENGTH + DISCOUNT * opened[:, i]) * parent_share(served[:, i], known.tables[k], known.types)
               for i, k in enumerate(_KEPT)) / len(_KEPT)


def score_texts(docs: DataFrame, model: Restaurants) -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``, ``text``.

    Both scores are log10 probabilities of the whole text and its end: of smoothed single-word
    frequencies, and of the model. A null or empty text is its end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model.known))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scale = float(np.log10(model.known.tokens + SMOOTHING * (model.known.types + 1)))
    after, before = [k + 1 for k in _KEPT], list(_KEPT)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Known(*shared.value)
        codes, row = _Codes(own.words), TaskContext.get().partitionId() << 40
        opened, served = own.opened[:, after], own.served[:, before]
        base, total = np.log10(own.counts + SMOOTHING) - scale, np.log10(STRENGTH + own.counts)
        for batch in batches:
            for lo in range(0, len(batch), _TEXTS):
                part = batch[lo:lo + _TEXTS]
                context, word, starts = codes.of(part["text"])
                pair, text = pair_key(context, word), np.repeat(np.arange(len(part)), np.diff([*starts, len(word)]))
                held = (context >= 0) & (word >= 0)
                at = np.flatnonzero(held)
                rest = _shared_part(opened[context[at]], served[word[at]], own)
                place = np.searchsorted(own.pairs, pair[at])
                found = place < len(own.pairs)
                found[found] = own.pairs[place[found]] == pair[at][found]
                done = np.log10(own.pair_weights[place[found]] + rest[found])
                sums = (np.bincount(text[at[found]], done, len(part))
                        - np.bincount(text[at], total[context[at]], len(part)))
                joined, rare = at[~found], np.flatnonzero(~held)
                cut = np.searchsorted(text[joined], np.arange(1, len(part)))
                cut_rare = np.searchsorted(text[rare], np.arange(1, len(part)))
                yield pd.DataFrame({
                    "row": row + np.arange(len(part)), "doc_id": part["doc_id"].to_numpy(),
                    "n_tokens": np.bincount(text, minlength=len(part)),
                    "n_known": np.bincount(text[at], minlength=len(part)),
                    "base": np.bincount(text[at], base[word[at]], len(part)), "own": sums,
                    "contexts": np.split(context[joined], cut), "words": np.split(word[joined], cut),
                    "rest": np.split(rest[~found], cut),
                    "rare_contexts": np.split(context[rare], cut_rare), "rare_words": np.split(word[rare], cut_rare)})
                row += len(part)

    def score_rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Known(*shared.value)
        for batch in batches:
            context, word = batch["context"].to_numpy(), batch["word"].to_numpy()
            opened = np.column_stack([_held(context, own.opened[:, k], batch[f"context_opened{k}"]) for k in after])
            served = np.column_stack([_held(word, own.served[:, k], batch[f"word_served{k}"]) for k in before])
            n = _held(word, own.counts, batch["word_n"])
            yield pd.DataFrame({
                "row": batch["row"], "context": context, "word": word, "rest": _shared_part(opened, served, own),
                "total": np.log10(STRENGTH + _held(context, own.counts, batch["context_n"])),
                "known": (n > 0).astype(np.int64), "base": np.log10(n + SMOOTHING) - scale})

    scored = stored(docs.select("doc_id", "text").mapInPandas(
        score, f"row long, doc_id {kind}, n_tokens long, n_known long, base double, own double, "
        "contexts array<long>, words array<long>, rest array<float>, rare_contexts array<long>, "
        "rare_words array<long>"), "scored-texts")
    frequent = scored.select("row", F.explode(F.arrays_zip("contexts", "words", "rest")).alias("p")).select(
        "row", F.col("p.contexts").alias("context"), F.col("p.words").alias("word"),
        F.col("p.rest").cast("double").alias("rest"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("known"),
        F.lit(0.0).alias("base"))
    rare = scored.select("row", F.explode(F.arrays_zip("rare_contexts", "rare_words")).alias("p")).select(
        "row", F.col("p.rare_contexts").alias("context"), F.col("p.rare_words").alias("word"))
    rare = _with_rare(rare, model.rare, ["n", *[f"opened{k}" for k in after]], ["n", *[f"served{k}" for k in before]])
    joined = frequent.unionByName(rare.mapInPandas(
        score_rare, "row long, context long, word long, rest double, total double, known long, base double"))
    sums = (joined.join(model.weights, ["context", "word"], "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("weight", F.lit(0.0)) + F.col("rest")) - F.col("total")).alias("more_own"),
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base")))
    zero = F.lit(0)
    return scored.select("row", "doc_id", "n_tokens", "n_known", "base", "own").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("own") + F.coalesce("more_own", zero)).alias("score"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; fold 0 of 10 is held out and never learned from."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    learned = docs.where(id_fold(F.col("doc_id"), 10) != 0)
    model = fit(learned, stored(word_counts(learned), "word-counts"))
    return score_texts(docs, model).select(
        "doc_id", (id_fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.known.tokens).cast("long").alias("train_tokens"), "base_score", "score")

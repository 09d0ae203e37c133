"""Groups documents whose word n-grams overlap almost entirely, exactly and without comparing all.

1. Texts with equal n-gram sets become one set.
2. Sets of similar size are cut into so many parts, by hash, that two similar sets must agree in
   one part at least. Sets that share a part are candidates.
3. Candidates meet in signature trees of bounded size, which find the similar pairs exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.corpus import free_name, give_back_memory, lower_words, read_corpus, stored, stored_for_now
from cohortlens.llm.signature_tree import linked_groups
from cohortlens.llm.url_filter import bloom_level, key_hashes, passes_level

TREE_BYTES = 16 << 20  # n-grams that meet in one signature tree
KEYS_AT_ONCE = 2_000_000  # part keys that a task sorts at a time
FILTERED_IDS = 10_000_000  # candidate ids whose Bloom filter (12 MB) is broadcast
SURE = 25  # parts in which two similar large sets are expected to agree at least
SET = "name long, elements binary"
KNOWN_WORDS = 100_000  # words whose hashes a task keeps
_CLASS = 1.5  # sets up to this many times larger are cut alike
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return (x ^ (x >> np.uint64(29))) * _A


class Shingler:
    """Distinct hashed n-grams of texts, with the hashes of words kept between texts."""

    def __init__(self, n: int):
        self.n, self.known = n, {}

    def elements(self, text: str | None) -> np.ndarray:
        """Sorted distinct n-grams; a shorter text counts as one, a text without words has none."""
        import xxhash

        words = lower_words(text)
        if not words:
            return np.zeros(0, dtype=np.uint64)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(self.known.__getitem__, words), dtype=np.uint64, count=len(words))
        n = min(self.n, len(words))
        out = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            out = _mix(out * _C + codes[i:len(codes) - n + 1 + i])
        out.sort()
        return out[np.concatenate([[True], out[1:] != out[:-1]])]


def _digest(elements: np.ndarray) -> int:
    """Signed 64-bit name of a set."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


@cache
def least_elements(size_class: int, parts: int, percent: int) -> int:
    """How many elements a part of a large set must have to get a key; 0 if all parts get one.

    Texts that share a passage agree in parts of one or two elements, which would link them all.
    Two similar sets also agree in many fuller parts, as hashes spread their differences: the answer is the
    highest number for which ``SURE`` such parts are expected at least, so that one is missed with
    a probability of ``exp(-SURE)``.
    """
    mean = percent / 100 * _CLASS ** size_class / parts
    agreeing = parts * np.exp(-(100 - percent) * 2 * _CLASS ** (size_class + 1) / (100 + percent) / parts)
    least, term = 0, np.exp(-mean)
    share = 1 - term  # of parts with more than ``least`` elements
    while agreeing * share >= SURE:
        least += 1
        term *= mean / least
        share -= term
    return least


def part_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; two sets with the given similarity have a key in common.

    Sets of sizes x and y differ in at most ``(100-p)/(100+p) * (x+y)`` elements. More
    parts than that leave one without a difference. Sizes are in classes cut alike; a set near
    the top of its class is also cut like the next one. Of large sets, only the fuller parts have keys.
    """
    size = len(elements)
    first = int(np.log(size) / np.log(_CLASS) + 1e-9)
    out = []
    for c in {first, int(np.log(size * 100 / percent) / np.log(_CLASS) + 1e-6)}:
        top = int(_CLASS ** (c + 1)) + 1
        parts = (100 - percent) * 2 * top // (100 + percent) * 11 // 10 + 2
        at = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as elements are
        used, starts = np.unique(at, return_index=True)
        # Elements of a part are summed after mixing.
        sums = np.zeros(parts, dtype=np.uint64)
        sums[used.astype(np.int64)] = np.add.reduceat(_mix(elements), starts)
        keys = _mix(sums + np.arange(parts, dtype=np.uint64) * _C + np.full(parts, c, dtype=np.uint64) * _B)
        # A similar set cannot differ in more parts than this. Only if the set fills no more could
        # the two agree in nothing but empty parts, which then need keys as well.
        if least := least_elements(c, parts, percent):
            out.append(keys[used[np.diff(np.append(starts, size)) >= least].astype(np.int64)])
            continue
        differing = int((100 - percent) * (size + min(size * 100 / percent, top)) / (100 + percent) + 1e-6)
        out.append(keys if len(used) <= differing else keys[used.astype(np.int64)])
    return np.concatenate(out).view(np.int64)


def _sets(docs: DataFrame, id_col: str, n: int, percent: int) -> tuple[DataFrame, Callable[[], None]]:
    """Name, size and part keys of each document's set, one row per document, and what deletes them."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n)
        for batch in batches:
            for lo in range(0, len(batch), 1_000):
                part = batch.iloc[lo:lo + 1_000]
                sets = [shingler.elements(t) for t in part["text"]]
                names = pd.array([_digest(s) if len(s) else None for s in sets], dtype="Int64")  # no rounding
                yield pd.DataFrame({"id": part[id_col].to_numpy(), "name": names,
                                    "size": [len(s) for s in sets],
                                    "keys": [part_keys(s, percent) if len(s) else None for s in sets]})
        shingler.known.clear()
        give_back_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    return stored_for_now(docs.select(F.col(id_col), F.col("text")).mapInPandas(
        describe, f"id {kind}, name long, size long, keys array<long>"), "shingle-sets")


def shared_keys(keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Distinct keys, ascending, each with its smallest name, and links from its other names to that one."""
    order = np.argsort(keys)
    keys, names = keys[order], names[order]
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    starts = np.flatnonzero(first)
    least = np.minimum.reduceat(names, starts) if len(starts) else names
    hubs = np.repeat(least, np.diff(np.append(starts, len(keys))))
    apart = names != hubs
    return keys[first], least, pd.DataFrame({"a": names[apart], "b": hubs[apart]}).drop_duplicates()


def _candidates(sets: DataFrame) -> DataFrame:
    """``(node, root)``: sets that share a part, directly or through others.

    Every task links the sets that meet in it and passes each key on once, so the key of a large
    group is no heavier than others. Tasks that own a range of keys link the rest.
    """
    keyed = sets.where("name is not null").select("name", "keys")
    least_parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least_parts, (keyed.agg(F.sum(F.size("keys"))).first()[0] or 0) // KEYS_AT_ONCE)

    def deal(keys: list[np.ndarray], names: list[np.ndarray]) -> pd.DataFrame:
        keys, names, links = shared_keys(np.concatenate(keys), np.concatenate(names))
        place = keys.view(np.uint64) ^ np.uint64(1 << 63)  # ascending, as keys are
        owners, starts = np.unique((place >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
        cuts = np.append(starts, len(keys))
        rows = [(int(owner), False, keys[lo:hi].tobytes(), names[lo:hi].tobytes())
                for owner, lo, hi in zip(owners, cuts, cuts[1:])]
        rows.append((TaskContext.get().partitionId() % parts, True, links["a"].to_numpy().tobytes(),
                     links["b"].to_numpy().tobytes()))
        return pd.DataFrame(rows, columns=["owner", "linked", "a", "b"])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, names, held = [], [], 0
        for batch in batches:
            for name, own in zip(batch["name"], batch["keys"]):
                keys.append(own)
                names.append(np.full(len(own), name, dtype=np.int64))
                held += len(own)
                if held >= KEYS_AT_ONCE:
                    yield deal(keys, names)
                    keys, names, held = [], [], 0
        if held:
            yield deal(keys, names)
        give_back_memory()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, names = [], []
        for batch in batches:
            for linked, *pair in zip(batch["linked"], batch["a"], batch["b"]):
                a, b = (np.frombuffer(x, dtype=np.int64) for x in pair)
                if linked:
                    yield pd.DataFrame({"a": a, "b": b})
                else:
                    keys.append(a)
                    names.append(b)
        if keys:
            yield shared_keys(np.concatenate(keys), np.concatenate(names))[2]
        give_back_memory()

    dealt = keyed.mapInPandas(meet, "owner int, linked boolean, a binary, b binary")
    return components(dealt.repartitionById(parts, F.col("owner")).mapInPandas(link, "a long, b long"))


def _trees(groups: DataFrame, percent: int) -> DataFrame:
    """``(name, tree)``: small groups share a tree; large ones are spread over pairs of blocks.

    Every two blocks of a large group whose sizes can be similar meet in one tree, so no tree
    outgrows ``TREE_BYTES`` by much more than one set, and no pair is missed.
    """
    step = -np.log(percent / 100)
    groups = groups.withColumn("band", F.floor(F.log("size") / step).cast("int"))
    bands = groups.groupBy("root", "band").agg((8 * F.sum("size")).alias("bytes"))
    whole = bands.groupBy("root").agg(F.sum("bytes").alias("total"))
    bands = stored(bands.join(whole, "root"), "group-bands")
    trees = 1 + (bands.agg(F.sum("bytes")).first()[0] or 0) // TREE_BYTES
    small = groups.join(whole.where(F.col("total") <= TREE_BYTES), "root").select(
        "name", F.struct(F.lit(0).cast("long").alias("root"), F.pmod(F.xxhash64("root"), F.lit(trees)).alias("a"),
                         F.lit(0).cast("long").alias("b")).alias("tree"))
    by_band = Window.partitionBy("root").orderBy("band")
    large = bands.where(F.col("total") > TREE_BYTES).withColumn("blocks", F.ceil(F.col("bytes") / (TREE_BYTES // 2)))
    large = large.withColumns({name: F.coalesce(F.max("blocks").over(by_band.rangeBetween(at, at)), F.lit(0))
                               for name, at in (("next", 1), ("last", -1))})
    rows = groups.join(large.select("root", "band", "blocks", "next", "last"), ["root", "band"])
    place = F.col("band").cast("long") * (1 << 20)
    own = place + F.pmod(F.xxhash64("name"), F.col("blocks"))

    def pairs(count: str, other: int) -> Column:
        """This block with each other one of a band, named by the lower one first."""
        blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda i: place + other * (1 << 20) + i)
        met = F.filter(F.slice(blocks, F.lit(1), F.col(count).cast("int")), lambda block: block != own)
        return F.transform(met, lambda block: F.struct(
            F.col("root").alias("root"), F.least(own, block).alias("a"), F.greatest(own, block).alias("b")))

    every = F.concat(pairs("blocks", 0), pairs("next", 1), pairs("last", -1))
    alone = F.array(F.struct(F.col("root").alias("root"), own.alias("a"), own.alias("b")))
    return small.union(rows.withColumn("_met", every).select("name", F.explode(
        F.when(F.size("_met") > 0, F.col("_met")).otherwise(alone)).alias("tree")))


def _probable(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts whose id may be wanted, so that the join moves few others.

    Beyond ``FILTERED_IDS`` wanted ids all texts are joined, with the same result.
    """
    count = wanted.count()
    if not 0 < count <= FILTERED_IDS:
        return texts
    first, second = key_hashes(F.col("id"))
    level = bloom_level(wanted.select(first.alias("first"), second.alias("second")), count, 0)
    return texts.where(passes_level(texts.sparkSession.sparkContext.broadcast(level))(first, second))


def duplicate_groups(docs: DataFrame, id_col: str, n: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document.

    Documents link when ``100 * intersection >= percent * union`` of their distinct word
    ``n``-grams, with A-Z in lower case. A text with fewer words is one n-gram; a null text or one
    without words has none and links with nothing. Rows that share an id stay separate rows.
    Only ``id_col`` and ``text`` are read.
    """
    keyed, drop_keys = _sets(docs, id_col, n, percent)
    found = stored(_candidates(keyed), "candidate-sets")
    sets = stored(keyed.drop("keys"), "set-names")
    drop_keys()
    # One document stands for each candidate set; only those texts are read again, and those without an id.
    stand_ins = (sets.groupBy("name").agg(F.min("id").alias("id"), F.max("size").alias("size"))
                 .join(found, F.col("name") == F.col("node")).select("name", "root", "size", "id"))
    stand_ins = stored(stand_ins, "candidate-texts")
    trees = _trees(stand_ins.select("name", "root", "size"), percent)

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n)
        for batch in batches:
            for lo in range(0, len(batch), 1_000):
                part = batch.iloc[lo:lo + 1_000]
                made = [(own, s.tobytes()) for name, text in zip(part["name"], part["text"])
                        if (own := _digest(s := shingler.elements(text))) == name or pd.isna(name)]
                yield pd.DataFrame(made, columns=["name", "elements"])
        shingler.known.clear()
        give_back_memory()

    texts = docs.select(F.col(id_col).alias("id"), "text")
    with_id, without = stand_ins.where("id is not null").select("id", "name"), stand_ins.where("id is null").select("name")
    chosen = _probable(texts, with_id).join(with_id, "id").select("name", "text").mapInPandas(elements, SET)
    unnamed = texts.where("id is null").select(F.lit(None).cast("long").alias("name"), "text").mapInPandas(elements, SET)
    members, drop_members = stored_for_now(
        chosen.unionByName(unnamed.join(without, "name", "left_semi").dropDuplicates(["name"])), "candidate-elements")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("name").sort_values("name")
        names = group["name"].to_numpy()
        first = linked_groups([np.frombuffer(e, dtype=np.uint64) for e in group["elements"]], percent)
        joined = first != np.arange(len(first))
        give_back_memory()
        return pd.DataFrame({"a": names[joined], "b": names[first[joined]]})

    links = members.join(trees, "name").groupBy("tree").applyInPandas(link, "a long, b long")
    groups = components(links)
    drop_members()
    named = sets.groupBy("name").agg(F.min("id").alias("least")).join(
        groups, F.col("name") == F.col("node"), "left").withColumn("root", F.coalesce("root", "name"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = named.where("name is not null").join(least, "root").select("name", "component_id")
    return _join_back(sets, of_set)


def _join_back(sets: DataFrame, of_set: DataFrame) -> DataFrame:
    """Component of every document: its set's, or itself without one."""
    return sets.select("id", "name", F.col("size").alias("n_shingles")).join(of_set, "name", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays. Rows that share an id are one document: they stay
    together if one of them is first in its group. A row without an id or without words stays.
    """
    name = free_name(docs, "component")
    groups = duplicate_groups(docs.where("doc_id is not null"), "doc_id", n, percent)
    gone = groups.groupBy(F.col("id").alias(name)).agg(F.min(F.col("component_id") != F.col("id")).alias("later"))
    return docs.join(gone.where("later").select(name), F.col("doc_id") == F.col(name), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by three-word n-grams and a similarity of 0.9."""
    return duplicate_groups(read_corpus(spark, folder, "documents"), "doc_id", n=3, percent=90).withColumnRenamed(
        "id", "doc_id")

"""Finds every periodic run of words in a text, such as a passage that a broken crawler or model repeats.

A run is a longest stretch of words whose words a period apart are equal, with at least two periods and
``MIN_LENGTH`` words; its period is the smallest one. Texts are searched in blocks, as arrays of word
numbers with a number of its own behind each text:

* Periods below ``FIRST_SCALE`` are found by comparing the block with itself at every such lag.
* Larger periods are found scale by scale, each scale L covering the periods from L to 2L - 1. In a run, the
  smallest fingerprint of L/2 words within a window of L/2 places comes back one period later. Equal minima that
  far apart are therefore seeds, which are extended both ways as long as the words agree.
* Stretches of much shorter period have no minima, as those would pair up without end. Two such stretches that
  touch can still form a run, so the start of each is compared with all places one period of the scale before.

Texts without a repeated minimum or run at the first scale have no longer periods and are left out of the others.
Words are separated by ASCII white space and compared exactly. Null or empty texts have no runs, and rows without
an id or repeated rows are treated like any other. Texts are compared by 62-bit fingerprints when seeds are extended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
FIRST_SCALE = 32        # a power of two, with FIRST_SCALE / 2 >= MIN_LENGTH
BLOCK_WORDS = 250_000   # texts searched together; a longer text is searched alone
PRIMES = (2_147_483_647, 2_147_483_629)
NO_MINIMUM = np.uint64(2 ** 64 - 1)
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _slide(pick: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values, a power of two."""
    size = 1
    while size < width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return x


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of the ``width`` words (a power of two) from each place on."""
    h, size = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while size < width:
        h = _mixed(h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:])
        size *= 2
    return h


def lag_runs(words: np.ndarray, lag: int) -> np.ndarray:
    """Rows of start, length and ``lag`` of the stretches that repeat themselves at that lag."""
    same = np.flatnonzero(words[lag:] == words[:-lag])
    least = max(MIN_LENGTH, 2 * lag) - lag
    if len(same) < least or not (same[least - 1:] - same[:len(same) - least + 1] == least - 1).any():
        return np.empty((0, 3), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(same) != 1)
    first, last = np.append(0, cuts + 1), np.append(cuts, len(same) - 1)
    long = last - first + 1 >= least
    start, size = same[first[long]], (last - first + 1)[long]
    return np.column_stack([start, size + lag, np.full(len(start), lag)])


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each start and length, with its smallest period, ordered by start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class Extender:
    """Measures how far two places of an array agree, by fingerprints of any stretch."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.sums, self.powers = [], []
        for prime in PRIMES:
            value = (_mixed(words.astype(np.uint64) + np.uint64(prime)) % np.uint64(prime)).astype(np.int64)
            power = np.ones(1, dtype=np.int64)
            while len(power) <= self.size:
                power = np.append(power, power * (int(power[-1]) * 1_000_003 % prime) % prime)
            self.powers.append(power)
            self.sums.append(np.append(0, np.cumsum(value * power[:self.size] % prime) % prime))

    def _equal(self, at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
        same = np.ones(len(at), dtype=bool)
        for sums, powers, prime in zip(self.sums, self.powers, PRIMES):
            here, there = (sums[at + size] - sums[at]) % prime, (sums[at + lag + size] - sums[at + lag]) % prime
            same &= here * powers[lag] % prime == there
        return same

    def runs(self, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """The stretches around the places ``at`` that repeat themselves at ``lag``, if two periods long."""
        ahead, back = np.zeros_like(at), np.zeros_like(at)
        for size in (1 << b for b in range(self.size.bit_length() - 1, -1, -1)):
            fits = np.flatnonzero(at + lag + ahead + size <= self.size)
            ahead[fits[self._equal(at[fits] + ahead[fits], lag[fits], size)]] += size
            fits = np.flatnonzero(at - back - size >= 0)
            back[fits[self._equal(at[fits] - back[fits] - size, lag[fits], size)]] += size
        long = ahead + back >= lag
        return np.column_stack([(at - back)[long], (ahead + back + lag)[long], lag[long]])


def _repeated_minima(words: np.ndarray, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all places, and places and fingerprints of the minima, ordered by fingerprint and place."""
    width = scale // 2
    hashes = _window_hashes(words, width)
    # Places whose words have a period of at most a quarter of the width are no minima.
    inner = runs[(runs[:, 2] <= width // 4) & (runs[:, 1] >= width)]
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, inner[:, 0], 1)
    np.add.at(cover, inner[:, 0] + inner[:, 1] - width + 1, -1)
    open_hashes = np.where(np.cumsum(cover[:-1]) > 0, NO_MINIMUM, hashes)
    low = _slide(np.minimum, open_hashes, width)
    edge = np.zeros(width - 1, dtype=np.uint64)
    chosen = _slide(np.maximum, np.concatenate([edge, low, edge]), width) == open_hashes
    places = np.flatnonzero(chosen & (open_hashes != NO_MINIMUM))
    places = places[np.argsort(hashes[places], kind="stable")]
    return hashes, places, hashes[places]


def _seeds(hashes: np.ndarray, places: np.ndarray, keys: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Rows of place and lag, where a run with a period of this scale may lie."""
    found, step = [], 1
    while step < len(places):
        gap = places[step:] - places[:-step]
        near = (keys[step:] == keys[:-step]) & (gap < 2 * scale)
        if not near.any():
            break
        near &= gap >= scale
        found.append(np.column_stack([places[:-step][near], gap[near]]))
        step += 1
    inner = runs[(runs[:, 2] <= scale // 8) & (runs[:, 1] >= scale)]
    lags = np.arange(scale, 2 * scale)
    for part in np.array_split(inner, max(1, len(inner) * scale >> 20)):
        at = part[:, 0] + part[:, 2]
        before = at[:, None] - lags
        row, col = np.nonzero((before >= 0) & (hashes[np.maximum(before, 0)] == hashes[at][:, None]))
        found.append(np.column_stack([before[row, col], lags[col]]))
    return np.concatenate(found)


def word_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs of a block of texts, as rows of start, length and period.

    ``ends`` has the place behind each text, which holds a number that occurs nowhere else.
    """
    runs = smallest_periods(np.concatenate([lag_runs(words, q) for q in range(1, min(FIRST_SCALE, len(words)))]
                                           or [np.empty((0, 3), dtype=np.int64)]))
    starts = np.append(0, ends[:-1] + 1)
    scale, extender, moved = FIRST_SCALE, None, np.zeros(len(ends), dtype=np.int64)
    long = ends - starts >= 2 * scale
    done = []
    while long.any():
        if not long.all():  # go on with the long texts alone, keeping how far each was moved
            gone = ~long
            text = np.searchsorted(ends, runs[:, 0])
            shut = runs[gone[text]]
            done.append(shut + np.column_stack([moved[text[gone[text]]], *[np.zeros(len(shut), dtype=np.int64)] * 2]))
            sizes = ends - starts + 1
            shift = np.cumsum(np.where(gone, sizes, 0))
            words = words[np.repeat(long, sizes)]
            keep = long[text]
            runs = runs[keep]
            runs[:, 0] -= shift[text[keep]]
            ends, starts, moved = (ends - shift)[long], (starts - shift)[long], (moved + shift)[long]
            extender = None
        hashes, places, keys = _repeated_minima(words, runs, scale)
        seeds = _seeds(hashes, places, keys, runs, scale)
        if len(seeds):
            extender = extender or Extender(words)
            runs = smallest_periods(np.concatenate([runs, extender.runs(seeds[:, 0], seeds[:, 1])]))
        alive = np.ones(len(ends), dtype=bool)
        if scale == FIRST_SCALE:
            text = np.searchsorted(ends, places)
            again = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
            alive[:] = False
            alive[text[1:][again]] = True
            alive[np.searchsorted(ends, runs[runs[:, 1] >= scale, 0])] = True
        scale *= 2
        long = alive & (ends - starts >= 2 * scale)
    text = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] += moved[text]
    runs = np.concatenate([*done, runs])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and collapsed texts of a block."""
    number: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes + 1) - 1
    words = np.empty(ends[-1] + 1, dtype=np.int64)
    inside = np.ones(len(words), dtype=bool)
    inside[ends] = False
    words[inside] = np.fromiter((number.setdefault(w, len(number)) for t in texts for w in t), np.int64, sizes.sum())
    words[ends] = len(number) + np.arange(len(ends))
    runs = word_runs(words, ends)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    text = np.searchsorted(ends, runs[:, 0])
    starts = ends - sizes
    repeating = set(text.tolist())
    collapsed = [b" ".join(compress(t, kept[a:a + len(t)].tolist()) if i in repeating else t)
                 for i, (t, a) in enumerate(zip(texts, starts.tolist()))]
    fields = [pa.array(c) for c in (runs[:, 0] - starts[text], runs[:, 1], runs[:, 2])]
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(ids), pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUN_TYPE))),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` by start and period, and ``collapsed``, the text with one period left of each run.

    Starts count words from 0. A word is dropped if it lies behind the first period of any run; the
    others are joined by single blanks.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            first = held = 0
            ids = batch.column("doc_id")
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if held and held + len(words) > BLOCK_WORDS:
                    yield _search([ids[first:i]], texts)
                    texts, first, held = [], i, 0
                texts.append(words)
                held += len(words) + 1
            if texts:
                yield _search([ids[first:]], texts)

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(search, RESULT)


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, counts. ``runs_sha256`` covers
    the lines ``start,length,period`` of all runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))

    def line(run: Column) -> Column:
        return F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))

    top = F.col("_top")
    return periodic_runs(docs).withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-top["start"]).alias("start"), top["length"].alias("length"),
        (-top["period"]).alias("period"),
        F.floor(1000 * top["length"] / -top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

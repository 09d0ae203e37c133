"""Encoding, token files and packing against whole-text encoding and exact round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import encoding, packing, token_files
from cohortlens.llm.corpus import stored
from cohortlens.llm.encoding import TextEncoder, read_spec
from cohortlens.llm.packing_plan import packing_plan
from cohortlens.session import work_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(VOCABULARY)
    t.encode_special_tokens = True
    return t


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_unit_encoding_equals_whole_text_encoding(plain):
    rng = random.Random(5)
    parts = [*"ab'str\u00e91\u0663 \n\t\r\x85\xa0\u2003\u3000\x1c\x0b,.!\u4e2d_", "'s", " 's", "<|endoftext|>", "  ", "\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    assert TextEncoder(read_spec(VOCABULARY)).encode([None, *texts]) == [b""] + [
        as_bytes(plain.encode(t, add_special_tokens=False).ids) for t in texts]


def test_plan_places_every_piece_once_without_overlap():
    rng = random.Random(6)
    counts = Counter(min(100, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(5000))
    places, seen = {}, Counter()
    for length, first, last, sequence, offset in packing_plan(counts, 100):
        seen[length] += last - first
        for i in range(last - first):
            places.setdefault(sequence + i, []).append((offset, length))
    assert seen == counts
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    assert len(places) <= 1.01 * sum(k * n for k, n in counts.items()) / 100 + 1
    assert packing_plan({}, 100) == []
    with pytest.raises(ValueError):
        packing_plan({101: 1}, 100)


def test_packed_pieces_hold_the_whole_texts(spark, odd_docs, plain):
    rows = packing.pack(stored(packing.token_pieces(odd_docs, VOCABULARY), "pieces")).collect()
    want = Counter((r.doc_id, as_bytes(plain.encode(r.text or "", add_special_tokens=False).ids + [0]))
                   for r in odd_docs.collect())
    single = Counter((r.doc_id, as_bytes(r.ids)) for r in rows if r.doc_id != 5 and r.length < 2048)
    assert single == Counter({k: n for k, n in want.items() if k[0] != 5})
    long = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    assert (5, b"".join(as_bytes(r.ids) for r in long)) in want and all(r.length == 2048 for r in long[1:])
    assert all(zlib.crc32(as_bytes(r.ids)) == r.ids_crc32 for r in rows)
    assert packing.pack(stored(packing.token_pieces(odd_docs.limit(0), VOCABULARY), "pieces")).count() == 0


def test_token_files_round_trip_in_id_order(spark, odd_docs, plain):
    path = work_path(spark, "test-token-files")
    token_files.write_token_files(odd_docs, path, VOCABULARY, 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter(
        (r.doc_id, (*plain.encode(r.text or "", add_special_tokens=False).ids, 2)) for r in odd_docs.collect())
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(len(x.ids) for x in rows[:k]) for k in range(len(rows))]
    sums = {(r.start, r.ids_crc32) for r in token_files.id_checksums(token_files.read_token_files(spark, path)).collect()}
    assert sums == {(r.start, zlib.crc32(as_bytes(r.ids))) for r in rows}


def test_small_cache_and_stops_keep_ids(monkeypatch, plain):
    """Units encoded before a stop, or again after the cache dropped them, give the ids of the whole text."""
    monkeypatch.setattr(encoding, "CACHED_UNITS", 50)
    tokens = TextEncoder(read_spec(VOCABULARY))
    pick = random.Random(3)
    texts = ["".join(pick.choice("ab é9²½中.,;:!?'\n\t ") for _ in range(pick.randrange(30))) for _ in range(3_000)]
    whole = plain.encode_batch_fast(texts, add_special_tokens=False)
    assert tokens.encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in whole]

"""Fast exact encoding of texts with a tokenizers vocabulary, inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import islice

import numpy as np

# White space as the byte-level split pattern sees it (Unicode White_Space), without blanks and line breaks.
_OTHER_WS = "\t\v-\r\x85\xa0  -     　"
_WS = " \n" + _OTHER_WS
# The split pattern always starts a new piece at these units, so their ids can be joined.
_UNITS = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
_UNUSUAL = re.compile(f"[{_OTHER_WS}\0]")
# Units whose ids a worker keeps. Frequent words are met early, so a full cache drops its later half,
# and an idle worker keeps only a fifth.
CACHED_UNITS = 500_000
_JOINED = 64
_STOPS = frozenset(".,;:!?")


def split_units(text: str) -> list[str]:
    """The units of a text; plain string functions find them where no white space meets other white space."""
    if (text[:1] in ("", " ", "\n") or text[-1] in " \n" or any(x in text for x in ("  ", "\n\n", " \n", "\n "))
            or _UNUSUAL.search(text)):
        return _UNITS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without special tokens.

    A byte-level BPE vocabulary splits every text at white space before it merges anything.
    Such texts are encoded unit by unit with the ids of known units kept, which gives the
    same ids as encoding the whole text. Any other kind of tokenizer gets whole texts.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(spec)
        pre = parts.get("pre_tokenizer") or {}
        self.by_unit = (parts["model"].get("type") == "BPE" and not parts.get("normalizer")
                        and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
                        and pre.get("use_regex", True))
        self.known: dict[str, bytes] = {}
        self.limit = CACHED_UNITS
        self.newline = self._ids(["\n"])[0][0] if self.by_unit else None
        self.stops = {s: np.array(self._ids([s])[0], dtype="<u4").tobytes() for s in _STOPS} if self.by_unit else {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, units: set[str]) -> None:
        """Make the ids of these units known. A unit that ends in a stop has those of its word and of the stop."""
        # The split pattern parts a letter or digit from the stop behind it.
        stopped = [u for u in units if u[-1] in _STOPS and u[-2:-1].isalnum()]
        words = {u[:-1] for u in stopped}.difference(self.known)
        self._learn(list(units.difference(stopped) | words))
        self.known.update((u, self.known[u[:-1]] + self.stops[u[-1]]) for u in stopped)

    def _learn(self, units: list[str]) -> None:
        """Encode new units, many in one text with a line break between them."""
        solid = [u for u in units if not u.isspace()]
        for u, ids in zip(blank := [u for u in units if u.isspace()], self._ids(blank)):
            self.known[u] = np.array(ids, dtype="<u4").tobytes()
        groups = [solid[i:i + _JOINED] for i in range(0, len(solid), _JOINED)]
        for group, ids in zip(groups, self._ids(["\n".join(g) for g in groups])):
            flat = np.array(ids, dtype="<u4")
            ends = np.append(np.flatnonzero(flat == self.newline), len(flat))
            data, at = flat.tobytes(), 0
            if len(ends) != len(group):  # a unit that holds a line break of its own kind
                for u, own in zip(group, self._ids(group)):
                    self.known[u] = np.array(own, dtype="<u4").tobytes()
                continue
            for u, end in zip(group, ends.tolist()):
                self.known[u] = data[4 * at:4 * end]
                at = end + 1

    def forget(self, keep: int | None = None) -> None:
        """Free the memory of all but the first-met units; call it at the end of a task."""
        self.known = dict(islice(self.known.items(), self.limit // 5 if keep is None else keep))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as bytes, four per id; a null text is empty."""
        texts = [t or "" for t in texts]
        if not self.by_unit:
            return [np.array(ids, dtype="<u4").tobytes() for ids in self._ids(texts)]
        out = []
        for lo in range(0, len(texts), 200):
            split = [split_units(t) for t in texts[lo:lo + 200]]
            if len(self.known) > self.limit:
                self.forget(self.limit // 2)
            new = set().union(*split).difference(self.known)
            if new:
                self._add(new)
            get = self.known.__getitem__
            out += [b"".join(map(get, units)) for units in split]
        return out


_encoders: dict[int, tuple[str, TextEncoder]] = {}


def encoder(spec: str) -> TextEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    # Tasks run side by side already; threads of the library's own only hold more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = (spec, TextEncoder(spec))
    return _encoders[key][1]


def read_spec(path: str) -> str:
    """The tokenizer file's text, read once where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()

"""How many sequences take which lengths: exact-complement packing over a histogram of lengths.

The plan depends only on how often each length occurs, never on the number of documents, so it
has at most a few entries per possible length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator


class _Lengths:
    """Available counts per length, with bit masks that index the sums of their combinations."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left, self.size = Counter({k: v for k, v in counts.items() if v > 0}), size
        self.mask = sum(1 << k for k in self.left)  # bit k: length k is available
        self.mirror = sum(1 << (size - k) for k in self.left)  # the same, counted from the end

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use up the combination as often as it is available."""
        need = Counter(lengths)
        times = min(self.left[k] // n for k, n in need.items())
        for k, n in need.items():
            self.left[k] -= times * n
            if not self.left[k]:
                del self.left[k]
                self.mask ^= 1 << k
                self.mirror ^= 1 << (self.size - k)
        return times

    def _has(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[k] >= n for k, n in Counter(lengths).items())

    def _pairs(self, total: int) -> Iterator[tuple[int, int]]:
        """Available pairs with this sum, the most uneven first."""
        both = self.mask & (self.mirror >> (self.size - total)) if 0 < total <= self.size else 0
        while both:
            high = both.bit_length() - 1
            if 2 * high < total:
                return
            yield high, total - high
            both ^= 1 << high

    def filling(self, first: int) -> tuple[int, ...] | None:
        """``first`` with one, two or three more lengths that fill the sequence exactly."""
        gap = self.size - first
        if not gap:
            return (first,)
        if self._has((first, gap)) and self.left[gap]:
            return first, gap
        for pair in self._pairs(gap):
            if self._has((first, *pair)):
                return first, *pair
        for second in sorted((k for k in self.left if k < gap), reverse=True):
            if 3 * second < gap:
                break
            for pair in self._pairs(gap - second):
                if pair[0] <= second and self._has((first, second, *pair)):
                    return first, second, *pair
        return None


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Segments ``(length, first, last, sequence, offset)``.

    The pieces of one length are numbered from 0. Piece ``first + i`` up to ``last`` (exclusive)
    goes to sequence ``sequence + i`` at ``offset``. From the longest length down, combinations
    that fill a sequence exactly are used as often as their lengths last. What no combination
    completes goes to the open sequence with the least room that takes it.
    """
    if any(not 0 < k <= size for k in counts):
        raise ValueError(f"lengths must be between 1 and {size}")
    lengths, used, plan, sequences = _Lengths(counts, size), Counter(), [], 0

    def place(length: int, times: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + times, sequence, offset))
        used[length] += times

    for first in sorted(lengths.left, reverse=True):
        while lengths.left[first] and (fill := lengths.filling(first)):
            times, offset = lengths.take(fill), 0
            for k in fill:
                place(k, times, sequences, offset)
                offset += k
            sequences += times

    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, how many), ascending
    for length in sorted(lengths.left, reverse=True):
        left = lengths.left[length]
        while left:
            at = bisect_left(open_runs, (length, -1, -1))
            if at == len(open_runs):
                each = size // length
                many = max(1, left // each)
                insort(open_runs, (size, sequences, many))
                sequences += many
                continue
            room, start, many = open_runs.pop(at)
            times = min(many, left)
            place(length, times, start, size - room)
            left -= times
            if room > length:
                insort(open_runs, (room - length, start, times))
            if many > times:
                insort(open_runs, (room, start + times, many - times))
    return plan

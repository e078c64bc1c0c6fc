"""Words of whole text columns, found and hashed a few megabytes at a time.

Texts are read as the UTF-8 bytes of an Arrow column.  A word is a maximal
run of word bytes inside one text; bytes outside ASCII always belong to words.
Hashes are 64-bit and depend on the word's bytes alone, so equal words have
equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_ODD = 0xD6E8FEB86659FD93


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(count: int, stream: int = 0) -> np.ndarray:
    """``count`` fixed 64-bit numbers; another ``stream`` gives others."""
    return scramble(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(stream * 1_000_003))


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) <= size:
            steps = np.ones(max(size + 1, SLICE_BYTES * 2), dtype=np.uint64)
            steps[1:] = np.uint64(_ODD)
            self.up = np.cumprod(steps)
            steps[1:] = np.uint64(pow(_ODD, -1, 1 << 64))
            self.down = np.cumprod(steps)


_POWERS = _Powers()


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and how bytes are folded before hashing."""

    inside: np.ndarray
    folded: np.ndarray

    @staticmethod
    def of(outside: bytes, lower: bool) -> WordRule:
        inside = np.ones(256, dtype=bool)
        inside[list(outside)] = False
        table = seeds(256)
        if lower:
            table[65:91] = table[97:123]
        return WordRule(inside, table)


WHITE_SPACE = b" \t\n\v\f\r"
SPACED_WORDS = WordRule.of(WHITE_SPACE, lower=False)
LOWER_SPACED_WORDS = WordRule.of(WHITE_SPACE, lower=True)
PLAIN_WORDS = WordRule.of(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass(frozen=True)
class WordSlice:
    """Words of the texts ``row`` .. ``row + len(first) - 2`` of a column.

    ``first[i]`` is the number of words before text i of the slice; ``start``
    and ``end`` are byte positions in ``data``; ``sums`` are running sums from
    which the hash of any part of a text follows.
    """

    row: int
    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of more than ``length`` bytes and the hash of their first ``length`` bytes."""
        words = np.flatnonzero(self.end - self.start > length)
        return words, self.between(self.start[words], self.start[words] + length)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between the given positions; a whole word's is that in ``hashes``."""
        return scramble((self.sums[end] - self.sums[start]) * _POWERS.down[start])


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return every[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_slices(column: pa.Array, rule: WordRule, size: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """The column's words, for runs of texts of about ``size`` bytes (a longer text alone)."""
    # Workers are reused; what earlier batches and tasks took goes back first.
    pa.default_memory_pool().release_unused()
    data, offsets = text_buffers(column)
    row, last = 0, len(offsets) - 1
    while row < last:
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), last)
        yield scan_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], rule, row)
        row = stop


def scan_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule, row: int = 0) -> WordSlice:
    """The words of the texts that ``offsets`` bound in ``data``."""
    inside = rule.inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads, tails = offsets[offsets < len(data)], offsets[offsets > 0] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    _POWERS.reach(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rule.folded[data] * _POWERS.up[: len(data)], out=sums[1:])
    hashes = scramble((sums[end] - sums[start]) * _POWERS.down[start])
    return WordSlice(row, data, np.searchsorted(start, offsets), start, end, hashes, sums)


def runs_of(hashes: np.ndarray, length: int, stream: int = 1) -> np.ndarray:
    """Hash of each run of ``length`` successive words, by its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for i, factor in enumerate(seeds(length, stream) | np.uint64(1)):
        mixed += hashes[i : i + count] * factor
    return scramble(mixed)


def concatenated_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of every half-open range [start, end), one range after the other."""
    sizes = np.maximum(ends - starts, 0)
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) - np.repeat(before - starts, sizes)


def shingle_sets(part: WordSlice, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct hashes of ``size`` successive words, sorted.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    counts = np.diff(part.first)
    runs = runs_of(part.hashes, size)
    sets = [np.unique(runs[a : a + n - size + 1]) if n >= size else runs[:0] for a, n in zip(part.first.tolist(), counts.tolist(), strict=False)]
    for row in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        a, n = int(part.first[row]), int(counts[row])
        sets[row] = runs_of(part.hashes[a : a + n], n, stream=100 + n)
    return sets

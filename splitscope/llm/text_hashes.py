"""Hashes of all words, word sequences or byte strings of many texts at once.

The texts of an Arrow column lie one after another in memory. With the running sum of
every byte times a power of an odd number, the hash of any stretch is a difference of
two sums, moved to the start by the inverse power. Arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
#: Texts are taken together up to this many bytes; a longer text is taken alone.
SLICE_BYTES = 2_000_000

#: The white space that separates words.
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Each byte with A-Z as a-z.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, row after the last, their bytes, and where each text starts and ends."""
    column = column.cast(pa.large_string())
    _, places, letters = column.buffers()
    at = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    letters = np.frombuffer(letters or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last, letters[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


class Stretches:
    """Hashes of stretches of one run of bytes."""

    def __init__(self, letters: np.ndarray):
        n = len(letters)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 2**64), n + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on; none for the last ones."""
        return mixed((self.sums[width:] - self.sums[:-width]) * self.back[: len(self.sums) - width])


def word_places(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends; none reaches over the start of a text."""
    apart = np.ones(len(letters) + 2, bool)
    apart[1:-1] = SEPARATORS[letters]
    first = ~apart[1:-1] & apart[:-2]
    last = ~apart[1:-1] & apart[2:]
    edges = bounds[(bounds > 0) & (bounds < len(letters))]
    first[edges] |= ~apart[1:-1][edges]
    last[edges - 1] |= ~apart[1:-1][edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word in order, and the number of words before each text's start."""
    if not len(letters):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends = word_places(letters, bounds)
    return Stretches(LOWER[letters]).hashes(starts, ends), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, before: np.ndarray, size: int = 3) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of ``size`` successive words.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    n = len(hashes)
    joined = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        joined = joined * np.uint64(BASE) + hashes[k : k + len(joined)]
    joined = mixed(joined)
    found = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(joined[a : b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mixed(whole * np.uint64(BASE) + hashes[k : k + 1])
            found.append(whole)
        else:
            found.append(np.zeros(0, np.uint64))
    return found

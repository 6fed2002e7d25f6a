"""Signatures that every two similar sets share, without comparing all pairs.

Two sets whose Jaccard similarity reaches a bound differ in few elements. If the hash
range is cut into more parts than that, the sets agree on at least one whole part. Every
part of a set gives a signature, and sets that share none cannot be similar: nothing is
missed, and since a part holds several elements, a passage that many documents share
brings few of them together.

The number of parts depends on the size, so sizes fall into classes; a set also gets the
signatures of every higher class in which it can have larger partners.
"""

from __future__ import annotations

import numpy as np

from splitscope.llm.text_hashes import mixed

#: Each size class begins at this many times the size at which the one before begins.
CLASS_RATIO = 1.25
#: Hash ranges tried before empty parts are given signatures as well.
SEEDS = 8


def class_starts(largest: int) -> list[int]:
    starts = [1, 10]
    while starts[-1] <= largest:
        starts.append(int(np.ceil(starts[-1] * CLASS_RATIO)))
    return starts


class Signatures:
    """Signatures for sets that are similar when 100 * common >= percent * union."""

    def __init__(self, percent: int = 90):
        self.percent = percent
        self.starts = class_starts(1000)

    def parts(self, size_class: int) -> tuple[int, int]:
        """Parts of a class, and how many of them may be empty.

        Similar sets of sizes n and m differ in at most (n + m) * (100 - p) / (100 + p)
        elements. As many parts more as may be empty leave one that agrees and is not.
        """
        top = self.starts[size_class + 1] - 1
        differ = 2 * top * (100 - self.percent) // (100 + self.percent)
        likely_empty = differ * np.exp(-self.starts[size_class] / (differ + 1))
        spare = 1 + int(np.ceil(2.5 * likely_empty)) if differ else 0
        return differ + 1 + spare, spare

    def of(self, elements: np.ndarray) -> np.ndarray:
        """All signatures of a set of 64-bit hashes."""
        n = len(elements)
        if not n:
            return np.zeros(0, np.uint64)
        largest = 100 * n // self.percent
        if largest >= self.starts[-1]:
            self.starts = class_starts(2 * largest)
        own, last = (np.searchsorted(self.starts, [n, largest], "right") - 1).tolist()
        return np.concatenate([self._of_class(elements, c) for c in range(own, last + 1)])

    def _of_class(self, elements: np.ndarray, size_class: int) -> np.ndarray:
        parts, spare = self.parts(size_class)
        found = []
        for seed in range(SEEDS):
            placed = np.sort(mixed(elements + np.uint64(seed + 1)))
            part = ((placed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts, dtype=np.uint64), "right")
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(placed))])[np.concatenate([[0], ends])]
            full = np.diff(ends, prepend=0) > 0
            name = np.arange(parts, dtype=np.uint64) + np.uint64((size_class * SEEDS + seed) << 32)
            signed = mixed(np.diff(sums) + mixed(name))
            empty = parts - int(full.sum())
            if empty <= spare or seed == SEEDS - 1:
                found.append(signed[full] if empty <= spare else signed)
                break
            found.append(signed[full])
        return np.concatenate(found)

"""Finding stretches of words that repeat with a period, and writing each period once.

The texts are read block by block, in blocks of 8, 16, 32 words and so on. Every completed
block has a catcher, which compares it with the words that follow at a distance of one to two
blocks. Where the block occurs again, the two places are compared further, to both sides:
that gives the whole stretch with this period. A run holds its period three times, so it
contains a block of the right size, and its catcher finds it.

All catchers of one size look at all following words in a few array operations, over many
texts at once; a mark between two texts, unlike any other, keeps runs inside a text. The work
grows with the number of words times the number of block sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.staging import documents
from splitscope.llm.text_hashes import BASE, SEPARATORS, Stretches, mixed, powers, slices, word_places

#: Words that a run has at least, and how often it holds its period at least.
LEAST, TIMES = 24, 3

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


class Places:
    """Compares stretches of a sequence of 64-bit values by their hashes."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(values * powers(BASE, self.n), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 2**64), self.n + 1)

    def windows(self, size: int) -> np.ndarray:
        return (self.sums[size:] - self.sums[:-size]) * self.back[: self.n + 1 - size]

    def same(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` values from ``a`` on are those from ``b`` on."""
        return (self.sums[a + size] - self.sums[a]) * self.back[a] == (self.sums[b + size] - self.sums[b]) * self.back[b]

    def further(self, a: np.ndarray, b: np.ndarray, most: int, step: int) -> np.ndarray:
        """How many values agree from ``a`` and from ``b`` > ``a`` on, forwards, or backwards before them."""
        found = np.zeros(len(a), np.int64)
        for bit in range(most.bit_length(), -1, -1):
            size = 1 << bit
            x, y = (a + found, b + found) if step > 0 else (a - found - size, b - found - size)
            inside = np.flatnonzero((x >= 0) & (y + size <= self.n))
            found[inside[self.same(x[inside], y[inside], size)]] += size
        return found


def caught(places: Places, size: int, above: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` that occur again ``above`` + 1 to ``above`` + ``size`` later: where they start, and the distance."""
    windows = places.windows(size)
    later = np.arange(above + 1, len(windows))
    block = (later - above - 1) // size * size
    again = np.flatnonzero(windows[later] == windows[block])
    start, period = block[again], later[again] - block[again]
    # Neighbouring blocks with one period lie in one run, so the first is enough.
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    known = (np.diff(start, prepend=-1) == size) & (np.diff(period, prepend=-1) == 0)
    return start[~known], period[~known]


def runs(values: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """Start, length and smallest period of every run, sorted by start and period.

    ``longest`` bounds the length of a run.
    """
    places, found = Places(values), [np.zeros((0, 3), np.int64)]
    size, above = -(-least // TIMES), 0
    while TIMES * (above + 1) <= longest and len(values) > above + size:
        start, period = caught(places, size, above)
        left = places.further(start, start + period, longest, -1)
        length = left + size + places.further(start + size, start + period + size, longest, 1) + period
        long = length >= np.maximum(least, TIMES * period)
        found.append(np.column_stack([start - left, length, period])[long])
        size, above = (size, size) if not above else (2 * size, 2 * above)
    # A run also repeats with every multiple of its period; the smallest comes first and counts.
    candidates = np.unique(np.concatenate(found), axis=0)
    exact = [stretch for run in candidates.tolist() for stretch in agreeing(values, *run, least)]
    rows = np.array(exact, np.int64).reshape(-1, 3)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[(np.diff(rows[:, :2], axis=0, prepend=-1) != 0).any(1)]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def agreeing(values: np.ndarray, start: int, length: int, period: int, least: int) -> Iterator[tuple[int, int, int]]:
    """The run itself; only if equal hashes misled the comparison, the runs within it."""
    same = values[start : start + length - period] == values[start + period : start + length]
    if same.all():
        yield start, length, period
        return
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a + period >= max(least, TIMES * period):
            yield start + a, b - a + period, period


def collapsed(letters: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The runs of some texts, how many come before each text, and the texts with each period once."""
    if not len(letters):
        return np.zeros((0, 3), np.int64), np.zeros(len(bounds), np.int64), pa.array([""] * (len(bounds) - 1))
    starts, ends = word_places(letters, bounds)
    before = np.searchsorted(starts, bounds)
    texts = np.arange(len(bounds) - 1)
    marks = mixed(mixed(texts.astype(np.uint64)) + np.uint64(BASE))
    values = np.insert(Stretches(letters).hashes(starts, ends), before[1:], marks)
    found = runs(values, int(np.diff(before).max()), least)
    text = np.searchsorted(before[1:] + texts, found[:, 0])
    # From here on words are numbered without the marks.
    found[:, 0] -= text
    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    # One separator stays after every kept word that another one of its text follows.
    owner = np.searchsorted(before, kept, "right")
    edges = np.zeros(len(letters) + 2, np.int64)
    np.add.at(edges, starts[kept], 1)
    np.add.at(edges, ends[kept] + (np.diff(owner, append=-1) == 0), -1)
    shown = np.cumsum(edges[: len(letters)]) > 0
    places = np.concatenate([[0], np.cumsum(shown)])[bounds]
    left = np.where(SEPARATORS[letters], np.uint8(0x20), letters)[shown]
    strings = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(left))
    found[:, 0] -= before[text]
    return found, np.searchsorted(text, np.arange(len(bounds))), strings.cast(pa.string())


def without_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """The ``runs`` of every text, and the ``text`` in which each keeps only its first period.

    A run is a stretch of words, as long as it can be, in which words one ``period`` apart are
    equal; it has ``least`` words or more and three periods or more. ``start`` counts words
    from 0. Words of the new text are joined by one space. Null and empty texts have no runs
    and an empty text; repeated rows stay; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, letters, bounds in slices(batch.column(1)):
                found, before, texts = collapsed(letters, bounds, least)
                rows = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists, texts], [id_col, "runs", "text"])

    plain = documents(docs, id_col, text_col)
    kinds = [plain.schema[id_col], T.StructField("runs", T.ArrayType(RUN)), T.StructField("text", T.StringType())]
    return plain.mapInArrow(run, T.StructType(kinds))


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the one that repeats most often, and digests of all runs and of the text left.

    ``exponent_milli`` says how often a run holds its period, in thousandths.
    """
    often = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("less"), r.start, r.period, r.length)))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("*", often.alias("most")).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

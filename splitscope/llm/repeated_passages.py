"""Removing passages that an earlier document has, by sorted windows.

A byte goes if a string of ``width`` bytes around it also starts in a document with a
smaller id. Equal strings lie side by side in sorted order, and the smallest id among them
is that of the earliest document that has the string.

No task could sort the suffixes of a whole corpus. So each window of ``width`` bytes
belongs to its anchor, the short string in it with the smallest hash. Equal windows have
equal anchors, and successive windows mostly share theirs, so the text is dealt out as
short overlapping pieces, one per anchor, and every shard sorts the windows of its own.

A passage that very many documents share must not gather in one shard. Of equal pieces that
lie near each other only those of the earliest document are dealt out, as the others are
then known to repeat. Windows with a very common anchor are dealt one by one, by all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.staging import documents, staged
from splitscope.llm.text_hashes import Stretches, mixed, slices

ANCHOR = 12
#: Bytes of text whose pieces one shard sorts, on average.
SHARD_BYTES = 8_000_000
#: A longer text is cut into overlapping stretches of this many bytes to find its anchors.
STRETCH = 2_000_000
#: Bytes of sample text that compression refers to.
SAMPLE_BYTES = 110_000
PLACE = np.uint64((1 << 23) - 1)
#: An anchor with about this many pieces is common; it is looked for in SEARCHED bytes of text.
COMMON, SEARCHED = 50_000, 32_000_000
#: Stands for the anchor's place in a piece that is a single window, dealt by all its bytes.
WHOLE = 255


class Packer:
    """Compresses many small runs of bytes by reference to a sample of similar text.

    A packet for one shard is short, and the more shards there are the shorter it gets;
    alone it would hardly shrink. The sample changes only the size of what is moved.
    """

    def __init__(self, sample: bytes):
        words = zstandard.ZstdCompressionDict(sample.ljust(64), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=words).compress
        self.unpack = zstandard.ZstdDecompressor(dict_data=words).decompress


def sample_text(texts: DataFrame) -> bytes:
    """The beginnings of a few texts, for :class:`Packer`."""
    some = texts.select(F.substring("text", 1, 2000)).limit(SAMPLE_BYTES // 2000).collect()
    return "".join(row[0] for row in some).encode()[:SAMPLE_BYTES]


def window_runs(letters: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every run with one anchor, and the place of the anchor.

    Windows are named by their first byte; none crosses the bounds between texts.
    """
    none = np.zeros(0, np.int64)
    if len(letters) < width:
        return none, none, none
    span = width - ANCHOR + 1  # anchors within one window
    ranked = Stretches(letters).windows(ANCHOR)
    ranked = (ranked & ~PLACE) | np.arange(len(ranked), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        ranked = np.minimum(ranked[:-reach], ranked[reach:])
        reach *= 2
    if span > reach:
        ranked = np.minimum(ranked[: len(ranked) - (span - reach)], ranked[span - reach :])
    place = (ranked & PLACE).astype(np.int64)
    inside = np.ones(len(place) + 1, bool)
    inside[-1] = False
    for edge in bounds[1:-1]:
        inside[max(0, edge - width + 1) : edge] = False
    changes = np.concatenate([[True], (place[1:] != place[:-1]) | ~inside[:-2]])
    first = np.flatnonzero(changes & inside[:-1])
    ends = np.concatenate([np.flatnonzero(changes[1:] | ~inside[1:-1]), [len(place) - 1]])
    ends = ends[inside[ends]]
    return first, ends, place[first]


def gathered(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many stretches, one after another."""
    ends = np.cumsum(sizes)
    return letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def common_anchors(docs: DataFrame, total: int, width: int, common: int = COMMON) -> np.ndarray:
    """Sorted hashes of the anchors that have about ``common`` pieces or more, judged by some of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, letters, bounds in slices(batch.column(1)):
                for start in range(0, max(1, len(letters)), STRETCH):
                    part = letters[start : start + STRETCH + width - 1]
                    anchor = window_runs(part, bounds if len(letters) <= STRETCH else np.array([0, len(part)]), width)[2]
                    if len(anchor):
                        names, uses = np.unique(Stretches(part).hashes(anchor, anchor + ANCHOR), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(uses)], ["name", "uses"])

    one_in = 1 + total // SEARCHED
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0)
    uses = some.mapInArrow(run, "name long, uses long").groupBy("name").agg(F.sum("uses").alias("uses"))
    found = uses.where(F.col("uses") * one_in >= common).select("name").collect()
    return np.sort(np.array([row[0] for row in found], np.int64).view(np.uint64))


def dealt_pieces(docs: DataFrame, shards: int, width: int, sample: bytes = b"", common: np.ndarray | None = None) -> DataFrame:
    """The pieces of all texts by shard, packed and compressed.

    Packets without letters hold stretches that are already known to repeat.
    """
    common = np.zeros(0, np.uint64) if common is None else common

    def packed(ids: np.ndarray, letters: np.ndarray, bounds: np.ndarray, before: int, words: Packer) -> Iterator[dict]:
        first, last, anchor = window_runs(letters, bounds, width)
        if not len(first):
            return
        stretches = Stretches(letters)
        name = stretches.hashes(anchor, anchor + ANCHOR)
        mark = anchor - first
        split = np.isin(name, common)
        if split.any():
            counts = np.where(split, last - first + 1, 1)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            split, name, mark = (np.repeat(x, counts) for x in (split, name, mark))
            first, last = np.repeat(first, counts) + nth, np.repeat(last, counts)
            last[split], mark[split] = first[split], WHOLE
            name[split] = stretches.hashes(first[split], first[split] + width)
        owner = np.searchsorted(bounds, first, "right") - 1
        # Of equal pieces only the earliest document's are sent.
        content, own_id = stretches.hashes(first, last + width), ids[owner]
        order = np.lexsort((own_id, content))
        fresh = np.flatnonzero(np.concatenate([[True], content[order][1:] != content[order][:-1]]))
        earliest = np.repeat(own_id[order[fresh]], np.diff(np.append(fresh, len(order))))
        known = np.sort(order[own_id[order] > earliest])
        press = zstandard.ZstdCompressor(level=3).compress
        if len(known):
            start, end = first[known], last[known] + width
            new = np.flatnonzero(np.concatenate([[True], (owner[known][1:] != owner[known][:-1]) | (start[1:] > end[:-1])]))
            end = end[np.append(new[1:], len(known)) - 1]
            start, whose = start[new], owner[known][new]
            yield {
                "shard": int(mixed(own_id[:1].astype(np.uint64))[0] % np.uint64(shards)),
                "ids": press(ids[whose].tobytes()),
                "places": press((start - bounds[whose] + before).tobytes()),
                "sizes": press((end - start).tobytes()),
                "letters": None,
            }
        sent = np.sort(order[own_id[order] == earliest])
        first, last, owner, name, mark = (x[sent] for x in (first, last, owner, name, mark))
        shard = (mixed(name) >> np.uint64(20)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k] : cuts[k + 1]]
            sizes = last[own] - first[own] + width
            place = first[own] - bounds[owner[own]] + before
            yield {
                "shard": int(k),
                "ids": press(ids[owner[own]].tobytes()),
                "places": press(np.diff(place, prepend=0).tobytes()),
                "sizes": press(sizes.astype(np.uint8).tobytes() + mark[own].astype(np.uint8).tobytes()),
                "letters": words.pack(gathered(letters, first[own], sizes).tobytes()),
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Packer(sample)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b, letters, bounds in slices(batch.column(1)):
                for start in range(0, max(1, len(letters)), STRETCH):
                    part = letters[start : start + STRETCH + width - 1]
                    whole = bounds if len(letters) <= STRETCH else np.array([0, len(part)])
                    rows = list(packed(ids[a:b], part if len(letters) > STRETCH else letters, whole, start, words))
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=kind)

    kind = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("ids", "places", "sizes", "letters"))])
    return docs.mapInArrow(run, "shard int, ids binary, places binary, sizes binary, letters binary")


def repeated_windows(
    ids: np.ndarray, letters: np.ndarray, sizes: np.ndarray, name: np.ndarray, content: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Windows that an earlier document has: the number of their piece, and their place in it.

    ``name`` and ``content`` are hashes of each piece's anchor and of all its bytes.
    """
    starts = np.cumsum(sizes) - sizes
    # Equal pieces: the earliest stands for all, and the others are repeated whole.
    order = np.lexsort((ids, content, name))
    fresh = np.concatenate([[True], (name[order][1:] != name[order][:-1]) | (content[order][1:] != content[order][:-1])])
    earliest = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    copies = order[ids[order] > ids[earliest]]
    # Only pieces whose anchor others have too can repeat in part.
    alone = order[fresh]
    group = np.concatenate([[True], name[alone][1:] != name[alone][:-1]])
    shared = np.repeat(np.diff(np.append(np.flatnonzero(group), len(alone))) > 1, np.diff(np.append(np.flatnonzero(group), len(alone))))
    left = alone[shared]
    counts = sizes[left] - width + 1
    piece = np.repeat(left.astype(np.int32), counts)
    place = np.arange(len(piece), dtype=np.int32) - np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)
    found_piece, found_place = [], []
    if len(piece):
        # A part of the suffixes at a time, chosen by their anchor, as equal ones share it.
        part = np.repeat((mixed(name[left]) % np.uint64(1 + len(piece) // 500_000)).astype(np.int32), counts)
        for k in range(int(part.max()) + 1):
            some = np.flatnonzero(part == k)
            suffixes = np.lib.stride_tricks.sliding_window_view(letters, width)[starts[piece[some]] + place[some]]
            suffixes = np.ascontiguousarray(suffixes).view(f"S{width}").ravel()
            rank = np.argsort(suffixes)
            new = np.flatnonzero(np.concatenate([[True], suffixes[rank][1:] != suffixes[rank][:-1]]))
            owner = ids[piece[some[rank]]]
            previous = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.append(new, len(rank))))
            hit = some[rank[previous < owner]]
            found_piece.append(piece[hit])
            found_place.append(place[hit])
    # A copy of an earlier piece repeats in all its windows; an own representative may in some.
    twins = np.setdiff1d(copies, left)
    counts = sizes[twins] - width + 1
    found_piece.append(np.repeat(twins, counts))
    found_place.append(np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    # Other rows of the representative's own document repeat whatever it repeats.
    same = order[(ids[order] == ids[earliest]) & (order != earliest)]
    if len(same):
        represented = dict(zip(same.tolist(), earliest[(ids[order] == ids[earliest]) & (order != earliest)].tolist()))
        hits: dict[int, list[int]] = {}
        wanted = np.isin(np.concatenate(found_piece), np.fromiter(set(represented.values()), np.int64))
        for p, w in zip(np.concatenate(found_piece)[wanted].tolist(), np.concatenate(found_place)[wanted].tolist()):
            hits.setdefault(p, []).append(w)
        for twin, first in represented.items():
            if first in hits:
                found_piece.append(np.full(len(hits[first]), twin))
                found_place.append(np.array(hits[first]))
    return np.concatenate(found_piece).astype(np.int64), np.concatenate(found_place).astype(np.int64)


def repeated_spans(pieces: DataFrame, width: int, sample: bytes = b"") -> DataFrame:
    """Per document and shard, where repeated bytes start and end."""

    def run(table: pa.Table) -> pa.Table:
        words = Packer(sample)
        open_ = lambda name: [zstandard.ZstdDecompressor().decompress(x) for x in table[name].to_pylist()]
        is_known, whole = table["letters"].is_null(), table
        table = whole.filter(is_known)
        known = [np.frombuffer(b"".join(open_(name)), np.int64) for name in ("ids", "places", "sizes")]
        known = pa.table({"id": known[0], "start": known[1], "end": known[1] + known[2]})
        table = whole.filter(pc.invert(is_known))
        if not len(table):
            return known
        ids = np.frombuffer(b"".join(open_("ids")), np.int64)
        places = np.concatenate([np.cumsum(np.frombuffer(x, np.int64)) for x in open_("places")])
        halves = [np.frombuffer(x, np.uint8).reshape(2, -1) for x in open_("sizes")]
        texts = [words.unpack(x) for x in table["letters"].to_pylist()]
        hashes = []
        for text, (sizes, anchor) in zip(texts, halves):
            ends, stretches = np.cumsum(sizes, dtype=np.int64), Stretches(np.frombuffer(text, np.uint8))
            at = ends - sizes + anchor
            content, alone = stretches.hashes(ends - sizes, ends), anchor == WHOLE
            name = content.copy()
            name[~alone] = stretches.hashes(at[~alone], at[~alone] + ANCHOR)
            hashes.append((name, content))
        sizes = np.concatenate([h[0] for h in halves]).astype(np.int64)
        name, content = (np.concatenate(x) for x in zip(*hashes))
        piece, place = repeated_windows(ids, np.frombuffer(b"".join(texts), np.uint8), sizes, name, content, width)
        owner, start = ids[piece], places[piece] + place
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + width)])[: len(owner)]
        last = np.append(np.flatnonzero(new)[1:] - 1, len(owner) - 1)[: int(new.sum())]
        return pa.concat_tables([known, pa.table({"id": owner[new], "start": start[new], "end": start[last] + width})])

    return pieces.groupBy("shard").applyInArrow(run, "id long, start long, end long")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50, shard_bytes: int = SHARD_BYTES, common: int = COMMON
) -> DataFrame:
    """What is left of each document without the passages that earlier ones have.

    Returns per input row the id, ``n_bytes`` of the text, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes. Matches are judged on the input, in
    UTF-8 bytes, and never cross documents. Null texts are empty; texts shorter than
    ``width`` and rows without an id keep everything, and no other text loses what it shares
    with the latter; ids are otherwise unique integers; other columns are ignored.
    """
    texts = documents(docs, id_col, text_col).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + total // shard_bytes
    sample = sample_text(texts)
    named = texts.where("id is not null")
    pieces = dealt_pieces(named, shards, width, sample, common_anchors(named, total, width, common))
    spans = staged(repeated_spans(pieces, width, sample), "repeated-spans")
    gathered_spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Packer(sample)
        for batch in batches:
            small = pa.array([words.pack(text.as_buffer()) if text.as_buffer() else b"" for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), small], ["id", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Packer(sample)
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                letters, kept, at, runs, removed = text.as_py(), [], 0, 0, 0
                letters = words.unpack(letters) if letters else b""
                for span in spans or []:
                    if span["start"] > at or not runs:
                        kept.append(letters[at : span["start"]])
                        runs += 1
                        at = span["start"]
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                kept.append(letters[at:])
                rows.append((len(letters), removed, runs, b"".join(kept)))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.mapInArrow(packed, "id long, text binary").join(gathered_spans, "id", "left").select("id", "text", "spans")
    counts = [T.StructField(n, T.LongType()) for n in (id_col, "n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(run, T.StructType([*counts, T.StructField("kept", T.BinaryType())]))

"""Packing the tokens of documents into sequences of equal length.

A document that fits is never cut. Pieces are placed by the sum-of-squares rule: of all ways
to place a piece, take the one after which the numbers of open sequences per free length,
squared and added up, are smallest. No free length then becomes so common that nothing fits
it, and few sequences stay open.

Only lengths decide, and a share of some hundred thousand pieces has about the same mix of
them as all pieces. So the pieces are dealt to tasks, each packs its share as it arrives, and
only the sequences still open at its end are not full.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.byte_pairs import SPACE, byte_letters, loaded
from splitscope.llm.staging import documents

#: Tokens of a sequence.
CAPACITY = 2048
#: Pieces that one task packs, on average.
SHARE = 200_000
#: How the byte-level pre-tokenizer splits text, for the encoder used here.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: A sequence's number holds the task above this many bits.
TASK_BITS = 40


class SumOfSquares:
    """Open sequences by their free length, and the rule that picks one for each piece."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.counts = np.zeros(capacity, np.int64)  # open sequences per free length
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and where it lies there."""
        n, free = self.counts, self.capacity
        if length < free:
            # Change of the sum, halved, for every free length from the piece's own on.
            change = n[: free - length] - n[length:] + 1
            change[0] = -n[length]  # a sequence filled up counts no more
            change[n[length:] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= n[free - length]:
                free = length + best
        if free == self.capacity:
            sequence = self.opened
            self.opened += 1
        else:
            sequence = self.open[free].pop()
            n[free] -= 1
        if free > length:
            n[free - length] += 1
            self.open[free - length].append(sequence)
        return sequence, self.capacity - free


def packed(pieces: DataFrame, capacity: int = CAPACITY, share: int = SHARE, length_col: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that takes each one, and its ``offset`` there.

    Lengths lie between 0 and ``capacity``; a piece whose length is 0 or null needs no place
    and gets none. All rows and columns stay, repeated rows and nulls as well. The table is
    read twice, so it should be stored.
    """
    if {"sequence_id", "offset"} & set(pieces.columns):
        raise ValueError("columns sequence_id and offset would appear twice")
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = SumOfSquares(capacity), TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            placed = [packer.place(n) if n else None for n in batch.column(names.index(length_col)).to_pylist()]
            found = [pa.array([p and part(p) for p in placed], pa.int64()) for part in (lambda p: task + p[0], lambda p: p[1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*names, "sequence_id", "offset"])

    # In any mixed order few sequences stay open; short pieces come last, to fill what is left of them.
    # The order depends on the rows alone, so a task that runs again places them alike.
    short = F.when(F.col(length_col) < capacity // 10, -F.col(length_col))
    dealt = pieces.repartition(1 + pieces.count() // share).sortWithinPartitions(short, F.xxhash64(*names), *names)
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.mapInArrow(run, schema)


class Encoder:
    """Token ids of whole texts by a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str):
        described, letters = json.loads(vocabulary), byte_letters()
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): n for t, n in described["model"]["vocab"].items() if t not in added}
        self.table = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.table.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern gives up on hundreds of thousands of spaces in a row
            return loaded(self.vocabulary).encode(text)


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The tokens of every text and the id ``end`` after them, cut where they exceed ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids``, little-endian 32-bit numbers. If a text is cut, its first piece is
    the one that may be shorter. A null or empty text has the end alone; other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py()), end).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                cuts = [0, *range(first, len(tokens) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    ids.append(tokens[a:b].tobytes())
            lengths = [len(x) // 4 for x in ids]
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *numbers, pa.array(ids, pa.binary())], names)

    names = [id_col, "piece", "start", "length", "ids"]
    plain = documents(docs, id_col, text_col)
    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.BinaryType()]
    return plain.mapInArrow(run, T.StructType([plain.schema[id_col], *(T.StructField(n, k) for n, k in zip(names[1:], kinds))]))

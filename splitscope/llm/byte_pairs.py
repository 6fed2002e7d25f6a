"""Byte-pair encoding by backtracking, and decoding through an offset table.

Merging pairs one by one looks at a piece again and again. Here an Aho-Corasick
automaton finds the longest vocabulary token at each position once. Tokens are then laid
left to right: a token may follow another only if merging would have kept the two apart,
which a table of merges answers. Where no token fits, the last one is taken back and a
shorter one tried; a position that led nowhere is never tried again, so the work stays
linear in the text, and the result is exactly that of the merges.

The vocabulary comes from a file of the tokenizers library with a byte-level BPE model.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.staging import documents

#: White space as Unicode defines it; the library's own class differs in control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the byte-level pre-tokenizer splits text: contractions, words, numbers, signs, space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Encoded pieces a worker remembers before it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, and that byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class BytePairs(dict):
    """Tables of one vocabulary. As a mapping it gives the ids of a piece as int32 bytes.

    Inside, tokens are numbered by age: the 256 bytes, then each merge in order.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        described = json.loads(vocabulary)
        model, letters = described["model"], byte_letters()
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        if described["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"]):
            raise ValueError("only plain byte-level vocabularies are supported")
        ids = model["vocab"]
        text = sorted(letters, key=letters.get)
        age = {t: n for n, t in enumerate(text)}
        self.parts: list[tuple[int, int]] = [(n, n) for n in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = age[left], age[right]
            self.joined[pair] = age[left + right] = len(text)
            self.parts.append(pair)
            text.append(left + right)
        raw = [bytes(letters[c] for c in t) for t in text]
        self.sizes = [len(t) for t in raw]
        self.ids = [ids[t] for t in text]
        known = {t: n for n, t in enumerate(raw)}
        prefix = lambda t: next((known[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in known), -1)
        self.shorter = [prefix(t) for t in raw]
        self.automaton = ahocorasick.Automaton()
        for n, t in enumerate(raw):
            self.automaton.add_word(t.decode("latin-1"), n)
        self.automaton.make_automaton()
        by_id = {ids[t]: raw[n] for n, t in enumerate(text)} | {n: t.encode() for t, n in self.added.items()}
        spelled = [by_id.get(n, b"") for n in range(max(by_id) + 1)]
        self.offsets = np.cumsum([0, *map(len, spelled)])
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def apart(self, left: int, right: int) -> bool:
        """True if merging keeps two neighbouring tokens apart.

        Undoes their merges from the latest back. Had the pieces at the border been a
        pair that merges earlier than the step just undone, they would have joined.
        """
        until = len(self.parts)
        while True:
            if self.joined.get((left, right), until) < until:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self.parts[left][1]
            else:  # of equal pairs the left one merges first, also across the border
                until, right = right + 1, self.parts[right][0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found = np.array(self.encoded(piece.encode()), np.int32).tobytes()
        return found

    def encoded(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        longest = [0] * len(piece)
        for end, n in self.automaton.iter(piece.decode("latin-1")):
            longest[end - self.sizes[n] + 1] = n
        laid: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            end = at + self.sizes[token]
            if end not in dead and (not laid or self.apart(laid[-1], token)):
                laid.append(token)
                if end == len(piece):
                    return [self.ids[n] for n in laid]
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = laid.pop()
                at -= self.sizes[token]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; added tokens are taken whole where the text spells them."""
        if self.split is None or not self.split.search(text):
            return np.frombuffer(b"".join(map(self.__getitem__, PIECES.findall(text))), np.int32)
        runs = self.split.split(text)
        special = [np.array([self.added[t]], np.int32) for t in runs[1::2]]
        plain = [np.frombuffer(b"".join(map(self.__getitem__, PIECES.findall(t))), np.int32) for t in runs[::2]]
        return np.concatenate([x for pair in zip(plain, [*special, plain[-1][:0]]) for x in pair])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids: each id's letters, found by its offset."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.letters[where].tobytes().decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def loaded(vocabulary: str) -> BytePairs:
    """The tables of a vocabulary, built once in each Python worker."""
    if vocabulary not in _loaded:
        _loaded.clear()
        _loaded[vocabulary] = BytePairs(vocabulary)
    return _loaded[vocabulary]


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``token_ids`` of every document, one row per input row.

    Null and empty texts have no tokens; texts of any length are encoded whole; repeated
    rows stay; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(vocabulary)
        for batch in batches:
            found = [pairs.encode(text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "token_ids"])

    plain = documents(docs, id_col, text_col)
    return plain.mapInArrow(run, T.StructType([plain.schema[id_col], T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that its token ids spell; null ids spell an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(vocabulary)
        for batch in batches:
            column = batch.column(names.index(ids_col))
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            texts = [pairs.decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, text_col])

    names = tokens.columns
    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField(text_col, T.StringType())]))


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens, and SHA-256 of the ids and of the decoded text, for every document."""
    both = decode(encode(docs, vocabulary, id_col, text_col), vocabulary)
    return both.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

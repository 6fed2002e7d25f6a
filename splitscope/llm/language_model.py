"""Scoring texts by an n-gram model kept as Elias-Fano tries in shards.

A trie has words, pairs of words and the words that follow either. A word or a pair points to
the first of its followers; contexts and pointers only grow, so Elias-Fano coding keeps their
upper parts as a bitmap and only the lower parts as numbers. Where two words of context were
seldom or never seen, the score backs off to one, and from there to none.

No machine holds the model. Documents are dealt into batches; a batch sends every distinct
sequence of words once, with its count in the training texts, to the shard that the hash of
the whole sequence names. So the followers of a frequent word spread over all shards. A
shard adds up the counts, builds its trie and answers each batch in the order it asked; the
batch divides the counts, as it also knows those of the contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.repeated_passages import Packer, sample_text
from splitscope.llm.staging import staged
from splitscope.llm.text_hashes import BASE, mixed, slices, words

#: Bytes of text in one batch, on average.
BATCH_BYTES = 8_000_000
#: Weight of the next shorter context against a context's own followers.
PRIOR = 10.0
BEGIN, END = np.uint64(1), np.uint64(2)
#: A context is known in its shard by so many bits of its hash, a follower by so many of the whole sequence's.
CONTEXT_BITS, FOLLOWER_BITS = 16, 24
FOLLOWER = np.uint64((1 << FOLLOWER_BITS) - 1)


class EliasFano:
    """Growing numbers below ``top``: their upper parts as a bitmap, their lower parts as they are."""

    def __init__(self, values: np.ndarray, top: int):
        self.shift = max(0, (top // max(1, len(values))).bit_length() - 1)
        upper = values.astype(np.int64) >> self.shift
        self.lower = (values.astype(np.int64) & ((1 << self.shift) - 1)).astype(np.uint32)
        # In the bitmap each value is a one and each step to the next upper part a zero.
        bits = np.zeros(len(values) + (top >> self.shift) + 1, np.uint8)
        bits[upper + np.arange(len(values))] = 1
        self.n_bits, self.upper = len(bits), np.packbits(bits)

    def numbers(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper, count=self.n_bits))
        return ((ones - np.arange(len(ones))) << self.shift) | self.lower

    def find(self, sought: np.ndarray) -> np.ndarray:
        """Place of each number, or -1."""
        zeros = np.flatnonzero(np.unpackbits(self.upper, count=self.n_bits) == 0)
        ends = np.concatenate([[0], zeros - np.arange(len(zeros))])
        part = sought.astype(np.int64) >> self.shift
        return _search(self.lower, ends[part], ends[part + 1], sought.astype(np.int64) & ((1 << self.shift) - 1))


def _search(values: np.ndarray, low: np.ndarray, end: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of each sought value in its own sorted stretch of ``values``, or -1."""
    if not len(values):
        return np.full(len(sought), -1)
    low, high = low.copy(), end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < sought[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    at = np.minimum(low, len(values) - 1)
    return np.where((low < end) & (values[at] == sought), at, -1)


class FollowerTrie:
    """Contexts of one and two words, and from each a pointer to its followers with their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are distinct and sorted, each a context above the bits of its follower."""
        contexts = grams >> np.uint64(FOLLOWER_BITS)
        first = np.flatnonzero(np.diff(contexts, prepend=np.uint64(1 << CONTEXT_BITS)))
        self.contexts = EliasFano(contexts[first], 1 << CONTEXT_BITS)
        self.pointers = EliasFano(np.append(first, len(grams)), len(grams))
        self.followers, self.counts = (grams & FOLLOWER).astype(np.uint32), counts

    def find(self, grams: np.ndarray) -> np.ndarray:
        """How often each was counted."""
        counts = np.zeros(len(grams), np.int64)
        context, pointers = self.contexts.find(grams >> np.uint64(FOLLOWER_BITS)), self.pointers.numbers()
        known = np.flatnonzero(context >= 0)
        context = context[known]
        at = _search(self.followers, pointers[context], pointers[context + 1], (grams[known] & FOLLOWER).astype(np.uint32))
        counts[known[at >= 0]] = self.counts[at[at >= 0]]
        return counts


def small_counts(counts: np.ndarray, kind: type = np.int64) -> tuple[bytes, bytes]:
    """Counts in a byte each, and those from 255 on apart."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(kind).tobytes()


def all_counts(small: list[bytes], large: list[bytes], kind: type = np.int64) -> np.ndarray:
    counts = np.frombuffer(b"".join(small), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(b"".join(large), kind)
    return counts


def sent(grams: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Sorted sequences of words in about four bytes each: followers, and the steps between contexts."""
    followers = (grams & FOLLOWER).astype("<u4").view(np.uint8).reshape(-1, 4)[:, : FOLLOWER_BITS // 8]
    contexts = (grams >> np.uint64(FOLLOWER_BITS)).astype(np.int64)
    return followers.tobytes(), *small_counts(np.diff(contexts, prepend=0), np.uint16)


def received(followers: bytes, steps: bytes, large: bytes) -> np.ndarray:
    size = FOLLOWER_BITS // 8
    low = np.pad(np.frombuffer(followers, np.uint8).reshape(-1, size), ((0, 0), (0, 8 - size))).view("<u8").ravel()
    return (np.cumsum(all_counts([steps], [large], np.uint16)).astype(np.uint64) << np.uint64(FOLLOWER_BITS)) | low


def shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; it grows with the hash."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


class Batch:
    """The tokens of some documents, their distinct words and their distinct sequences of words."""

    def __init__(self, texts: pa.ChunkedArray, shards: int):
        tokens, sizes = [], []
        for chunk in texts.chunks:
            for _, _, letters, bounds in slices(chunk):
                found, before = words(letters, bounds)
                tokens.append(np.insert(found, before[1:], END))
                sizes.append(np.diff(before) + 1)
        self.sizes = np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        followers = np.concatenate(tokens)
        self.names, word = np.unique(np.append(followers, BEGIN), return_inverse=True)
        self.word, self.begin = word[:-1], word[-1]
        self.context = np.roll(self.word, 1)
        self.context[self.starts] = self.begin
        # Every token after its predecessor, then all but the first of each text after two.
        self.later = np.delete(np.arange(len(followers)), self.starts)
        before = self.names[self.context]
        contexts = np.concatenate([mixed(before), mixed(mixed(before[self.later - 1]) * np.uint64(BASE) + before[self.later])])
        grams = mixed(contexts * np.uint64(BASE) + np.concatenate([followers, followers[self.later]]))
        distinct, gram = np.unique(grams, return_inverse=True)
        context = np.empty(len(distinct), np.uint64)
        context[gram] = contexts
        grams = (context >> np.uint64(64 - CONTEXT_BITS) << np.uint64(FOLLOWER_BITS)) | (distinct & FOLLOWER)
        # Within each shard they are sorted, as neighbours are then sent as steps.
        shard, every = shards_of(distinct, shards), np.arange(shards + 1)
        order = np.lexsort((grams, shard))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.grams, self.gram_cuts = grams[order], np.searchsorted(shard, every)
        self.pair, self.triple = np.split(place[gram], [len(followers)])
        self.cuts = np.searchsorted(shards_of(self.names, shards), every)


def packed_texts(texts: DataFrame, sample: bytes) -> DataFrame:
    """``texts`` with the column text compressed, as it is moved twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Packer(sample)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            small = pa.array([words.pack(text.as_buffer()) if text.as_buffer() else b"" for text in batch.column(at)], pa.binary())
            yield batch.set_column(at, "text", small)

    kinds = [T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in texts.schema]
    return texts.mapInArrow(run, T.StructType(kinds))


def unpacked(texts: pa.ChunkedArray, sample: bytes) -> pa.ChunkedArray:
    words = Packer(sample)
    return pa.chunked_array([pa.array([words.unpack(x) if x else b"" for x in texts.to_pylist()], pa.large_binary())])


def counted(batches: DataFrame, shards: int, sample: bytes = b"") -> DataFrame:
    """Per batch and shard the distinct words and sequences, with their counts in training texts."""

    def run(table: pa.Table) -> pa.Table:
        batch, train = Batch(unpacked(table["text"], sample), shards), table["train"].to_numpy()
        learned = np.repeat(train, batch.sizes)
        uses = np.bincount(batch.word[learned], minlength=len(batch.names)).astype(np.int64)
        uses[batch.begin] = train.sum()
        grams = np.concatenate([batch.pair[learned], batch.triple[learned[batch.later]]])
        gram_uses = np.bincount(grams, minlength=len(batch.grams))
        rows = []
        for k in range(shards):
            a, b, c, d = *batch.cuts[k : k + 2], *batch.gram_cuts[k : k + 2]
            if b > a or d > c:
                parts = (batch.names[a:b].tobytes(), *small_counts(uses[a:b]), *sent(batch.grams[c:d]), *small_counts(gram_uses[c:d]))
                rows.append({"batch": table["batch"][0].as_py(), "shard": k} | dict(zip(fields, parts)))
        return pa.Table.from_pylist(rows, schema=kind)

    fields = ("names", "uses", "large_uses", "followers", "steps", "large_steps", "gram_uses", "large_gram_uses")
    kind = pa.schema([("batch", pa.int32()), ("shard", pa.int32()), *((n, pa.binary()) for n in fields)])
    return batches.groupBy("batch").applyInArrow(run, "batch int, shard int, " + ", ".join(f"{n} binary" for n in fields))


def answered(asked: DataFrame) -> DataFrame:
    """For every batch and shard the counts of the words and sequences, in the order asked."""

    def run(table: pa.Table) -> pa.Table:
        read = lambda name: table[name].to_pylist()
        names, asked_for = read("names"), [received(*parts) for parts in zip(read("followers"), read("steps"), read("large_steps"))]
        vocabulary, word = np.unique(np.frombuffer(b"".join(names), np.uint64), return_inverse=True)
        total = np.zeros(len(vocabulary), np.int64)
        np.add.at(total, word, all_counts(read("uses"), read("large_uses")))
        grams, uses = np.concatenate(asked_for), all_counts(read("gram_uses"), read("large_gram_uses"))
        distinct, which = np.unique(grams[uses > 0], return_inverse=True)
        times = np.zeros(len(distinct), np.int64)
        np.add.at(times, which, uses[uses > 0])
        counts = FollowerTrie(distinct, times).find(grams)
        tokens = (total > 0) & (vocabulary != BEGIN)
        rows, w, g = [], 0, 0
        for own, asked in zip(names, asked_for):
            v, h = w + len(own) // 8, g + len(asked)
            rows.append((*small_counts(total[word[w:v]]), *small_counts(counts[g:h])))
            w, g = v, h
        totals, large_totals, small, large = (pa.array(column, pa.binary()) for column in zip(*rows))
        same = lambda value: pa.array([int(value)] * len(rows), pa.int64())
        return pa.table(
            {
                "batch": table["batch"],
                "shard": table["shard"],
                "totals": totals,
                "large_totals": large_totals,
                "counts": small,
                "large_counts": large,
                "n_tokens": same(total[tokens].sum()),
                "n_words": same(tokens.sum()),
            }
        )

    schema = "batch int, shard int, totals binary, large_totals binary, counts binary, large_counts binary, n_tokens long, n_words long"
    return asked.groupBy("shard").applyInArrow(run, schema)


def language_model_scores(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", prior: float = PRIOR, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Scores every document by a model of the documents for which ``train`` holds.

    Tokens are the lower-cased words and one end per document. Returns the id,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, one added to each count) and
    ``score``, by up to two words of context: a word's chance after a context is its share
    among the followers, mixed by ``prior`` with its chance after one word less. Null and empty texts are
    just an end; repeated rows count each; other columns are ignored.
    """
    flagged = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = flagged.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(1 + size // batch_bytes)
    sample = sample_text(flagged)
    batches = packed_texts(flagged.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), sample)
    answers = staged(answered(counted(batches, shards, sample)), "language-model-answers")
    per_shard = answers.groupBy("shard").agg(F.first("n_tokens").alias("n"), F.first("n_words").alias("v"))
    n, v = per_shard.agg(F.sum("n"), F.sum("v")).first()
    n, v = n or 0, v or 0

    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        batch = Batch(unpacked(table["text"], sample), shards)
        replies = replies.sort_by("shard")
        totals = all_counts(replies["totals"].to_pylist(), replies["large_totals"].to_pylist())
        counts = all_counts(replies["counts"].to_pylist(), replies["large_counts"].to_pylist())
        alone = (totals[batch.word] + 1) / (n + v + 1)
        after_one = (counts[batch.pair] + prior * alone) / (totals[batch.context] + prior)
        score = after_one.copy()
        # The pair before a token is the one that its predecessor ended.
        score[batch.later] = (counts[batch.triple] + prior * after_one[batch.later]) / (counts[batch.pair[batch.later - 1]] + prior)
        add = lambda x: np.add.reduceat(x, batch.starts)
        return pa.table(
            {
                "id": table["id"],
                "n_tokens": batch.sizes.astype(np.int64),
                "n_known": add((totals[batch.word] > 0).astype(np.int64)),
                "train_tokens": np.full(len(batch.starts), n, np.int64),
                "base_score": add(np.log10(alone)),
                "score": add(np.log10(score)),
            }
        )

    kind = flagged.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(run, schema)
    return scored.withColumnRenamed("id", id_col)

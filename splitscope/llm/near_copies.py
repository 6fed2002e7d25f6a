"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, and one of them stands for it. A document
with too many shingles that no other has cannot be similar to any, so most documents leave
the search early. Shared signatures (:mod:`splitscope.llm.set_signatures`) gather the others
into clusters. In each cluster a T-occurrence search finds the links: every set looks up
its shingles in inverted lists, and a partner must occur in at least T of them. As in
DivideSkip, the short lists are merged first, which leaves few candidates; these are then
probed in the long lists. Sets that are already connected are not compared again.

A large cluster is searched in pairs of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.components import components
from splitscope.llm.language_model import packed_texts, unpacked
from splitscope.llm.repeated_passages import sample_text
from splitscope.llm.set_signatures import Signatures
from splitscope.llm.staging import documents, keyed, small_side, staged
from splitscope.llm.text_hashes import mixed, shingles, slices, words

#: Shingles that one block of a cluster holds at most, on average.
BLOCK_SHINGLES = 2_000_000
#: Signatures that are compared before they are moved, at a time.
GROUP_SIGNATURES = 2_000_000
#: Share of all hash values looked at first, as a multiple of the share of a set that may differ.
FIRST_SHARE = 1.5
#: Shingles of documents read together that are compared before they are moved.
GROUP_SHINGLES = 2_000_000


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, sorted."""
    for _, _, letters, bounds in slices(texts):
        yield from shingles(*words(letters, bounds), size)


def described(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles and a 128-bit digest of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], []
            for elements in text_sets(batch.column(1), size):
                counts.append(len(elements))
                digests.append(np.array([mixed(elements).sum(), mixed(elements + np.uint64(1)).sum()], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())], ["id", "n_shingles", "digest"]
            )

    kinds = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType())]
    return docs.mapInArrow(run, T.StructType([T.StructField("id", docs.schema[0].dataType), *kinds]))


def held(texts: DataFrame, size: int, share: float) -> DataFrame:
    """Each ``shingle`` among the given share of all hash values, with the ``id`` of the text that has it.

    A shingle of several texts that are read together is sent once and without an id.
    """
    bound = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def group(ids: list[pa.Array], found: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(found)), [len(s) for s in found])
        distinct, first, texts = np.unique(np.concatenate(found), return_index=True, return_counts=True)
        owners = pa.array(owner[first], mask=texts > 1)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.concat_arrays(ids).take(owners)], ["shingle", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, waiting = [], [], 0
        for batch in batches:
            for row, elements in enumerate(text_sets(batch.column(1), size)):
                ids.append(batch.column(0).slice(row, 1))
                found.append(elements[: np.searchsorted(elements, bound, "right")].copy())
                waiting += len(found[-1])
                if waiting >= GROUP_SHINGLES:
                    yield group(ids, found)
                    ids, found, waiting = [], [], 0
        if found:
            yield group(ids, found)

    return texts.mapInArrow(run, T.StructType([T.StructField("shingle", T.LongType()), T.StructField("id", texts.schema["id"].dataType)]))


def with_company(texts: DataFrame, sizes: DataFrame, size: int, percent: int, share: float) -> DataFrame:
    """The rows of ``sizes`` (``id``, ``n_shingles``) whose texts can be similar to another.

    Similar sets have at least ``percent`` of either in common, so at most the rest of a set
    occurs nowhere else. Counting such shingles among a share of all hash values can only
    find fewer of them: it keeps more documents, but loses none.
    """
    holders = held(texts, size, share).groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
    alone = holders.where("holders = 1 and id is not null").groupBy("id").agg(F.count("*").alias("alone"))
    few = 100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n_shingles")
    return sizes.join(alone, "id", "left").where(few).select("id", "n_shingles")


def signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The signatures of all documents, each with one ``id`` per group of rows, and links to the ids left out.

    Where documents read together share a signature, only the first carries it further; a row
    with an ``other`` links two of them. So a large group of near copies is small before it is
    moved.
    """

    def group(ids: list[pa.Array], signatures: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(signatures)), [len(s) for s in signatures])
        distinct, first, which = np.unique(np.concatenate(signatures), return_index=True, return_inverse=True)
        pairs = np.unique(np.column_stack([owner[first][which], owner]), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        every = pa.concat_arrays(ids)
        spread = mixed(pairs[:, 1].astype(np.uint64))  # links may go anywhere
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([distinct, spread]).view(np.int64)),
                every.take(pa.array(np.concatenate([owner[first], pairs[:, 0]]))),
                pa.concat_arrays([pa.nulls(len(distinct), every.type), every.take(pa.array(pairs[:, 1]))]),
            ],
            ["signature", "id", "other"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, ids, found, held = Signatures(percent), [], [], 0
        for batch in batches:
            for row, elements in enumerate(text_sets(batch.column(1), size)):
                ids.append(batch.column(0).slice(row, 1))
                found.append(signatures.of(elements))
                held += len(found[-1])
                if held >= GROUP_SIGNATURES:
                    yield group(ids, found)
                    ids, found, held = [], [], 0
        if found:
            yield group(ids, found)

    kind = docs.schema[0].dataType
    return docs.mapInArrow(run, T.StructType([T.StructField("signature", T.LongType()), T.StructField("id", kind), T.StructField("other", kind)]))


def sharing(signed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids with a common ``signature``, and those to an ``other``."""

    kind = signed.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None  # the first row of the latest signature
        for batch in batches:
            known = batch.filter(batch.column("other").is_valid())
            yield pa.RecordBatch.from_arrays([known.column("id"), known.column("other")], ["a", "b"])
            batch = batch.filter(batch.column("other").is_null())
            if not batch.num_rows:
                continue
            if first is not None:
                batch = pa.Table.from_batches([first, batch]).combine_chunks().to_batches()[0]
            signature, ids = batch.column("signature").to_numpy(), batch.column("id")
            starts = np.flatnonzero(np.diff(signature, prepend=~signature[:1]))
            own = np.repeat(starts, np.diff(starts, append=len(signature)))
            others = np.flatnonzero(own != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(own[others])), ids.take(pa.array(others))], ["a", "b"])
            first = batch.slice(starts[-1], 1)

    ordered = signed.select("signature", "id", "other").repartition("signature").sortWithinPartitions("signature", "id")
    links = ordered.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    return staged(links.distinct(), "signature-links")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that links connect it to.

    Sets link when 100 * common >= percent * union.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    vocabulary, token = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    length = np.bincount(token, minlength=len(vocabulary))
    posting = owner[np.argsort(token, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(length)])
    pairs = owner * len(vocabulary) + token  # in order, as sets are sorted
    # Lists with a sixteenth of all sets or more answer a probe from a bitmap.
    wide = np.flatnonzero(length >= max(2, len(sets) // 16))
    column = np.full(len(vocabulary), -1)
    column[wide] = np.arange(len(wide))
    bitmap = np.zeros((len(sets), len(wide)), np.uint8)
    in_wide = column[token] >= 0
    bitmap[owner[in_wide], column[token[in_wide]]] = 1
    root = np.arange(len(sets))
    for q in range(len(sets)):
        n = sizes[q]
        least = -(-percent * n // 100)  # T for partners at least as large as this set
        own = token[starts[q] : starts[q + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        short, long = own[: n - least + 1], own[n - least + 1 :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([posting[begin[t] : begin[t + 1]] for t in short])
        last = np.searchsorted(sizes, 100 * n // percent, "right")
        found = np.bincount(merged[(merged > q) & (merged < last)], minlength=q + 1)
        candidates = np.flatnonzero(found)
        candidates = candidates[root[candidates] != root[q]]
        if not len(candidates):
            continue
        common = found[candidates]
        mapped = column[long]
        common = common + bitmap[np.ix_(candidates, mapped[mapped >= 0])].sum(1, dtype=np.int64)
        rest = long[(mapped < 0) & (length[long] > 1)]
        if len(rest):
            sought = (candidates[:, None] * len(vocabulary) + rest).ravel()
            place = np.minimum(np.searchsorted(pairs, sought), len(pairs) - 1)
            common = common + (pairs[place] == sought).reshape(len(candidates), -1).sum(1)
        enough = 100 * common >= percent * (n + sizes[candidates] - common)
        for partner in np.unique(root[candidates[enough]]):
            a, b = sorted((root[q], partner))
            root[root == b] = a
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, root, order)
    result = np.empty(len(sets), np.int64)
    result[order] = first[root]
    return result


def searched(members: DataFrame, size: int, percent: int, sample: bytes) -> DataFrame:
    """Links between the packed texts that share a ``task``, as edges to the first connected one."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"]
        sets = [s for chunk in unpacked(table["text"], sample).chunks for s in text_sets(chunk, size)]
        first = linked(sets, percent)
        joined = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids.take(pa.array(first[joined])), "b": ids.take(pa.array(joined))})

    kind = members.schema["id"].dataType
    return members.groupBy("task").applyInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Groups documents that links of similar texts connect.

    A document's set holds its distinct shingles of ``size`` lower-cased words; a text
    with fewer words has them all as one shingle. Two documents link when 100 * common >=
    ``percent`` * union. Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links reach. Null texts and texts without
    words have no shingles and link with nothing; ids must be unique; other columns are
    ignored.
    """
    texts = documents(docs, id_col, text_col).toDF("id", "text")
    sets = staged(described(texts, size), "shingle-sets")
    classes = staged(
        sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
        "set-classes",
    )
    several = classes.where("copies > 1").select("digest", "n_shingles", "first")
    # The first document of each class stands for it in the search.
    firsts = sets.join(small_side(several), ["digest", "n_shingles"], "left").where("n_shingles > 0 and (first is null or first = id)")
    able, sizes = texts, firsts.select("id", "n_shingles")
    # A share of the shingles rules most documents out; all shingles of the others follow.
    for share in (min(1.0, FIRST_SHARE * (100 - percent) / 100), 1.0):
        sizes = staged(with_company(able, sizes, size, percent, share), "possible-copies")
        able = staged(able.join(small_side(sizes.select("id")), "id"), "possible-texts")
    clusters = components(sharing(signed(able, size, percent))).withColumnRenamed("node", "id")
    sized = staged(clusters.join(sizes, "id"), "clusters")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = sized.join(staged(blocks, "cluster-blocks"), "component").select("id", "component", block.alias("block"), other)
    task = F.struct("component", F.least("block", "other"), F.greatest("block", "other")).alias("task")
    sample = sample_text(able)
    members = packed_texts(able, sample).join(small_side(staged(tasks.select("id", task), "tasks")), "id")
    links = staged(searched(members, size, percent, sample), "links")
    joined = components(links).withColumnRenamed("node", "first")
    return (
        sets.select("id", "n_shingles", "digest")
        .join(several, ["digest", "n_shingles"], "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(joined, "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def without_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    rows, key = keyed(docs, id_col)
    dropped = near_copies(rows, key, text_col, **options).where(F.col("component_id") != F.col(key)).select(key)
    return rows.join(staged(dropped, "dropped-near-copies"), key, "left_anti").select(*docs.columns)

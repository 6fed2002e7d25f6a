"""Exact deduplication by content-defined chunk recipes.

A text without its white space is cut where its own content says so: at the first
punctuation mark after ``MIN_CHUNK`` characters, or after ``MAX_CHUNK`` without one.
Each chunk gets a 64-bit identifier, and a document becomes the ordered list of its
identifiers, its recipe. Every distinct chunk is moved once to verify that no two
contents share an identifier; where some do, they are numbered and the numbers join the
recipe. Equal recipes then mean equal texts, and only recipes are compared: long
documents are never grouped or sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.staging import SPACES, documents, keyed, staged

MIN_CHUNK = 1024
MAX_CHUNK = 8192


def chunks_of(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """The content-defined chunks of a text in order; their concatenation is the text."""
    cut = rf"(?s).{{{shortest},{longest - 1}}}?\p{{P}}|(?s).{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def _clash_numbers(pieces: DataFrame, clashing: DataFrame) -> DataFrame:
    """Per digest of a text, the position and number of each chunk whose identifier stands for several contents."""
    unclear = staged(pieces.join(clashing, "chunk_id", "left_semi"), "clashing-chunks")
    numbered = unclear.select("chunk_id", "chunk").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("chunk_id").orderBy("chunk"))
    )
    return (
        unclear.join(numbered, ["chunk_id", "chunk"])
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(F.struct("position", "number"))).alias("clashes"))
    )


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bits: int = 64,
    shortest: int = MIN_CHUNK,
    longest: int = MAX_CHUNK,
) -> DataFrame:
    """Groups documents whose texts are equal once white space is deleted.

    Returns one row per input row: the id, ``keep_id`` (of equal texts the longest
    original, then the smallest id, null last), ``group_size``, ``kept`` and ``text_sha256`` of the
    text without white space. Null and empty texts equal each other. Rows repeated under
    one id count each and share one decision. Other columns are ignored.

    ``id_bits`` shortens the chunk identifiers; results do not depend on it.
    """
    bare = documents(docs, id_col, text_col).select(
        id_col,
        F.char_length(text_col).alias("n_chars"),
        F.regexp_replace(text_col, f"[{SPACES}]+", "").alias("bare"),
    )
    chunk_id = lambda chunk: F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits)
    chunked = bare.withColumn("chunks", chunks_of(F.col("bare"), shortest, longest))
    recipes = staged(
        chunked.select(
            id_col,
            "n_chars",
            F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.transform("chunks", chunk_id).alias("recipe"),
        ),
        "recipes",
    )
    pieces = chunked.select(F.unhex(F.sha2("bare", 256)).alias("digest"), F.posexplode("chunks").alias("position", "chunk")).withColumn(
        "chunk_id", chunk_id(F.col("chunk"))
    )
    clashing = staged(
        pieces.select("chunk_id", "chunk").distinct().groupBy("chunk_id").count().where("count > 1").select("chunk_id"),
        "clashing-ids",
    )
    key = ["recipe"]
    if not clashing.isEmpty():
        numbers = _clash_numbers(pieces, clashing)
        recipes = staged(recipes.join(numbers, "digest", "left"), "verified-recipes").withColumn(
            "clashes", F.coalesce("clashes", F.array().cast("array<struct<position:int,number:int>>"))
        )
        key = ["recipe", "clashes"]
    groups = staged(
        recipes.groupBy(*key)
        .agg(
            F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("keep_id"))).alias("best"),
            F.count("*").alias("group_size"),
        )
        .where("group_size > 1")
        .select(*key, "best.keep_id", "group_size"),
        "copy-groups",
    )
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return recipes.join(groups, key, "left").select(
        id_col,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col(id_col)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    rows, row = keyed(docs, id_col)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row")).alias("key")
    dropped = exact_copies(rows.select(key, text_col), "key", text_col).where("not kept").select(F.col("key.row").alias(row))
    return rows.join(staged(dropped, "dropped-copies"), row, "left_anti").select(*docs.columns)

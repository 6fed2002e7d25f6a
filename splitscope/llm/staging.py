"""Helpers shared by the operators: text columns and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.sources import store

#: The characters that separate words, as a regular-expression class body.
SPACES = r"\x20\x09-\x0D"


#: Folders written by the stage that runs now, and by the stage before it.
_written: list[str] = []
_before: list[str] = []


def stage(run: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage of a pipeline, which first removes what the stage before it wrote in between.

    The result of a stage is stored before the next one begins, so nothing reads those
    tables any more. If the next one is given documents that still do, they stay.
    """

    @wraps(run)
    def cleaned(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = docs.inputFiles()
        for path in [p for p in _before if not any(p in file for file in read)]:
            store.remove_own(spark, path)
            _before.remove(path)
        _written.clear()
        result = run(spark, docs, sf_dir)
        _before.extend(_written)
        return result

    return cleaned


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Only the columns an operator works on, so that others cannot clash; a null text is empty."""
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias(text_col), *more)


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Later steps then read files that every executor reaches: a lost executor costs no
    recomputation, and joins on the table exchange both sides, so that adaptive
    execution can split a hot key.
    """
    path = store.new_folder(df.sparkSession, purpose)
    _written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, and the name of that column.

    This is ``id_col`` where no id is null or repeated. Otherwise ``docs`` are stored with a
    number of its own for each row.
    """
    if docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, id_col
    key = free_name(docs, "row")
    return staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def small_side(df: DataFrame, rows: int = 250_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` (narrow) rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df

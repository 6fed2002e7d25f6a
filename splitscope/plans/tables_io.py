"""Writing job results into the store and reading them back.

A job that maintains a stored table upserts its rows on the table's key and
then serves the stored rows, so what a caller sees is what the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.sources import store


def upsert_and_read(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    days: tuple[int, int] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Upserts ``rows`` into the day-partitioned table at ``path`` and returns the stored rows.

    ``days`` names the first and last day that ``rows`` cover; older calls may have stored others.
    ``placed`` rows already lie together by day.
    """
    store.upsert(spark, rows, path, key, schema, placed=placed)
    stored = store.read_or_empty(spark, path, schema)
    if days:
        stored = stored.where(F.col("dayNumber").between(*days))
    return stored.select(*(columns or [f.name for f in schema.fields]))


def with_day(df: DataFrame, instant_ms: int) -> DataFrame:
    """Adds the ``dayNumber`` partition column of a single-instant result."""
    return df.withColumn("dayNumber", F.lit(instant_ms // 86_400_000).cast("long"))

"""Typed readers for the stored tables.

Every reader declares its schema, so a scan reads only the declared columns and
Catalyst prunes further to what a plan uses. Time filters are written on the bare
column, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Reads one stored table under a declared schema.

    Parquet by default; any installed source can be named with ``fmt`` and its
    ``options`` (the path is then ``data_dir/name``).
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}"
    return reader.load(path)


def experiments_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Experiments from the experiment service's JSON export: one array of objects per file.

    Fields are read with their JSON types: the name sits in ``_id.experimentName``,
    and an ``endTime`` that is not an integer (absent, null, text or fractional)
    means the experiment is still running. Export files are small; each is parsed
    by one task, and one that is not valid JSON fails the read.
    """
    doc = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("doc"))
    items = doc.select(F.explode(F.expr("try_variant_get(doc, '$', 'array<variant>')")).alias("e"))

    def integer(field: str):
        kind = F.expr(f"schema_of_variant(variant_get(e, '$.{field}'))")
        value = F.expr(f"try_variant_get(e, '$.{field}', 'bigint')")
        return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), value)

    return items.select(
        F.expr("try_variant_get(e, '$.projectId', 'string')").alias("projectId"),
        F.expr("try_variant_get(e, '$._id.experimentName', 'string')").alias("experimentName"),
        integer("startTime").alias("startTime"),
        integer("endTime").alias("endTime"),
    ).where(F.col("startTime").isNotNull() & F.col("experimentName").isNotNull())


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw session rows as stored; byte-identical export replays included."""
    return read_table(spark, data_dir, "user_sessions", schemas.SESSIONS)


def stored_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity rows as stored (the core columns; extra client fields are not read)."""
    return read_table(spark, data_dir, "user_activities", schemas.ACTIVITIES)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored sessions: rows sharing ``_id`` are copies and count once."""
    return distinct_by_id(stored_sessions(spark, data_dir))


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored activities by ``_id``; client retries under new ids remain."""
    return distinct_by_id(stored_activities(spark, data_dir))


def distinct_by_id(df: DataFrame) -> DataFrame:
    """Keeps one row per ``_id``; rows that share it are equal.

    Comparing whole rows lets Spark move later filters below this step, down to the
    scan. Copies collapse in the map-side partial aggregate, so a group of copies never
    lands whole on one task."""
    return df.distinct()


def experiments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments", schemas.EXPERIMENTS_EXPORT)


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assignments", schemas.ASSIGNMENTS)


def batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_runs", schemas.BATCH_RUNS)


def session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_requests", schemas.REQUESTS)


def activity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_requests", schemas.REQUESTS)


def flatten_experiments(export: DataFrame) -> DataFrame:
    """Experiment export -> (projectId, experimentName, startTime, endTime).

    The name sits in the nested ``_id.experimentName``; a null ``endTime`` means
    the experiment is still running.
    """
    return export.select(
        "projectId",
        F.col("_id.experimentName").alias("experimentName"),
        "startTime",
        "endTime",
    )


def running_experiments(export: DataFrame, start: int, end: int) -> DataFrame:
    """Experiments live at any instant of the closed range ``[start, end]``.

    Identical export repeats collapse; re-runs with other intervals stay separate.
    """
    flat = flatten_experiments(export)
    live = (F.col("startTime") <= F.lit(end)) & (
        F.col("endTime").isNull() | (F.col("endTime") >= F.lit(start))
    )
    return flat.where(live).distinct()


def session_range(df: DataFrame, start: int, end: int, ts: str = "timestamp") -> DataFrame:
    """Rows whose client time lies in the closed range; a null time never matches."""
    return df.where(F.col(ts).between(F.lit(start), F.lit(end)))

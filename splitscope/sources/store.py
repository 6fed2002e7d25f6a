"""Where jobs keep what they write: rollup tables, stored events and the run ledger.

Tables are Parquet folders partitioned by ``dayNumber``. Upserts rewrite only the
day partitions they touch (dynamic partition overwrite), staging the merged rows
first because a Spark job may not overwrite a path it is reading.

The store lives under the shared folder that the cluster names in
``spark.checkpoint.dir``; it is read from the session and never invented on a
cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/splitscope/{purpose}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, purpose: str, store_root: str | None = None) -> str:
    """Folder of a job's table: under ``store_root`` it lasts from call to call, else it is fresh."""
    return f"{store_root.rstrip('/')}/{purpose}" if store_root else new_folder(spark, purpose)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder of files."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stored table with its columns in the declared order.

    Spark lists partition columns last when reading a partitioned folder; the
    select restores the table's own column order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if exists(spark, path):
        return read(spark, path, schema)
    return spark.createDataFrame([], schema)


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows of a partition together before a partitioned write.

    The rebalance hint lets adaptive execution size the write tasks and split a
    skewed day, so each day gets a few well-sized files instead of one small file
    per task, and a hot day is not written by a single task.
    """
    return df.hint("rebalance", *partition_by)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ("dayNumber",), placed: bool = False) -> None:
    """Appends rows to a day-partitioned table; ``placed`` rows already lie together by partition."""
    out = (df if placed else balanced(df, partition_by)).write.mode("append").option("compression", "zstd")
    out.partitionBy(*partition_by).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = ("dayNumber",), placed: bool = False
) -> None:
    """Replaces exactly the partitions present in ``df``; all others stay.

    ``placed`` rows already lie together by partition and are written without being moved again.
    """
    (
        (df if placed else balanced(df, partition_by))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    key: Sequence[str],
    schema: T.StructType,
    partition_col: str = "dayNumber",
    placed: bool = False,
) -> None:
    """Merges ``new_rows`` into the table at ``path`` on the key columns.

    Every new row replaces the stored row with the same key; stored rows whose key
    has no new row stay, so an upsert never deletes (a group that vanished from
    the source keeps its old row). Only partitions holding new rows are read and
    rewritten; the rest of the table is not touched. Upserting the same rows
    again leaves the table unchanged. ``placed`` rows already lie together by partition.

    The new rows are staged once, so the plan that produced them runs once even
    though the merge reads them three times, and a lost executor re-reads the
    staged rows instead of recomputing them.
    """
    columns = [f.name for f in schema.fields]
    if not exists(spark, path):
        # Nothing stored yet: the new rows are the table.
        overwrite_partitions(new_rows.select(*columns), path, [partition_col], placed)
        return
    token = uuid.uuid4().hex
    fresh_path = f"{path.rstrip('/')}-new-{token}"
    overwrite_partitions(new_rows.select(*columns), fresh_path, [partition_col], placed)
    fresh = read(spark, fresh_path, schema)
    touched = [row[0] for row in fresh.select(partition_col).distinct().collect()]
    old = read(spark, path, schema).where(F.col(partition_col).isin(touched))
    new_keys = fresh.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    match = [old[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in key]
    merged = old.join(new_keys, match, "left_anti").unionByName(fresh)
    # Stage the merge: it reads the partitions it is about to replace.
    staging = f"{path.rstrip('/')}-staging-{token}"
    overwrite_partitions(merged, staging, [partition_col])
    overwrite_partitions(read(spark, staging, schema), path, [partition_col], placed=True)
    remove_own(spark, staging)
    remove_own(spark, fresh_path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a staging folder that this library wrote in the same run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str | list[str] = "_id") -> DataFrame:
    """Rows of a large table whose id, of one or more columns, is among ``ids``.

    The ids are written first: Spark then knows their size while planning and, where it is
    small, sends them to the table's scan instead of shuffling the table.
    """
    return df.join(checkpointed(ids, df.sparkSession, "ids"), id_col, "left_semi")


def checkpointed(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Writes ``df`` to a fresh folder in the shared root and reads it back.

    Cuts lineage so that a lost executor only re-reads the written table instead
    of recomputing the whole upstream plan.
    """
    path = new_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

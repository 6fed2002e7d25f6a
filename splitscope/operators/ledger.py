"""The run ledger of the scheduled jobs: history, health, high-water marks and pending buckets.

Each ledger row is one attempt over a data interval ``[startTime, endTime)``. A
job continues from its high-water mark, the greatest ``endTime`` of its
successful attempts; a failed bucket is never a mark, so it is computed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitscope.schemas import DAY_MS, HOUR_MS


@dataclass(frozen=True)
class ScheduledJob:
    name: str
    interval_ms: int
    offset: int  # a bucket is settled once `offset` intervals have passed since its start


# The scheduled jobs, their bucket length and how many buckets they wait.
SCHEDULED_JOBS = (
    ScheduledJob("HourlyExperimentStats", HOUR_MS, 3),
    ScheduledJob("MonthlyActiveUsers", DAY_MS, 1),
    ScheduledJob("DailyPerformanceMetrics", DAY_MS, 1),
)
STATUS_DAYS = 7


def jobs_frame(spark: SparkSession, jobs=SCHEDULED_JOBS) -> DataFrame:
    return spark.createDataFrame(
        [(j.name, j.interval_ms, j.offset) for j in jobs], "batchName string, interval long, offset int"
    )


def _newest_first():
    return [F.desc("startTime"), F.desc("timestamp")]


def run_history(runs: DataFrame, batch_name: str, now_ms: int, days: int = STATUS_DAYS) -> DataFrame:
    """Attempts of one job whose data start lies after ``now - days``, newest first.

    The time bound keeps the ranked set to a few days of attempts of one job.
    """
    recent = runs.where((F.col("batchName") == batch_name) & (F.col("startTime") > F.lit(now_ms - days * DAY_MS)))
    w = Window.partitionBy("batchName").orderBy(*_newest_first())
    ranked = recent.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select("position", "batchName", "startTime", "endTime", "success", "error", "timestamp").orderBy("position")


def run_status(runs: DataFrame, now_ms: int, jobs=SCHEDULED_JOBS, days: int = STATUS_DAYS) -> DataFrame:
    """Per scheduled job: success of its latest attempt in the last ``days``; healthy when none."""
    recent = runs.where(F.col("startTime") > F.lit(now_ms - days * DAY_MS))
    w = Window.partitionBy("batchName").orderBy(*_newest_first())
    latest = recent.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    names = jobs_frame(runs.sparkSession, jobs).select("batchName")
    joined = names.join(latest.select("batchName", "success", "startTime"), "batchName", "left")
    return joined.select(
        "batchName",
        F.coalesce(F.col("success"), F.lit(True)).alias("healthy"),
        F.col("startTime").alias("lastStart"),
    )


def high_water_marks(runs: DataFrame) -> DataFrame:
    """Per job name with a success: the greatest ``endTime`` among its successful attempts."""
    return runs.where(F.col("success")).groupBy("batchName").agg(F.max("endTime").alias("highWaterMark"))


def pending_buckets(runs: DataFrame, now_ms: int, jobs=SCHEDULED_JOBS) -> DataFrame:
    """Buckets each job still has to compute, from its mark up to what is settled at ``now``.

    Without a success a job starts at the bucket ``offset`` intervals before now.
    """
    marks = high_water_marks(runs)
    plan = jobs_frame(runs.sparkSession, jobs).join(marks, "batchName", "left")
    start = F.coalesce(
        F.col("highWaterMark"),
        (F.floor(F.lit(now_ms) / F.col("interval")) - F.col("offset")) * F.col("interval"),
    ).cast("long")
    limit = (F.lit(now_ms) - F.col("offset") * F.col("interval")).cast("long")
    buckets = F.when(start <= limit, F.sequence(start, limit, F.col("interval"))).otherwise(
        F.array().cast("array<bigint>")
    )
    exploded = plan.select("batchName", "interval", F.explode(buckets).alias("bucketStart"))
    return exploded.select("batchName", "bucketStart", (F.col("bucketStart") + F.col("interval")).alias("bucketEnd"))


def ledger_rows(spark: SparkSession, batch_name: str, buckets: list[tuple[int, int]], success: bool, error: str, now_ms: int) -> DataFrame:
    """Ledger rows for attempts over the given buckets; ``error`` is empty on success."""
    return spark.createDataFrame(
        [(batch_name, s, e, success, error, now_ms) for s, e in buckets],
        "batchName string, startTime long, endTime long, success boolean, error string, timestamp long",
    )

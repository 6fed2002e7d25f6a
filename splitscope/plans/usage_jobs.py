"""Usage jobs over a dataset folder: MAU, daily performance, their series and lookups.

Jobs whose result is a stored table (MAU, performance) upsert into it and serve the
stored rows; the admin lookups read the stored table back with a filter that reaches the
Parquet scan. With ``store_root`` the tables last: every call and every job given the same
folder shares them. Without it each call keeps its table in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope import schemas
from splitscope.operators import usage
from splitscope.plans.inputs import Dataset
from splitscope.plans.tables_io import upsert_and_read, with_day
from splitscope.sources import store
from splitscope.schemas import DAY_MS

# Midnights of the stored span: 3 Feb 2026 .. 30 Mar 2026 UTC (days since the epoch).
FIRST_MIDNIGHT_DAY = 1769990400000 // DAY_MS + 1
LAST_MIDNIGHT_DAY = 1769990400000 // DAY_MS + 56
WEEK_ZERO_MS = 1769990400000
MAU_AS_OF_MS = 1774828800000
DAY_AS_OF_MS = 1771200000000


def monthly_active_users(
    spark: SparkSession, data_dir: str, as_of_ms: int = MAU_AS_OF_MS, store_root: str | None = None
) -> DataFrame:
    """Exact MAU per project for the 30 days up to ``as_of_ms``, upserted into the MAU table."""
    ds = Dataset(spark, data_dir)
    # Distinct (project, user) pairs absorb copied rows; no deduplication shuffle is needed.
    rows = with_day(usage.monthly_active_users(ds.stored_sessions, as_of_ms), as_of_ms)
    path = store.job_folder(spark, "project_mau", store_root)
    columns = ["projectId", "date", "count", "_id"]
    day = as_of_ms // DAY_MS
    return upsert_and_read(spark, rows, path, schemas.MAU_KEY, schemas.MAU_TABLE, columns, (day, day))


def mau_series(
    spark: SparkSession, data_dir: str, first_day: int = FIRST_MIDNIGHT_DAY, last_day: int = LAST_MIDNIGHT_DAY,
    store_root: str | None = None,
) -> DataFrame:
    """MAU for every midnight of the span in one job, upserted date by date into the MAU table."""
    ds = Dataset(spark, data_dir)
    rows = usage.mau_series(ds.stored_sessions, first_day, last_day)
    path = store.job_folder(spark, "project_mau", store_root)
    return upsert_and_read(spark, rows, path, schemas.MAU_KEY, schemas.MAU_TABLE, days=(first_day, last_day))


def sessions_per_project(spark: SparkSession, data_dir: str, as_of_ms: int = DAY_AS_OF_MS) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.sessions_per_project(ds.sessions, as_of_ms)


def daily_performance(
    spark: SparkSession, data_dir: str, as_of_ms: int = DAY_AS_OF_MS, store_root: str | None = None
) -> DataFrame:
    """Amount per project and action over the day up to ``as_of_ms``, upserted into the performance table."""
    ds = Dataset(spark, data_dir)
    rows = with_day(usage.daily_performance(ds.sessions, ds.activities, as_of_ms), as_of_ms)
    path = store.job_folder(spark, "project_performance", store_root)
    columns = ["projectId", "userAction", "date", "amount", "numberOfSessions", "_id"]
    day = as_of_ms // DAY_MS
    return upsert_and_read(spark, rows, path, schemas.PERFORMANCE_KEY, schemas.PERFORMANCE_TABLE, columns, (day, day))


def performance_series(
    spark: SparkSession, data_dir: str, first_day: int = FIRST_MIDNIGHT_DAY, last_day: int = LAST_MIDNIGHT_DAY,
    store_root: str | None = None,
) -> DataFrame:
    """Daily performance for every midnight of the span, upserted into the performance table."""
    ds = Dataset(spark, data_dir)
    rows = usage.performance_series(ds.stored_sessions, ds.stored_activities, first_day, last_day)
    path = store.job_folder(spark, "project_performance", store_root)
    return upsert_and_read(
        spark, rows, path, schemas.PERFORMANCE_KEY, schemas.PERFORMANCE_TABLE, days=(first_day, last_day)
    )


def busiest_project(sessions: DataFrame) -> str | None:
    """The project with the most distinct sessions (ties: smallest id)."""
    row = sessions.groupBy("projectId").count().orderBy(F.desc("count"), "projectId").first()
    return None if row is None else row["projectId"]


def _stored_mau(spark: SparkSession, ds: Dataset, store_root: str | None) -> DataFrame:
    """The MAU table that the jobs keep under ``store_root``; computed where there is none yet."""
    path = store.job_folder(spark, "project_mau", store_root)
    if not store.exists(spark, path):
        rows = usage.mau_series(ds.stored_sessions, FIRST_MIDNIGHT_DAY, LAST_MIDNIGHT_DAY)
        store.upsert(spark, rows, path, schemas.MAU_KEY, schemas.MAU_TABLE)
    return store.read_or_empty(spark, path, schemas.MAU_TABLE)


def _stored_performance(spark: SparkSession, ds: Dataset, store_root: str | None) -> DataFrame:
    """The performance table that the jobs keep under ``store_root``; computed where there is none yet."""
    path = store.job_folder(spark, "project_performance", store_root)
    if not store.exists(spark, path):
        rows = usage.performance_series(ds.stored_sessions, ds.stored_activities, FIRST_MIDNIGHT_DAY, LAST_MIDNIGHT_DAY)
        store.upsert(spark, rows, path, schemas.PERFORMANCE_KEY, schemas.PERFORMANCE_TABLE)
    return store.read_or_empty(spark, path, schemas.PERFORMANCE_TABLE)


def mau_of_project(
    spark: SparkSession, data_dir: str, project_id: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Admin lookup: every stored MAU row of one project (default: the busiest project)."""
    ds = Dataset(spark, data_dir)
    project_id = project_id if project_id is not None else busiest_project(ds.sessions)
    stored = _stored_mau(spark, ds, store_root)
    return stored.where(F.col("projectId") == F.lit(project_id)).select("projectId", "date", "count")


def mau_on_date(
    spark: SparkSession, data_dir: str, date: str = "01-03-2026", store_root: str | None = None
) -> DataFrame:
    """Admin lookup: MAU rows of all projects for one ``dd-MM-yyyy`` label, compared as text."""
    ds = Dataset(spark, data_dir)
    stored = _stored_mau(spark, ds, store_root)
    return stored.where(F.col("date") == F.lit(date)).select("projectId", "date", "count")


def performance_of_project(
    spark: SparkSession, data_dir: str, project_id: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Admin lookup: every stored daily performance row of one project."""
    ds = Dataset(spark, data_dir)
    project_id = project_id if project_id is not None else busiest_project(ds.sessions)
    stored = _stored_performance(spark, ds, store_root)
    return stored.where(F.col("projectId") == F.lit(project_id)).select(
        "projectId", "userAction", "date", "amount", "numberOfSessions"
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.daily_active_users(ds.stored_sessions)


def stickiness(
    spark: SparkSession, data_dir: str, first_day: int = FIRST_MIDNIGHT_DAY, last_day: int = LAST_MIDNIGHT_DAY
) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.stickiness(ds.stored_sessions, first_day, last_day)


def approx_mau(
    spark: SparkSession, data_dir: str, first_day: int = FIRST_MIDNIGHT_DAY, last_day: int = LAST_MIDNIGHT_DAY
) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.approx_mau_series(ds.stored_sessions, first_day, last_day)


def approx_segment_reach(spark: SparkSession, data_dir: str, as_of_ms: int = MAU_AS_OF_MS) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.approx_segment_reach(ds.stored_sessions, as_of_ms)


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.player_retention(ds.stored_sessions)


def retention_cohorts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.retention_cohorts_weekly(ds.stored_sessions, WEEK_ZERO_MS)


def new_vs_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.new_vs_returning_users(ds.stored_sessions)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return usage.segment_sizes(ds.stored_sessions)


def revenue_cohorts_weekly(spark: SparkSession, data_dir: str, action: str = "buy") -> DataFrame:
    """Weekly cohort revenue of one action and the cumulative amount per cohort user."""
    ds = Dataset(spark, data_dir)
    return usage.revenue_cohorts_weekly(ds.sessions, ds.activities, action, WEEK_ZERO_MS)


def active_days_histogram(spark: SparkSession, data_dir: str, as_of_ms: int = MAU_AS_OF_MS) -> DataFrame:
    """Users per project by number of active days in the 30 UTC days before ``as_of_ms``."""
    ds = Dataset(spark, data_dir)
    return usage.active_days_histogram(ds.stored_sessions, as_of_ms)

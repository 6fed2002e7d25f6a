"""Restartable refreshes, backfills and rollup maintenance.

A refresh reads the run ledger, computes every pending bucket after the job's
high-water mark, upserts the results and appends one ledger row per bucket.
Buckets are processed in chunks: each chunk is one Spark job whose upsert
completes before its ledger rows are written, so a stop at any point resumes at
the first unrecorded bucket and recomputing a chunk is harmless (upserts are
idempotent). A failed chunk is logged in the ledger and the error re-raised.

The ledger a refresh appends to lives in the store; it starts as a copy of the
dataset's ledger so the input tables are never modified. With ``store_root`` the ledger
and the tables last: the next call with the same folder resumes where this one ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope import schemas
from splitscope.functions.columns import storage_time_ms
from splitscope.functions.frames import union_all
from splitscope.operators import ledger, rollups, usage
from splitscope.plans.inputs import Dataset
from splitscope.plans.tables_io import with_day
from splitscope.schemas import DAY_MS, HOUR_MS, SESSION_STATS_KEY
from splitscope.sources import store

NOW_MS = 1774832400000
#: End of a two-day stop of the hourly job, which then has two days to catch up on.
HOURLY_NOW_MS = 1772103600000
HOURLY = "HourlyExperimentStats"
MONTHLY = "MonthlyActiveUsers"
DAILY = "DailyPerformanceMetrics"


@dataclass(frozen=True)
class Workspace:
    """Tables one refresh maintains: the ledger and the rollups it writes."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/batch_run"

    @property
    def session_stats(self) -> str:
        return f"{self.root}/experiment_session_stats"

    @property
    def activity_stats(self) -> str:
        return f"{self.root}/experiment_activity_stats"

    @property
    def mau(self) -> str:
        return f"{self.root}/project_mau"

    @property
    def performance(self) -> str:
        return f"{self.root}/project_performance"


def open_workspace(spark: SparkSession, ds: Dataset, purpose: str, store_root: str | None = None) -> Workspace:
    """The workspace kept at ``store_root``, else a fresh one; a new ledger starts as the dataset's."""
    ws = Workspace(store_root.rstrip("/") if store_root else store.new_folder(spark, purpose))
    if not store.exists(spark, ws.ledger):
        ds.batch_runs.write.parquet(ws.ledger)
    return ws


def read_ledger(spark: SparkSession, ws: Workspace) -> DataFrame:
    return store.read(spark, ws.ledger, schemas.BATCH_RUNS)


def _pending(spark: SparkSession, ws: Workspace, job: str, now_ms: int) -> list[tuple[int, int]]:
    """The pending buckets of one job, oldest first. A schedule bounded by time, not data.

    Attempts recorded after ``now`` have not happened yet and do not count, so a refresh
    works at any given time.
    """
    rows = (
        ledger.pending_buckets(read_ledger(spark, ws).where(F.col("timestamp") <= now_ms), now_ms)
        .where(F.col("batchName") == job)
        .orderBy("bucketStart")
        .collect()
    )
    return [(r["bucketStart"], r["bucketEnd"]) for r in rows]


def run_buckets(
    spark: SparkSession,
    ws: Workspace,
    job: str,
    now_ms: int,
    compute: Callable[[list[tuple[int, int]]], None],
    chunk: int,
) -> int:
    """Runs ``compute`` over the pending buckets in chunks and records each bucket in the ledger.

    Returns the number of buckets computed. On failure the chunk's buckets are
    logged as failed and the error is raised.
    """
    pending = _pending(spark, ws, job, now_ms)
    for i in range(0, len(pending), chunk):
        part = pending[i : i + chunk]
        try:
            compute(part)
        except Exception as err:
            ledger.ledger_rows(spark, job, part, False, str(err), now_ms).write.mode("append").parquet(ws.ledger)
            raise
        ledger.ledger_rows(spark, job, part, True, "", now_ms).write.mode("append").parquet(ws.ledger)
    return len(pending)


def refresh_experiment_stats(spark: SparkSession, ds: Dataset, ws: Workspace, now_ms: int, chunk_hours: int = 24) -> int:
    """Computes both hourly rollups for every pending hour and upserts them."""

    def compute(buckets: list[tuple[int, int]]) -> None:
        lo, hi = buckets[0][0], buckets[-1][1] - 1
        sessions = ds.stored_sessions.where(F.col("timestamp").between(F.lit(lo), F.lit(hi)))
        activities = ds.stored_activities.where(F.col("timestamp").between(F.lit(lo), F.lit(hi + 4 * HOUR_MS)))
        s_stats = rollups.hourly_session_stats(sessions, ds.experiments, ds.assignments)
        a_stats = rollups.hourly_activity_stats(sessions, activities, ds.experiments, ds.assignments)
        store.upsert(spark, s_stats, ws.session_stats, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS, placed=True)
        store.upsert(spark, a_stats, ws.activity_stats, schemas.ACTIVITY_STATS_KEY, schemas.ACTIVITY_STATS, placed=True)

    return run_buckets(spark, ws, HOURLY, now_ms, compute, chunk_hours)


def _by_instants(buckets: list[tuple[int, int]], aligned: Callable[[int, int], DataFrame], single: Callable[[int], DataFrame]) -> DataFrame:
    """Results for the bucket starts: midnights in one series job, any other instant one by one."""
    starts = [s for s, _ in buckets]
    midnight = [s // DAY_MS for s in starts if s % DAY_MS == 0]
    parts = []
    if midnight:
        parts.append(aligned(min(midnight), max(midnight)).where(F.col("dayNumber").isin(midnight)))
    for s in starts:
        if s % DAY_MS != 0:
            parts.append(with_day(single(s), s))
    return union_all(parts)


def refresh_mau(spark: SparkSession, ds: Dataset, ws: Workspace, now_ms: int, chunk_days: int = 31) -> int:
    """Computes MAU for every pending date and upserts it."""

    def compute(buckets: list[tuple[int, int]]) -> None:
        rows = _by_instants(
            buckets,
            lambda a, b: usage.mau_series(ds.stored_sessions, a, b),
            lambda t: usage.monthly_active_users(ds.stored_sessions, t),
        )
        store.upsert(spark, rows, ws.mau, schemas.MAU_KEY, schemas.MAU_TABLE)

    return run_buckets(spark, ws, MONTHLY, now_ms, compute, chunk_days)


def refresh_performance(spark: SparkSession, ds: Dataset, ws: Workspace, now_ms: int, chunk_days: int = 31) -> int:
    """Computes daily performance for every pending date and upserts it."""

    def compute(buckets: list[tuple[int, int]]) -> None:
        rows = _by_instants(
            buckets,
            lambda a, b: usage.performance_series(ds.stored_sessions, ds.stored_activities, a, b),
            lambda t: usage.daily_performance(ds.sessions, ds.activities, t),
        )
        store.upsert(spark, rows, ws.performance, schemas.PERFORMANCE_KEY, schemas.PERFORMANCE_TABLE)

    return run_buckets(spark, ws, DAILY, now_ms, compute, chunk_days)


def _of_buckets(
    spark: SparkSession, path: str, schema: T.StructType, buckets: list[tuple[int, int]], column: str, length_ms: int
) -> DataFrame:
    """Stored rows of the given buckets, which a contiguous schedule of ``length_ms`` steps names by ``column``."""
    if not buckets:
        return spark.createDataFrame([], schema)
    first, last = buckets[0][0] // length_ms, buckets[-1][0] // length_ms
    return store.read_or_empty(spark, path, schema).where(F.col(column).between(first, last))


def incremental_experiment_stats(
    spark: SparkSession, data_dir: str, now_ms: int = HOURLY_NOW_MS, store_root: str | None = None
) -> DataFrame:
    """Hourly refresh from the ledger's mark; returns the session stats it wrote."""
    ds = Dataset(spark, data_dir)
    ws = open_workspace(spark, ds, "incremental_experiment_stats", store_root)
    pending = _pending(spark, ws, HOURLY, now_ms)
    refresh_experiment_stats(spark, ds, ws, now_ms)
    return _of_buckets(spark, ws.session_stats, schemas.SESSION_STATS, pending, "hourNumber", HOUR_MS)


def incremental_mau(
    spark: SparkSession, data_dir: str, now_ms: int = NOW_MS, store_root: str | None = None
) -> DataFrame:
    """Daily MAU refresh from the ledger's mark; returns the MAU rows it wrote."""
    ds = Dataset(spark, data_dir)
    ws = open_workspace(spark, ds, "incremental_mau", store_root)
    pending = _pending(spark, ws, MONTHLY, now_ms)
    refresh_mau(spark, ds, ws, now_ms)
    return _of_buckets(spark, ws.mau, schemas.MAU_TABLE, pending, "dayNumber", DAY_MS)


def incremental_performance(
    spark: SparkSession, data_dir: str, now_ms: int = NOW_MS, store_root: str | None = None
) -> DataFrame:
    """Daily performance refresh from the ledger's mark; returns the rows it wrote."""
    ds = Dataset(spark, data_dir)
    ws = open_workspace(spark, ds, "incremental_performance", store_root)
    pending = _pending(spark, ws, DAILY, now_ms)
    refresh_performance(spark, ds, ws, now_ms)
    return _of_buckets(spark, ws.performance, schemas.PERFORMANCE_TABLE, pending, "dayNumber", DAY_MS)


def backfill(spark: SparkSession, ds: Dataset, ws: Workspace, start: int, end: int) -> None:
    """Recomputes both hourly rollups over ``[start, end]`` and upserts them; the ledger is not touched."""
    sessions = ds.stored_sessions.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
    s_stats = rollups.hourly_session_stats(sessions, ds.experiments, ds.assignments)
    a_stats = rollups.hourly_activity_stats_range(ds.sessions, ds.activities, ds.experiments, ds.assignments, start, end)
    store.upsert(spark, s_stats, ws.session_stats, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS, placed=True)
    store.upsert(spark, a_stats, ws.activity_stats, schemas.ACTIVITY_STATS_KEY, schemas.ACTIVITY_STATS)


def backfill_experiment_stats(
    spark: SparkSession, data_dir: str, start: int = 1771804800000, end: int = 1772409599999,
    store_root: str | None = None,
) -> DataFrame:
    """Backfill of both hourly rollups over a range; returns the session stats of its hours."""
    ds = Dataset(spark, data_dir)
    ws = Workspace(store_root.rstrip("/") if store_root else store.new_folder(spark, "backfill_experiment_stats"))
    backfill(spark, ds, ws, start, end)
    stored = store.read_or_empty(spark, ws.session_stats, schemas.SESSION_STATS)
    return stored.where(F.col("hourNumber").between(start // HOUR_MS, end // HOUR_MS)) if store_root else stored


def rollup_upsert(
    spark: SparkSession, data_dir: str, existing_before_ms: int = 1772409600000, from_day: int = 20513
) -> DataFrame:
    """Merges a fresh session rollup (days from ``from_day``) into one built from older sessions."""
    ds = Dataset(spark, data_dir)
    path = f"{store.new_folder(spark, 'rollup_upsert')}/experiment_session_stats"
    older = ds.stored_sessions.where(F.col("timestamp") < F.lit(existing_before_ms))
    existing = rollups.hourly_session_stats(older, ds.experiments, ds.assignments)
    store.upsert(spark, existing, path, SESSION_STATS_KEY, schemas.SESSION_STATS, placed=True)
    fresh = rollups.hourly_session_stats(ds.stored_sessions, ds.experiments, ds.assignments).where(
        F.col("dayNumber") >= F.lit(from_day)
    )
    store.upsert(spark, fresh, path, SESSION_STATS_KEY, schemas.SESSION_STATS, placed=True)
    return store.read(spark, path, schemas.SESSION_STATS).select(*[f.name for f in schemas.SESSION_STATS.fields])


def rollup_drift(spark: SparkSession, data_dir: str, lookahead_ms: int = 4 * HOUR_MS) -> DataFrame:
    """Keys whose stored count (sessions seen by the scheduled run) differs from a fresh recount."""
    ds = Dataset(spark, data_dir)
    seen = ds.stored_sessions.where(storage_time_ms("_id") <= F.col("hourNumber").cast("long") * HOUR_MS + lookahead_ms)
    stored = rollups.hourly_session_stats(seen, ds.experiments, ds.assignments).select(
        *SESSION_STATS_KEY, F.col("count").alias("storedCount")
    )
    fresh = rollups.hourly_session_stats(ds.stored_sessions, ds.experiments, ds.assignments).select(
        *SESSION_STATS_KEY, F.col("count").alias("freshCount")
    )
    both = stored.join(fresh, SESSION_STATS_KEY, "full")
    return both.where(~F.col("storedCount").eqNullSafe(F.col("freshCount")))


def run_history(spark: SparkSession, data_dir: str, now_ms: int = NOW_MS, batch_name: str = HOURLY, days: int = 7) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return ledger.run_history(ds.batch_runs, batch_name, now_ms, days)


def run_status(spark: SparkSession, data_dir: str, now_ms: int = NOW_MS) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return ledger.run_status(ds.batch_runs, now_ms)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return ledger.high_water_marks(ds.batch_runs)


def pending_buckets(spark: SparkSession, data_dir: str, now_ms: int = NOW_MS) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return ledger.pending_buckets(ds.batch_runs, now_ms)

"""Experiment jobs over a dataset folder: exposure, hourly rollups and reports.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame. The hourly rollups are upserted into stored tables; with ``store_root`` these
last from call to call, and a report given the same folder sums them instead of computing
the rollups again. Refreshes and backfills live in :mod:`splitscope.plans.refresh_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope import schemas
from splitscope.operators import exposure, rollups
from splitscope.plans.inputs import Dataset
from splitscope.plans.tables_io import upsert_and_read
from splitscope.sources import store, tables

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("projectId", T.StringType()),
        T.StructField("experimentName", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("variations", schemas.REPORT_VARIATIONS),
    ]
)

# Whole span of the stored data: 2 Feb 2026 00:00 to 29 Mar 2026 23:59:59.999 UTC.
SPAN_START_MS = 1769990400000
SPAN_END_MS = 1774828799999


# Folder names of the stored hourly rollups.
SESSION_STATS = "experiment_session_stats"
ACTIVITY_STATS = "experiment_activity_stats"


def experiment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session labelled with each live experiment of its project and its variation."""
    ds = Dataset(spark, data_dir)
    return exposure.experiment_sessions(ds.sessions, ds.experiments, ds.assignments)


def exposure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (project, experiment, user) keys whose sessions fall in a live experiment."""
    ds = Dataset(spark, data_dir)
    # The keys are distinct, so copied session rows need no deduplication first.
    return exposure.exposure_keys(ds.stored_sessions, ds.experiments)


def running_experiments(
    spark: SparkSession, data_dir: str, start: int = 1771200000000, end: int = 1771203599999
) -> DataFrame:
    """Experiments live at any instant of ``[start, end]``."""
    ds = Dataset(spark, data_dir)
    return tables.running_experiments(ds.experiments_export, start, end)


def unassigned_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed sessions dropped for lack of an assignment, per experiment and environment."""
    ds = Dataset(spark, data_dir)
    # Exposed sessions are made distinct by id inside, which also absorbs copied rows.
    return exposure.unassigned_exposures(ds.stored_sessions, ds.experiments, ds.assignments)


def assignment_lookup_batched(spark: SparkSession, data_dir: str, chunk_size: int = 100) -> DataFrame:
    """Exposure keys resolved in chunks through a lookup backed by the assignment export."""
    ds = Dataset(spark, data_dir)
    keys = exposure.exposure_keys(ds.stored_sessions, ds.experiments)
    return exposure.batched_assignment_lookup(
        keys, exposure.table_lookup, chunk_size=chunk_size, reference=ds.assignments
    )


def hourly_session_stats(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Session rollup per cell and hour over all stored sessions, upserted into the session stats table."""
    ds = Dataset(spark, data_dir)
    rows = rollups.hourly_session_stats(ds.stored_sessions, ds.experiments, ds.assignments)
    path = store.job_folder(spark, SESSION_STATS, store_root)
    return upsert_and_read(spark, rows, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS, rows.columns, placed=True)


def hourly_activity_stats(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Activity rollup per cell, hour and action with the four-hour look-ahead, upserted into its table."""
    ds = Dataset(spark, data_dir)
    rows = rollups.hourly_activity_stats(ds.stored_sessions, ds.stored_activities, ds.experiments, ds.assignments)
    path = store.job_folder(spark, ACTIVITY_STATS, store_root)
    return upsert_and_read(spark, rows, path, schemas.ACTIVITY_STATS_KEY, schemas.ACTIVITY_STATS, rows.columns, placed=True)


def hourly_activity_stats_range(
    spark: SparkSession, data_dir: str, start: int = SPAN_START_MS, end: int = SPAN_END_MS
) -> DataFrame:
    """Backfill activity rollup over ``[start, end]`` with activity up to ``end + 3h``."""
    ds = Dataset(spark, data_dir)
    return rollups.hourly_activity_stats_range(
        ds.sessions, ds.activities, ds.experiments, ds.assignments, start, end
    )


def experiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat lifetime report: per cell a summary row and one row per action."""
    ds = Dataset(spark, data_dir)
    return totals_of(ds)


def totals_of(ds: Dataset) -> DataFrame:
    """Lifetime totals of all experiments."""
    return rollups.lifetime_totals(ds.stored_sessions, ds.stored_activities, ds.experiments, ds.assignments)


def stored_totals(ds: Dataset) -> DataFrame:
    """The lifetime totals written once to the shared store, for jobs that read them more than once.

    Totals are small (one row per cell and action) next to the rollups that
    produce them, so writing them costs little and spares every later use the
    whole exposure and rollup plan.
    """
    return store.checkpointed(totals_of(ds), ds.spark, "experiment_totals")


def busiest_experiment(session_stats: DataFrame) -> tuple[str, str, str] | None:
    """(projectId, experimentName, environment) with the most sessions in segment ``all``."""
    row = (
        session_stats.where(F.col("segment") == "all")
        .groupBy("projectId", "experimentName", "environment")
        .agg(F.sum("count").alias("n"))
        .orderBy(F.desc("n"), "projectId", "experimentName", "environment")
        .first()
    )
    return None if row is None else (row["projectId"], row["experimentName"], row["environment"])


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    project_id: str | None = None,
    experiment_name: str | None = None,
    environment: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Nested lifetime report of one experiment in one environment.

    Without a choice it reports the experiment with the most sessions. Only the chosen
    experiment's rollups are computed; with ``store_root`` the rollups stored there are summed.
    """
    ds = Dataset(spark, data_dir)
    paths = [f"{store_root.rstrip('/')}/{name}" for name in (SESSION_STATS, ACTIVITY_STATS)] if store_root else []
    stored = bool(paths) and all(store.exists(spark, path) for path in paths)
    if stored:
        session_stats = store.read(spark, paths[0], schemas.SESSION_STATS)
        totals = rollups.experiment_totals(session_stats, store.read(spark, paths[1], schemas.ACTIVITY_STATS))
    else:
        session_stats = rollups.hourly_session_stats(ds.stored_sessions, ds.experiments, ds.assignments)
    if project_id is None and experiment_name is None and environment is None:
        chosen = busiest_experiment(session_stats)
        if chosen is None:
            # No exposure data at all: there is no experiment to report on.
            return spark.createDataFrame([], REPORT_SCHEMA)
        project_id, experiment_name, environment = chosen
    if not stored:
        totals = rollups.lifetime_totals(
            ds.stored_sessions.where((F.col("projectId") == project_id) & (F.col("environment") == environment)),
            ds.stored_activities,
            ds.experiments.where(F.col("experimentName") == experiment_name),
            ds.assignments,
        )
    return rollups.experiment_report(totals, project_id, experiment_name, environment)


def experiment_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment report as served JSON, one per project, experiment and environment."""
    ds = Dataset(spark, data_dir)
    return rollups.experiment_report_json(totals_of(ds))


def session_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and number of activities per session and action over all stored activity."""
    ds = Dataset(spark, data_dir)
    return ds.activities.groupBy("sessionId", "userAction").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("events")
    )

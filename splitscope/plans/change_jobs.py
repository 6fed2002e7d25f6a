"""Keeping the statistics tables in step with what is stored, late rows included.

The hourly refresh computes an hour once, when it is settled; sessions and activities that
arrive later miss it. The time of storage, which every id begins with, tells what is new
since the last refresh. Its hours, and no others, are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope import schemas
from splitscope.functions.columns import stored_within
from splitscope.functions.frames import union_all
from splitscope.operators import ledger, rollups, usage
from splitscope.plans import ingest_jobs
from splitscope.plans.inputs import Dataset
from splitscope.plans.refresh_jobs import Workspace, open_workspace, read_ledger
from splitscope.plans.usage_jobs import FIRST_MIDNIGHT_DAY, LAST_MIDNIGHT_DAY
from splitscope.schemas import ACTIVITY_STATS_KEY, HOUR_MS, SESSION_STATS_KEY
from splitscope.sources import store, tables

CHANGES = "ChangedHours"
# 24 Mar 2026 UTC.
DAY_START_MS, DAY_END_MS = 1774310400000, 1774396800000


def changed_hours(sessions: DataFrame, activities: DataFrame, start: int, end: int) -> DataFrame:
    """Distinct ``hourNumber`` whose statistics rows stored in ``[start, end)`` can change.

    A session changes its own hour, and an activity that of its session.
    """
    named = activities.where(stored_within(start, end)).select(F.col("sessionId").alias("_id")).distinct()
    own = sessions.where(stored_within(start, end)).select("hourNumber")
    return own.union(store.rows_with_ids(sessions, named).select("hourNumber")).distinct()


def _upsert_hours(spark: SparkSession, ds: Dataset, ws: Workspace, sessions: DataFrame, activities: DataFrame) -> None:
    # Written once without the long row ids, so that the stored rows are read and moved once for both tables.
    both = rollups.hourly_stats(sessions, activities, ds.experiments, ds.assignments)
    s_stats, a_stats = rollups.split_stats(store.checkpointed(both, spark, "hourly-stats"))
    store.upsert(spark, s_stats, ws.session_stats, SESSION_STATS_KEY, schemas.SESSION_STATS, placed=True)
    store.upsert(spark, a_stats, ws.activity_stats, ACTIVITY_STATS_KEY, schemas.ACTIVITY_STATS, placed=True)


def refresh_changes(spark: SparkSession, ds: Dataset, ws: Workspace, start: int, end: int) -> tuple[DataFrame, DataFrame]:
    """Counts the hours changed by rows stored in ``[start, end)`` again, and returns the changed statistics.

    The tables must hold everything stored before ``start``. Hours are counted whole and
    replace what was stored, so a run that stopped can be repeated. An older range repeated
    after newer ones still counts what those brought.
    """
    marks = ledger.high_water_marks(read_ledger(spark, ws)).where(F.col("batchName") == CHANGES).first()
    known = stored_within(None, max(end, marks["highWaterMark"] if marks else end))
    sessions, activities = ds.stored_sessions.where(known), ds.stored_activities.where(known)
    hours = store.checkpointed(changed_hours(sessions, activities, start, end), spark, "changed-hours")
    # Only activity in the look-ahead of these hours can count.
    ahead = F.explode(F.sequence("hourNumber", F.col("hourNumber") + rollups.LOOKAHEAD_HOURS - 1))
    active = store.checkpointed(hours.select(ahead.alias("activeHour")).distinct(), spark, "active-hours")
    touched = sessions.join(hours, "hourNumber", "left_semi")
    nearby = activities.join(active, F.floor(F.col("timestamp") / HOUR_MS) == F.col("activeHour"), "left_semi")
    _upsert_hours(spark, ds, ws, touched, nearby)
    done = ledger.ledger_rows(spark, CHANGES, [(start, end)], True, "", end)
    done.write.mode("append").parquet(ws.ledger)
    # The new rows alone lead to the statistics they are part of.
    new_sessions = sessions.where(stored_within(start, end))
    completed = store.rows_with_ids(nearby.where(stored_within(None, start)).withColumnRenamed("_id", "activityId"),
                                    new_sessions.select(F.col("_id").alias("sessionId")), "sessionId")
    fresh = nearby.where(stored_within(start, end)).unionByName(completed.withColumnRenamed("activityId", "_id"))
    s_keys = rollups.hourly_session_stats(new_sessions, ds.experiments, ds.assignments).select(*SESSION_STATS_KEY)
    a_keys = rollups.hourly_activity_stats(touched, fresh, ds.experiments, ds.assignments).select(*ACTIVITY_STATS_KEY)
    counted = lambda path, schema: store.read(spark, path, schema).join(hours, "hourNumber", "left_semi")
    return (
        store.rows_with_ids(counted(ws.session_stats, schemas.SESSION_STATS), s_keys, SESSION_STATS_KEY),
        store.rows_with_ids(counted(ws.activity_stats, schemas.ACTIVITY_STATS), a_keys.distinct(), ACTIVITY_STATS_KEY),
    )


def refresh_changed_hours(
    spark: SparkSession, data_dir: str, start: int = DAY_START_MS, end: int = DAY_END_MS, store_root: str | None = None
) -> DataFrame:
    """Brings both hourly tables up to date with the rows stored in ``[start, end)``.

    Returns each statistics row that they are part of, with its new totals. Where there are
    no tables yet, they are first built from everything stored before ``start``.
    """
    ds = Dataset(spark, data_dir)
    ws = open_workspace(spark, ds, "refresh_changed_hours", store_root)
    if not store.exists(spark, ws.activity_stats):
        earlier = stored_within(None, start)
        _upsert_hours(spark, ds, ws, ds.stored_sessions.where(earlier), ds.stored_activities.where(earlier))
    sessions, activities = refresh_changes(spark, ds, ws, start, end)
    parts = [
        sessions.withColumns({"userAction": F.lit(None).cast("string"), "amount": F.lit(None).cast("double")}),
        activities,
    ]
    columns = [*SESSION_STATS_KEY, "userAction", "count", "amount"]
    names = ["experiment_session_stats", "experiment_activity_stats"]
    return union_all([p.select(F.lit(n).alias("tableName"), *columns) for n, p in zip(names, parts)])


class EnlargedDataset(Dataset):
    """A dataset whose sessions and activities include those accepted from requests, kept under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        super().__init__(spark, data_dir)
        accepted = lambda kind, schema: store.read_or_empty(spark, f"{root}/ingest_{kind}/{kind}", schema)
        stored = super()
        self.stored_sessions = stored.stored_sessions.unionByName(accepted("user_sessions", schemas.SESSIONS))
        self.stored_activities = stored.stored_activities.unionByName(accepted("user_activities", schemas.ACTIVITIES))
        self.sessions = tables.distinct_by_id(self.stored_sessions)
        self.activities = tables.distinct_by_id(self.stored_activities)


def refresh_all_tables(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """From raw requests to statistics: takes in all requests, then brings every table up to date.

    Returns per table and project the number of rows and the total of their counts, or
    amounts. Accepted and rejected requests and the four statistics tables stay under
    ``store_root``, where the report jobs find them; a request taken in once is not taken in again.
    """
    root = (store_root or store.new_folder(spark, "refresh_all_tables")).rstrip("/")
    ingest_jobs.ingest_sessions(spark, data_dir, root)
    ingest_jobs.ingest_activities(spark, data_dir, root)
    ds, ws = EnlargedDataset(spark, data_dir, root), Workspace(root)
    _upsert_hours(spark, ds, ws, ds.stored_sessions, ds.stored_activities)
    span = FIRST_MIDNIGHT_DAY, LAST_MIDNIGHT_DAY
    store.upsert(spark, usage.mau_series(ds.stored_sessions, *span), ws.mau, schemas.MAU_KEY, schemas.MAU_TABLE)
    performance = usage.performance_series(ds.stored_sessions, ds.stored_activities, *span)
    store.upsert(spark, performance, ws.performance, schemas.PERFORMANCE_KEY, schemas.PERFORMANCE_TABLE)
    held = {
        "project_mau": (store.read(spark, ws.mau, schemas.MAU_TABLE), F.sum("count")),
        "project_performance": (store.read(spark, ws.performance, schemas.PERFORMANCE_TABLE), F.sum("amount")),
        "experiment_session_stats": (store.read(spark, ws.session_stats, schemas.SESSION_STATS), F.sum("count")),
        "experiment_activity_stats": (store.read(spark, ws.activity_stats, schemas.ACTIVITY_STATS), F.sum("count")),
        "user_sessions": (ds.stored_sessions.select("_id", "projectId").distinct(), F.lit(None)),
    }
    return union_all(
        [
            rows.groupBy("projectId")
            .agg(F.count("*").alias("rows"), total.cast("double").alias("total"))
            .select(F.lit(name).alias("tableName"), "projectId", "rows", "total")
            for name, (rows, total) in held.items()
        ]
    )

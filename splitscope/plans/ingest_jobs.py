"""Ingest and data-quality jobs over a dataset folder.

Ingest parses request bodies under the declared request schema, quarantines
rejected requests with their reason, and adds accepted rows to the event table
partitioned by day. With ``store_root`` those tables last from call to call.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from splitscope.functions.columns import day_number
from splitscope.operators import ingest, quality
from splitscope.plans.inputs import Dataset
from splitscope.sources import store, tables
from splitscope.streaming.common import append_unseen


def _write_ingest(
    spark: SparkSession, checked: DataFrame, accepted: DataFrame, kind: str, store_root: str | None
) -> DataFrame:
    """Stores accepted rows by day and quarantines rejects; returns the accepted rows of these requests.

    The checks run once for both tables. Requests stored by an earlier call are not stored
    again, and new rows are added as new files, so the files of earlier calls stay as they are.
    """
    rows = accepted.withColumn("dayNumber", day_number())
    rejects = ingest.rejected(checked)
    folder = store.job_folder(spark, f"ingest_{kind}", store_root)
    accepted_path, quarantine_path = f"{folder}/{kind}", f"{folder}/quarantine"
    checked.persist(StorageLevel.DISK_ONLY)
    try:
        append_unseen(spark, rows, accepted_path, rows.schema)
        known = store.read_or_empty(spark, quarantine_path, rejects.schema).select("requestId")
        rejects.join(known, "requestId", "left_anti").write.mode("append").parquet(quarantine_path)
        stored = store.read_or_empty(spark, accepted_path, rows.schema)
        if store_root:
            stored = store.rows_with_ids(stored, checked.select("requestId").distinct(), "requestId")
        return stored
    finally:
        checked.unpersist()


def _checked_activities(ds: Dataset) -> DataFrame:
    """Activity requests with their reason; only sessions that the requests name are looked up."""
    requests = ds.activity_requests
    return ingest.activity_reasons(requests, store.rows_with_ids(ds.stored_sessions, ingest.named_sessions(requests)))


def ingest_sessions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Validated, normalised and pseudonymised sessions of the raw session requests."""
    checked = ingest.session_reasons(Dataset(spark, data_dir).session_requests)
    accepted = ingest.accepted_sessions(checked)
    return _write_ingest(spark, checked, accepted, "user_sessions", store_root).select(*accepted.columns)


def rejected_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw session requests that ingest rejects, with the first failing reason."""
    return ingest.rejected(ingest.session_reasons(Dataset(spark, data_dir).session_requests))


def ingest_activities(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Validated activities of the raw activity requests, checked against the stored sessions."""
    checked = _checked_activities(Dataset(spark, data_dir))
    accepted = ingest.accepted_activities(checked, with_extra=True)
    stored = _write_ingest(spark, checked, accepted, "user_activities", store_root)
    return stored.select("requestId", "_id", "sessionId", "userAction", "amount", "timestamp")


def rejected_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity requests that ingest rejects, with the first failing reason."""
    return ingest.rejected(_checked_activities(Dataset(spark, data_dir)))


def session_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity request whether its project owns the session it names."""
    ds = Dataset(spark, data_dir)
    named = ingest.named_sessions(ds.activity_requests)
    return ingest.session_validity(ds.activity_requests, store.rows_with_ids(ds.stored_sessions, named))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.contract_violations(ds.stored_sessions, ds.stored_activities)


def orphan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.orphan_activities(ds.stored_activities, ds.stored_sessions)


def retry_duplicate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.retry_duplicate_activities(ds.stored_activities)


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.assignment_conflicts(ds.assignments)


def late_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.late_session_hours(ds.sessions)


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return quality.arrival_lag_by_day(ds.sessions)


def session_range_scan(
    spark: SparkSession, data_dir: str, start: int = 1770940800000, end: int = 1771027199999
) -> DataFrame:
    """Distinct stored sessions with client time in ``[start, end]``; the bounds reach the Parquet scan."""
    return tables.distinct_by_id(tables.session_range(tables.stored_sessions(spark, data_dir), start, end))


def activity_range_scan(
    spark: SparkSession, data_dir: str, start: int = 1770940800000, end: int = 1771038000000
) -> DataFrame:
    """Distinct stored activities with client time in ``[start, end]``; null times never match."""
    ds = Dataset(spark, data_dir)
    return tables.distinct_by_id(tables.session_range(ds.stored_activities, start, end))

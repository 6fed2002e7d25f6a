"""Refreshes by storage time against a full recount, and the chain from requests to statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import normalise
from splitscope import schemas
from splitscope.functions.columns import storage_time_ms, stored_within
from splitscope.operators import rollups
from splitscope.plans import change_jobs, experiment_jobs, ingest_jobs, refresh_jobs
from splitscope.plans.inputs import Dataset
from splitscope.schemas import HOUR_MS
from splitscope.sources import store


def recount(ds, before):
    """Both statistics tables of all rows stored before an instant."""
    s, a = (df.where(storage_time_ms("_id") < before) for df in (ds.sessions, ds.activities))
    return (
        rollups.hourly_session_stats(s, ds.experiments, ds.assignments),
        rollups.hourly_activity_stats(s, a, ds.experiments, ds.assignments),
    )


def counted(df, key):
    return {tuple(r[k] for k in key): (r["count"], round(r["amount"], 4) if "amount" in df.columns else None) for r in df.collect()}


@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_changed_hours_add_up_to_a_full_recount(spark, request, folder):
    data, root = request.getfixturevalue(folder), store.new_folder(spark, "test_root")
    ds, ws = Dataset(spark, data), refresh_jobs.Workspace(root)
    cuts = [change_jobs.DAY_START_MS, change_jobs.DAY_START_MS + 5 * HOUR_MS, change_jobs.DAY_END_MS]
    keys = schemas.SESSION_STATS_KEY, schemas.ACTIVITY_STATS_KEY
    tables = (ws.session_stats, schemas.SESSION_STATS), (ws.activity_stats, schemas.ACTIVITY_STATS)
    held = lambda: [counted(store.read(spark, *table), key) for table, key in zip(tables, keys)]
    before = [counted(df, key) for df, key in zip(recount(ds, cuts[0]), keys)]
    for start, end in zip(cuts, cuts[1:]):
        rows = change_jobs.refresh_changed_hours(spark, data, start, end, root).collect()
        after = [counted(df, key) for df, key in zip(recount(ds, end), keys)]
        assert held() == after
        # Every total that changed is returned, once and with its new value.
        for name, old, new, key in zip(("experiment_session_stats", "experiment_activity_stats"), before, after, keys):
            found = {tuple(r[k] for k in key): (r["count"], r.amount and round(r.amount, 4)) for r in rows if r.tableName == name}
            assert len(found) == sum(r.tableName == name for r in rows)
            assert {k for k in new if new[k] != old.get(k)} <= set(found)
            assert all(new[k] == v for k, v in found.items())
        before = after
    # An older range repeated later keeps what the newer one brought.
    change_jobs.refresh_changed_hours(spark, data, *cuts[:2], root).collect()
    assert held() == before


def test_a_late_session_changes_its_own_hour_only(spark):
    # Made-up ids: the first eight digits are the second of storage.
    at = lambda second, n: f"{second:08x}{n:016x}"
    sessions = spark.createDataFrame([(at(1000, 1), 10), (at(9000, 2), 10), (at(9100, 3), 700), (at(1000, 4), 20)], "_id string, hourNumber int")
    activities = spark.createDataFrame([(at(9000, 5), at(1000, 4)), (at(1000, 6), at(1000, 1)), (at(9000, 7), "unknown")], "_id string, sessionId string")
    found = change_jobs.changed_hours(sessions, activities, 9_000_000, 9_100_000)
    assert sorted(r.hourNumber for r in found.collect()) == [10, 20]


def test_storage_bounds_reach_the_scan(spark, smoke_dir):
    bounded = Dataset(spark, smoke_dir).sessions.where(stored_within(change_jobs.DAY_START_MS, change_jobs.DAY_END_MS))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert "GreaterThanOrEqual(_id," in bounded._jdf.queryExecution().executedPlan().toString()
    times = bounded.select(F.min(storage_time_ms("_id")), F.max(storage_time_ms("_id"))).first()
    assert change_jobs.DAY_START_MS <= times[0] <= times[1] < change_jobs.DAY_END_MS


def test_hourly_refresh_catches_up_after_a_stop(spark, smoke_dir):
    root, now = store.new_folder(spark, "test_root"), refresh_jobs.HOURLY_NOW_MS
    found = refresh_jobs.incremental_experiment_stats(spark, smoke_dir, store_root=root)
    ds = Dataset(spark, smoke_dir)
    runs = ds.batch_runs.where((F.col("batchName") == refresh_jobs.HOURLY) & F.col("success") & (F.col("timestamp") <= now))
    start = runs.agg(F.max("endTime")).first()[0]
    pending = ds.sessions.where((F.col("timestamp") >= start) & (F.col("timestamp") < now - 2 * HOUR_MS))
    expected = rollups.hourly_session_stats(pending, ds.experiments, ds.assignments)
    assert found.count() > 0 and normalise(found.collect()) == normalise(expected.collect())
    assert refresh_jobs.incremental_experiment_stats(spark, smoke_dir, store_root=root).count() == 0


def test_requests_reach_the_statistics_once(spark, smoke_dir):
    root = store.new_folder(spark, "test_root")
    first = normalise(change_jobs.refresh_all_tables(spark, smoke_dir, root).collect())
    files = lambda: {r[0] for r in spark.read.parquet(f"{root}/ingest_user_sessions/user_sessions").select(F.input_file_name()).distinct().collect()}
    written = files()
    assert normalise(change_jobs.refresh_all_tables(spark, smoke_dir, root).collect()) == first
    assert files() == written
    rows = {(r[0], r[1]): r for r in change_jobs.refresh_all_tables(spark, smoke_dir, root).collect()}
    stored = Dataset(spark, smoke_dir).sessions.count()
    taken_in = ingest_jobs.ingest_sessions(spark, smoke_dir).count()
    assert taken_in and sum(r.rows for (name, _), r in rows.items() if name == "user_sessions") == stored + taken_in
    assert {name for name, _ in rows} == {"user_sessions", "project_mau", "project_performance", "experiment_session_stats", "experiment_activity_stats"}
    assert all(math.isfinite(r.total) for (name, _), r in rows.items() if name != "user_sessions")
    assert experiment_jobs.experiment_report(spark, smoke_dir, store_root=root).count() == 1


def test_ingest_leaves_earlier_files_alone(spark, smoke_dir, tmp_path):
    root = store.new_folder(spark, "test_root")
    requests = spark.read.parquet(f"{smoke_dir}/session_requests.parquet")
    accepted = f"{root}/ingest_user_sessions/user_sessions"
    files = lambda: {r[0] for r in spark.read.parquet(accepted).select(F.input_file_name()).distinct().collect()}
    requests.where("requestId % 2 = 0").write.parquet(f"{tmp_path}/a/session_requests.parquet")
    requests.write.parquet(f"{tmp_path}/b/session_requests.parquet")
    half = ingest_jobs.ingest_sessions(spark, f"{tmp_path}/a", root).count()
    earlier = files()
    whole = ingest_jobs.ingest_sessions(spark, f"{tmp_path}/b", root)
    assert earlier < files()
    assert half < whole.count() == whole.select("requestId").distinct().count()

"""Job-level properties: restarts, resumable refreshes, idempotent upserts, plan shape, approximations."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalise
from splitscope import schemas
from splitscope.functions.stats import chi2_upper_tail
from splitscope.operators import exposure, ledger, rollups, usage
from splitscope.plans import experiment_jobs, ingest_jobs, refresh_jobs, usage_jobs
from splitscope.plans.inputs import Dataset
from splitscope.schemas import DAY_MS, HOUR_MS
from splitscope.sources import store, tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def rows_of(df):
    return normalise(df.collect())


def test_upsert_is_idempotent_and_keeps_vanished_rows(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    stats = rollups.hourly_session_stats(ds.sessions, ds.experiments, ds.assignments)
    path = f"{store.new_folder(spark, 'test_upsert')}/stats"
    store.upsert(spark, stats, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS)
    once = rows_of(store.read(spark, path, schemas.SESSION_STATS))
    store.upsert(spark, stats, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS)
    assert rows_of(store.read(spark, path, schemas.SESSION_STATS)) == once
    day = stats.agg(F.max("dayNumber")).first()[0]
    changed = stats.where(F.col("dayNumber") == day).limit(1).withColumn("count", F.lit(999).cast("long"))
    store.upsert(spark, changed, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS)
    after = store.read(spark, path, schemas.SESSION_STATS)
    assert after.count() == len(list(once.elements()))
    assert after.where(F.col("count") == 999).count() == 1


def test_ids_that_collide_are_separate_keys(spark):
    rows = [("p", "prod", "e1", "1a", "all", 5, 0, 1, "x"), ("p", "prod", "e11", "a", "all", 5, 0, 2, "x")]
    df = spark.createDataFrame(rows, schemas.SESSION_STATS)
    df = df.withColumn("_id", rollups.row_id(*schemas.SESSION_STATS_KEY))
    assert df.select("_id").distinct().count() == 1
    path = f"{store.new_folder(spark, 'test_collide')}/stats"
    store.upsert(spark, df, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS)
    store.upsert(spark, df, path, schemas.SESSION_STATS_KEY, schemas.SESSION_STATS)
    assert spark.read.parquet(path).count() == 2


def _ledger_until(spark, mark_ms):
    return spark.createDataFrame(
        [
            ("HourlyExperimentStats", mark_ms - HOUR_MS, mark_ms, True, "", mark_ms),
            ("MonthlyActiveUsers", mark_ms - DAY_MS, mark_ms, True, "", mark_ms),
            ("DailyPerformanceMetrics", mark_ms - DAY_MS, mark_ms, True, "", mark_ms),
        ],
        schemas.BATCH_RUNS,
    )


def test_incremental_refresh_resumes_and_equals_one_run(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    mark = 20510 * DAY_MS
    stop, now = mark + 30 * HOUR_MS, mark + 3 * DAY_MS + 5 * HOUR_MS

    def workspace():
        ws = refresh_jobs.Workspace(store.new_folder(spark, "test_refresh"))
        _ledger_until(spark, mark).write.parquet(ws.ledger)
        return ws

    resumed = workspace()
    refresh_jobs.refresh_experiment_stats(spark, ds, resumed, stop)
    refresh_jobs.refresh_mau(spark, ds, resumed, stop)
    refresh_jobs.refresh_experiment_stats(spark, ds, resumed, now)
    refresh_jobs.refresh_mau(spark, ds, resumed, now)
    assert refresh_jobs.refresh_experiment_stats(spark, ds, resumed, now) == 0
    single = workspace()
    refresh_jobs.refresh_experiment_stats(spark, ds, single, now)
    refresh_jobs.refresh_mau(spark, ds, single, now)
    for path, schema in ((lambda w: w.session_stats, schemas.SESSION_STATS), (lambda w: w.activity_stats, schemas.ACTIVITY_STATS), (lambda w: w.mau, schemas.MAU_TABLE)):
        a = store.read(spark, path(resumed), schema)
        b = store.read(spark, path(single), schema)
        assert rows_of(a) == rows_of(b)
    # What the refresh wrote equals the rollup of the sessions in the pending hours.
    pending = (mark, now - 3 * HOUR_MS + HOUR_MS - 1)
    expected = rollups.hourly_session_stats(
        ds.sessions.where(F.col("timestamp").between(*pending)), ds.experiments, ds.assignments
    )
    assert rows_of(store.read(spark, single.session_stats, schemas.SESSION_STATS)) == rows_of(expected)
    hours = ledger.run_history(refresh_jobs.read_ledger(spark, single), "HourlyExperimentStats", now, 7)
    assert hours.where(F.col("success") & (F.col("startTime") >= mark)).count() == (now - 3 * HOUR_MS - mark) // HOUR_MS + 1


def test_failed_bucket_is_logged_and_raised(spark, smoke_dir):
    ws = refresh_jobs.Workspace(store.new_folder(spark, "test_fail"))
    mark = 20510 * DAY_MS
    _ledger_until(spark, mark).write.parquet(ws.ledger)

    def boom(buckets):
        raise RuntimeError("source unavailable")

    with pytest.raises(RuntimeError):
        refresh_jobs.run_buckets(spark, ws, "MonthlyActiveUsers", mark + 3 * DAY_MS, boom, chunk=1)
    runs = refresh_jobs.read_ledger(spark, ws)
    failed = runs.where(~F.col("success")).collect()
    assert len(failed) == 1 and failed[0].error == "source unavailable" and failed[0].startTime == mark
    marks = {r.batchName: r.highWaterMark for r in ledger.high_water_marks(runs).collect()}
    assert marks["MonthlyActiveUsers"] == mark


def test_interval_join_broadcasts_experiments_without_nested_loops(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    text = plan_text(rollups.hourly_session_stats(ds.sessions, ds.experiments, ds.assignments))
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_range_scan_pushes_both_bounds(spark, smoke_dir):
    text = plan_text(ingest_jobs.session_range_scan(spark, smoke_dir))
    assert "GreaterThanOrEqual(timestamp,1770940800000)" in text
    assert "LessThanOrEqual(timestamp,1771027199999)" in text


def test_activity_plans_pre_aggregate_before_the_session_join(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    text = plan_text(rollups.hourly_activity_stats(ds.sessions, ds.activities, ds.experiments, ds.assignments))
    assert "partial_sum" in text and "BroadcastNestedLoopJoin" not in text


def test_batched_lookup_does_not_depend_on_chunk_size(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    keys = exposure.exposure_keys(ds.sessions, ds.experiments)
    joined = keys.join(ds.assignments, exposure.ASSIGNMENT_KEY)
    for chunk in (1, 7, 100_000):
        got = exposure.batched_assignment_lookup(keys, exposure.table_lookup, chunk, ds.assignments, partitions=3)
        assert rows_of(got) == rows_of(joined)


def test_approximate_mau_is_within_bounds(spark):
    import os

    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    ds = Dataset(spark, data)
    exact = {(r.dayNumber, r.projectId): r["count"] for r in usage.mau_series(ds.sessions, 20487, 20542).collect()}
    approx = {(r.dayNumber, r.projectId): r.users for r in usage.approx_mau_series(ds.stored_sessions, 20487, 20542).collect()}
    assert set(exact) == set(approx)
    errors = sorted(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.10 and errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_approximate_segment_reach_is_within_bounds(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    t = 1774828800000
    approx = {(r.projectId, r.segment): r.users for r in usage.approx_segment_reach(ds.stored_sessions, t).collect()}
    window = ds.stored_sessions.where(F.col("timestamp").between(t - 30 * DAY_MS, t))
    exact = {
        (r.projectId, r.segment): r.n
        for r in window.select("projectId", "userId", F.explode("segments").alias("segment"))
        .groupBy("projectId", "segment").agg(F.count_distinct("userId").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.10 * exact[k] for k in exact)


def test_approximate_quantiles_have_ranks_within_one_percent(spark, smoke_dir):
    from splitscope.operators import analysis

    ds = Dataset(spark, smoke_dir)
    approx = analysis.approx_amount_quantiles(ds.sessions, ds.activities).collect()
    owners = ds.sessions.select(F.col("_id").alias("sessionId"), "projectId")
    amounts = ds.activities.join(owners, "sessionId").groupBy("projectId", "userAction").agg(F.collect_list("amount").alias("a"))
    values = {(r.projectId, r.userAction): sorted(r.a) for r in amounts.collect()}
    for r in approx:
        vals = values[(r.projectId, r.userAction)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            # With tied amounts a value covers the ranks count(< v) + 1 .. count(<= v).
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below - 0.01 * n - 1 <= q * n <= upto + 0.01 * n + 1


def test_chi_square_upper_tail():
    assert abs(chi2_upper_tail(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_upper_tail(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(chi2_upper_tail(7.814727903251178, 3) - 0.05) < 1e-9
    assert abs(chi2_upper_tail(1.0, 4) - 0.9097959895689501) < 1e-9
    assert chi2_upper_tail(0.0, 3) == 1.0 and chi2_upper_tail(5000.0, 2) == 0.0


def test_accepted_plus_rejected_is_every_request(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    from splitscope.operators import ingest

    acc, rej = ingest.ingest_sessions(ds.session_requests)
    ids = acc.select("requestId").unionByName(rej.select("requestId"))
    assert ids.count() == ids.distinct().count() == ds.session_requests.count()
    acc, rej = ingest.ingest_activities(ds.activity_requests, ds.stored_sessions)
    ids = acc.select("requestId").unionByName(rej.select("requestId"))
    assert ids.count() == ids.distinct().count() == ds.activity_requests.count()


def test_segment_never_exceeds_all_and_conversions_never_exceed_sessions(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    stats = rollups.hourly_session_stats(ds.sessions, ds.experiments, ds.assignments)
    keys = ["projectId", "environment", "experimentName", "variation", "hourNumber"]
    alls = stats.where(F.col("segment") == "all").select(*keys, F.col("count").alias("all"))
    assert stats.join(alls, keys).where(F.col("count") > F.col("all")).count() == 0
    totals = experiment_jobs.totals_of(ds)
    assert totals.where(F.col("count") > F.col("sessions")).count() == 0


def test_lookups_read_the_stored_series(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    project = usage_jobs.busiest_project(ds.sessions)
    got = rows_of(usage_jobs.mau_of_project(spark, smoke_dir))
    series = usage.mau_series(ds.sessions, usage_jobs.FIRST_MIDNIGHT_DAY, usage_jobs.LAST_MIDNIGHT_DAY)
    assert got == rows_of(series.where(F.col("projectId") == project).select("projectId", "date", "count"))
    assert usage_jobs.mau_on_date(spark, smoke_dir, "1-3-2026").count() == 0
    assert usage_jobs.mau_of_project(spark, smoke_dir, "f" * 24).count() == 0
    assert usage_jobs.performance_of_project(spark, smoke_dir, project.upper()).count() == 0


def test_performance_series_equals_single_dates(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    first, last = 20495, 20505
    series = usage.performance_series(ds.sessions, ds.activities, first, last).drop("dayNumber")
    single = None
    for day in range(first, last + 1):
        one = usage.daily_performance(ds.sessions, ds.activities, day * DAY_MS)
        single = one if single is None else single.unionByName(one)
    assert rows_of(series.select(*single.columns)) == rows_of(single)


def test_batched_lookup_through_a_service_style_resolver(spark, smoke_dir):
    ds = Dataset(spark, smoke_dir)
    keys = exposure.exposure_keys(ds.sessions, ds.experiments)
    # A small in-memory answer table stands in for the remote assignment service.
    service_rows = ds.assignments.toPandas()

    def factory(_rows):
        return exposure.table_lookup(service_rows)

    joined = keys.join(ds.assignments, exposure.ASSIGNMENT_KEY)
    for chunk in (1, 13):
        assert rows_of(exposure.batched_assignment_lookup(keys, factory, chunk, partitions=3)) == rows_of(joined)


def test_sequential_p_values_never_increase(spark, smoke_dir):
    from pyspark.sql import Window

    from splitscope.plans import analysis_jobs

    out = analysis_jobs.experiment_sequential_test(spark, smoke_dir)
    w = Window.partitionBy("projectId", "environment", "experimentName", "variation").orderBy("dayNumber")
    prev = F.lag("pValue").over(w)
    assert out.count() > 0
    rising = out.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("pValue") > F.col("_prev")))
    assert rising.count() == 0
    assert out.where((F.col("pValue") < 0) | (F.col("pValue") > 1)).count() == 0


def test_conform_splits_every_row_once(spark, odd_dir):
    from splitscope.operators import quality

    stored = tables.stored_sessions(spark, odd_dir)
    good, bad = quality.conform(stored, quality.session_rule())
    assert good.count() + bad.count() == stored.count()
    assert bad.where(F.col("rule").isNull()).count() == 0


def test_ingest_appends_accepted_rows_by_day(spark, smoke_dir):
    import os

    from splitscope.operators import ingest

    ds = Dataset(spark, smoke_dir)
    accepted, _ = ingest.ingest_sessions(ds.session_requests)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = ingest_jobs.ingest_sessions(spark, smoke_dir)
    assert stored.count() == accepted.count()
    store.append(accepted.withColumn("dayNumber", F.floor(F.col("timestamp") / DAY_MS).cast("long")), f"{out}/sessions")
    days = [d for d in os.listdir(f"{out}/sessions") if d.startswith("dayNumber=")]
    expected = accepted.select(F.floor(F.col("timestamp") / DAY_MS)).distinct().count()
    assert len(days) == expected

"""Jobs that keep their tables from call to call, and scans that read only what a job needs."""

from __future__ import annotations

import pandas as pd
import pytest

from compare import normalise
from splitscope import schemas
from splitscope.operators import exposure, usage
from splitscope.plans import experiment_jobs, refresh_jobs, usage_jobs
from splitscope.plans.inputs import Dataset
from splitscope.schemas import DAY_MS
from splitscope.sources import store


def rows_of(df):
    return normalise(df.collect())


def test_refresh_resumes_from_the_kept_ledger(spark, smoke_dir):
    root = store.new_folder(spark, "test_root")
    now = refresh_jobs.NOW_MS + 3 * DAY_MS
    written = refresh_jobs.incremental_mau(spark, smoke_dir, now, store_root=root)
    assert {r.dayNumber for r in written.collect()}
    workspace = refresh_jobs.Workspace(root)
    runs = refresh_jobs.read_ledger(spark, workspace).count()
    assert refresh_jobs.incremental_mau(spark, smoke_dir, now, store_root=root).count() == 0
    assert refresh_jobs.read_ledger(spark, workspace).count() == runs


def test_jobs_return_their_own_days_of_a_shared_table(spark, smoke_dir):
    root = store.new_folder(spark, "test_root")
    alone = rows_of(usage_jobs.monthly_active_users(spark, smoke_dir))
    usage_jobs.mau_series(spark, smoke_dir, store_root=root)
    assert rows_of(usage_jobs.monthly_active_users(spark, smoke_dir, store_root=root)) == alone


def test_report_from_stored_rollups_equals_the_computed_one(spark, smoke_dir):
    root = store.new_folder(spark, "test_root")
    experiment_jobs.hourly_session_stats(spark, smoke_dir, store_root=root)
    experiment_jobs.hourly_activity_stats(spark, smoke_dir, store_root=root)
    (stored,) = experiment_jobs.experiment_report(spark, smoke_dir, store_root=root).collect()
    (computed,) = experiment_jobs.experiment_report(spark, smoke_dir).collect()
    assert normalise([stored]) == normalise([computed])


def test_series_bounds_reach_the_scan(spark, smoke_dir):
    sessions = Dataset(spark, smoke_dir).sessions
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for df in (usage.mau_series(sessions, 20510, 20510), usage.stickiness(sessions, 20510, 20510)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert f"LessThanOrEqual(timestamp,{20510 * DAY_MS})" in plan
        assert f"GreaterThanOrEqual(timestamp,{20480 * DAY_MS})" in plan


def test_lookup_holds_only_rows_that_keys_can_need(spark):
    keys = [("shop", "banner", f"u{i:06d}") for i in (3, 20_000, 39_999)]
    reference = spark.range(40_000, numPartitions=1).selectExpr(
        "'shop' as projectId", "'banner' as experimentName", "format_string('u%06d', id) as userId", "'a' as variation"
    )
    seen = spark.sparkContext.accumulator(0)

    def factory(rows: pd.DataFrame) -> exposure.Lookup:
        seen.add(len(rows))
        return exposure.table_lookup(rows)

    found = exposure.batched_assignment_lookup(
        spark.createDataFrame(keys, exposure.ASSIGNMENT_KEY), factory, reference=reference, partitions=1
    )
    assert sorted(r.userId for r in found.select(*schemas.ASSIGNMENTS.fieldNames()).collect()) == [k[2] for k in keys]
    assert seen.value == len(keys)

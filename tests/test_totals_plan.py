"""Lifetime totals against the hourly rollups, and how often their plan moves the stored tables."""

from __future__ import annotations

from compare import normalise
from splitscope import schemas
from splitscope.functions.columns import packed_hex
from splitscope.operators import analysis, rollups, usage
from splitscope.plans import analysis_jobs, experiment_jobs
from splitscope.plans.inputs import Dataset


def test_totals_equal_the_sums_of_the_hourly_rollups(spark, odd_dir):
    ds = Dataset(spark, odd_dir)
    stored = ds.stored_sessions, ds.stored_activities, ds.experiments, ds.assignments
    sessions = rollups.hourly_session_stats(stored[0], *stored[2:])
    summed = rollups.experiment_totals(sessions, rollups.hourly_activity_stats(*stored))
    assert normalise(rollups.lifetime_totals(*stored).collect()) == normalise(summed.collect())


def test_totals_read_each_stored_table_once(spark, smoke_dir):
    plan = experiment_jobs.experiment_totals(spark, smoke_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Only sessions have segments in their scan, and only activities a session id.
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("segments#" in line for line in scans) == 1
    assert sum("sessionId#" in line for line in scans) == 1


def test_both_hourly_rollups_come_from_one_pass(spark, odd_dir):
    ds = Dataset(spark, odd_dir)
    stored = ds.stored_sessions, ds.stored_activities, ds.experiments, ds.assignments
    both = rollups.hourly_stats(*stored)
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("segments#" in line for line in scans) == sum("sessionId#" in line for line in scans) == 1
    of_sessions, of_actions = rollups.split_stats(both)
    assert normalise(of_sessions.collect()) == normalise(rollups.hourly_session_stats(stored[0], *stored[2:]).collect())
    assert normalise(of_actions.collect()) == normalise(rollups.hourly_activity_stats(*stored).collect())


def test_monthly_users_read_the_sessions_once(spark, smoke_dir):
    users = usage.mau_series(Dataset(spark, smoke_dir).stored_sessions, 20500, 20510)
    assert users._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_totals_move_activities_once(spark, smoke_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = experiment_jobs.experiment_totals(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # Sessions and activities each move to their session once, and sessions to their user once.
    assert sum("hashpartitioning(_session#" in line or "hashpartitioning(sessionId#" in line for line in moves) == 2
    assert sum("experimentName#" in line and "userId#" in line for line in moves) == 0


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


def test_chi_square_finds_the_totals_in_place(spark, smoke_dir):
    totals = experiment_jobs.experiment_totals(spark, smoke_dir)
    assert _shuffles(analysis_jobs.variation_chi_square(spark, smoke_dir)) == _shuffles(totals)


def test_reports_find_the_totals_in_place(spark, smoke_dir):
    totals = experiment_jobs.experiment_totals(spark, smoke_dir)
    assert _shuffles(experiment_jobs.experiment_report_json(spark, smoke_dir)) == _shuffles(totals)


def test_chi_square_counts_variations_without_the_action(spark):
    cell = lambda variation, action, sessions, count: ("p", "prod", "e", variation, "all", action, sessions, count, 0.0)
    rows = [cell("A", None, 10, None), cell("B", None, 10, None), cell("C", None, 20, None)]
    rows += [cell("A", "buy", 10, 5), cell("B", "buy", 10, 5)]  # C never buys
    rows += [cell(v, "view", n, n) for v, n in (("A", 10), ("B", 10), ("C", 20))]  # every session views
    columns = "projectId string, environment string, experimentName string, variation string, segment string, "
    totals = spark.createDataFrame(rows, columns + "userAction string, sessions long, count long, amount double")
    found = {r["userAction"]: r for r in analysis.variation_chi_square(totals).collect()}
    assert {a: (r["variations"], r["df"]) for a, r in found.items()} == {"buy": (3, 2), "view": (3, 2)}
    # Expected are 2.5, 2.5 and 5 buying sessions: 2.5 + 2.5 + 5 of those, and a third of it for the others.
    assert abs(found["buy"]["statistic"] - 40 / 3) < 1e-9
    assert found["view"]["statistic"] is None and found["view"]["pValue"] is None


def test_look_ahead_crosses_spans(spark):
    hour = 1000 * rollups.SPAN_HOURS - 1  # the last hour of a span
    at = lambda h: h * schemas.HOUR_MS
    sessions = [("s1", "p", "u", "prod", ["all"], at(hour), hour)] * 2
    acts = [("before", -1, 1.0), ("first", 0, 2.0), ("next", 1, 4.0), ("last", 3, 8.0), ("late", 4, 16.0)]
    activities = [(name, "s1", "buy", amount, at(hour + h)) for name, h, amount in acts] * 2
    totals = rollups.lifetime_totals(
        spark.createDataFrame(sessions, schemas.SESSIONS),
        spark.createDataFrame(activities, schemas.ACTIVITIES),
        spark.createDataFrame([("p", "e", 0, None), ("p", "other", 0, None)], schemas.EXPERIMENTS),
        spark.createDataFrame([("p", "e", "u", "A")], schemas.ASSIGNMENTS),
    )
    found = {(r["experimentName"], r["variation"], r["userAction"], r["sessions"], r["count"], r["amount"]) for r in totals.collect()}
    assert found == {("e", "A", None, 1, None, None), ("e", "A", "buy", 1, 1, 14.0)}


def test_daily_conversion_computes_the_rollups_once(spark, smoke_dir):
    daily = analysis_jobs.experiment_daily_conversion(spark, smoke_dir)
    # What is left to do reads the written statistics, neither sessions nor activities.
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert "segments#" not in plan and "sessionId#" not in plan


def test_packed_texts_stay_apart(spark):
    texts = ["", "ab", "AB", "abc", "0abc", "zz", "ab\n", "\x01", "01", "ab" * 12, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_hex("t").alias("p")).collect()
    assert len({bytes(r["p"]) for r in rows if r["t"] is not None}) == len(texts) - 1
    assert [r["p"] for r in rows if r["t"] is None] == [None]
    assert [len(r["p"]) for r in rows if r["t"] == "ab" * 12] == [13]

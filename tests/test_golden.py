"""Golden and boundary cases on small hand-built tables (ids are short made-up names)."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from splitscope import schemas
from splitscope.functions.columns import row_id
from splitscope.operators import analysis, exposure, ingest, ledger, rollups, usage
from splitscope.plans import ingest_jobs
from splitscope.schemas import DAY_MS, HOUR_MS
from splitscope.sources import tables


def sessions_df(spark, rows):
    """rows: (_id, projectId, userId, environment, segments, timestamp, hourNumber)."""
    return spark.createDataFrame(rows, schemas.SESSIONS)


def experiments_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPERIMENTS)


def assignments_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ASSIGNMENTS)


def activities_df(spark, rows):
    """rows: (_id, sessionId, userAction, amount, timestamp)."""
    return spark.createDataFrame(rows, schemas.ACTIVITIES)


def test_sessions_to_experiments(spark):
    exps = experiments_df(spark, [("shop", "banner", 100, 300), ("shop", "price", 200, None), ("game", "banner", 150, 250)])
    asg = assignments_df(
        spark, [("shop", "banner", "ann", "red"), ("shop", "price", "ann", "low"), ("shop", "price", "bob", "high"), ("game", "banner", "bob", "blue")]
    )
    raw = [
        ("before", "shop", "prod", "ann", 50), ("early", "shop", "prod", "ann", 150), ("both", "shop", "dev", "ann", 250),
        ("half", "shop", "prod", "bob", 250), ("last", "game", "prod", "bob", 250), ("after", "game", "prod", "bob", 251),
    ]
    # The hour does not match the timestamps: it must be carried through, not recomputed.
    sess = sessions_df(spark, [(i, p, u, env, ["all"], ts, 77) for i, p, env, u, ts in raw])
    got = {(r.sessionId, r.experimentName, r.variation, r.hourNumber) for r in exposure.experiment_sessions(sess, exps, asg).collect()}
    assert got == {
        ("early", "banner", "red", 77), ("both", "banner", "red", 77), ("both", "price", "low", 77),
        ("half", "price", "high", 77), ("last", "banner", "blue", 77),
    }


def _one_experiment(spark, users_variations):
    exps = experiments_df(spark, [("p1", "e1", 0, None)])
    asg = assignments_df(spark, [("p1", "e1", u, v) for u, v in users_variations])
    return exps, asg


def test_hourly_session_stats_by_hour_and_segment(spark):
    exps, asg = _one_experiment(spark, [("u1", "v1")])
    rows = [("k1", ["all", "new"], 5), ("k2", ["new", "all", "vip"], 5), ("k3", ["all"], 30), ("k4", ["all", "vip"], 30)]
    sess = sessions_df(spark, [(i, "p1", "u1", "prod", s, h * HOUR_MS, h) for i, s, h in rows])
    out = rollups.hourly_session_stats(sess, exps, asg).collect()
    got = {(r.segment, r.hourNumber, r.dayNumber): r["count"] for r in out}
    assert got == {("all", 5, 0): 2, ("new", 5, 0): 2, ("vip", 5, 0): 1, ("all", 30, 1): 2, ("vip", 30, 1): 1}
    assert len({r["_id"] for r in out}) == 5


def test_activity_count_is_sessions_not_events(spark):
    exps, asg = _one_experiment(spark, [("ann", "A"), ("bob", "B"), ("cid", "A")])
    t = 7 * HOUR_MS
    sess = sessions_df(
        spark, [(i, "p1", u, "prod", s, t, 7) for i, u, s in (("q1", "ann", ["all", "eu"]), ("q2", "bob", ["all"]), ("q3", "cid", ["all", "eu"]))]
    )
    events = [("q1", "level_up", 2.0), ("q1", "level_up", 3.0), ("q3", "level_up", 1.5), ("q2", "share", 1.0), ("q3", "share", 4.0)]
    acts = activities_df(spark, [(f"a{n}", s, action, amount, t + n) for n, (s, action, amount) in enumerate(events)])
    out = rollups.hourly_activity_stats(sess, acts, exps, asg).collect()
    got = {(r.variation, r.segment, r.userAction): (r["count"], r.amount) for r in out}
    assert got == {
        ("A", "all", "level_up"): (2, 6.5), ("A", "eu", "level_up"): (2, 6.5),
        ("A", "all", "share"): (1, 4.0), ("A", "eu", "share"): (1, 4.0), ("B", "all", "share"): (1, 1.0),
    }


def test_activity_lookahead_bounds(spark):
    exps, asg = _one_experiment(spark, [("u1", "v1")])
    h = 100
    start = h * HOUR_MS
    sess = sessions_df(spark, [("s1", "p1", "u1", "prod", ["all"], start, h)])
    acts = activities_df(
        spark,
        [
            ("a1", "s1", "x", 1.0, start - 1), ("a2", "s1", "x", 10.0, start),
            ("a3", "s1", "x", 100.0, start + 4 * HOUR_MS - 1), ("a4", "s1", "x", 1000.0, start + 4 * HOUR_MS),
            ("a5", "s1", "x", 5000.0, None),
        ],
    )
    (row,) = rollups.hourly_activity_stats(sess, acts, exps, asg).collect()
    assert (row["count"], row.amount) == (1, 110.0)


def test_experiment_bounds_are_inclusive_and_unassigned_drop(spark):
    exps = experiments_df(spark, [("p1", "e1", 1000, 2000)])
    asg = assignments_df(spark, [("p1", "e1", "u1", "v1")])
    sess = sessions_df(
        spark,
        [
            ("s1", "p1", "u1", "prod", ["all"], 1000, 0), ("s2", "p1", "u1", "prod", ["all"], 2000, 0),
            ("s3", "p1", "u1", "prod", ["all"], 2001, 0), ("s4", "p1", "u9", "prod", ["all"], 1500, 0),
        ],
    )
    got = {r.sessionId for r in exposure.experiment_sessions(sess, exps, asg).collect()}
    assert got == {"s1", "s2"}


def test_distinct_users_per_project(spark):
    t = 40 * DAY_MS
    rows = [("r1", "north", "ann"), ("r2", "north", "ann"), ("r3", "south", "ann"), ("r4", "south", "bob"), ("r5", "west", "cid")]
    sess = sessions_df(spark, [(i, p, u, "prod", ["all"], t - 5, 0) for i, p, u in rows])
    got = {r.projectId: r["count"] for r in usage.monthly_active_users(sess, t).collect()}
    assert got == {"north": 1, "south": 2, "west": 1}


def test_mau_window_is_closed_and_labelled_in_utc(spark):
    t = 79839129600000  # midnight of 1 Jan 4500, UTC
    rows = [("a", "u1", t - 30 * DAY_MS - 1), ("b", "u2", t - 30 * DAY_MS), ("c", "u3", t), ("d", "u4", t + 1)]
    sess = sessions_df(spark, [(i, "p1", u, "prod", ["all"], ts, 0) for i, u, ts in rows])
    (row,) = usage.monthly_active_users(sess, t).collect()
    assert (row["count"], row.date) == (2, "01-01-4500")


def test_mau_series_equals_single_dates(spark):
    day = 20500
    rows = [
        ("a", "u1", day * DAY_MS), ("b", "u1", (day + 3) * DAY_MS + 5), ("c", "u2", (day - 29) * DAY_MS + 7),
        ("d", "u3", (day + 40) * DAY_MS), ("e", "u2", (day + 10) * DAY_MS - 1),
    ]
    sess = sessions_df(spark, [(i, "p1", u, "prod", ["all"], ts, 0) for i, u, ts in rows])
    series = {(r.dayNumber, r["count"]) for r in usage.mau_series(sess, day - 5, day + 75).collect()}
    single = set()
    for d in range(day - 5, day + 76):
        for r in usage.monthly_active_users(sess, d * DAY_MS).collect():
            single.add((d, r["count"]))
    assert series == single


def test_daily_performance(spark):
    t = 30 * DAY_MS
    owners = {"d1": "north", "d2": "north", "d3": "north", "d4": "south", "d5": "idle"}
    sess = sessions_df(spark, [(s, p, "u", "prod", ["all"], t - 9, 0) for s, p in owners.items()])
    events = [("d1", "buy", 2.5), ("d3", "buy", 4.0), ("d2", "view", 1.0), ("d4", "view", 1.0), ("d4", "view", 1.0)]
    acts = activities_df(spark, [(f"a{n}", s, action, amount, t - 8) for n, (s, action, amount) in enumerate(events)])
    got = {(r.projectId, r.userAction): (r.amount, r.numberOfSessions) for r in usage.daily_performance(sess, acts, t).collect()}
    assert got == {("north", "buy"): (6.5, 3), ("north", "view"): (1.0, 3), ("south", "view"): (2.0, 1)}


def test_performance_midnight_rules(spark):
    m = 20600
    sess = sessions_df(
        spark,
        [("mid", "p1", "u", "prod", ["all"], m * DAY_MS, 0), ("late", "p1", "u", "prod", ["all"], m * DAY_MS - 10 * 60_000, 0)],
    )
    acts = activities_df(
        spark,
        [("a1", "mid", "buy", 2.0, m * DAY_MS), ("a2", "late", "buy", 7.0, m * DAY_MS + 10 * 60_000)],
    )
    got = {(r.dayNumber, r.amount) for r in usage.performance_series(sess, acts, m - 2, m + 2).collect()}
    # The midnight pair counts on two dates; the activity after midnight of a session before it on neither.
    assert got == {(m, 2.0), (m + 1, 2.0)}


def test_report_nesting_and_sessions_action(spark):
    live, dev = ("shop", "live", "banner"), ("shop", "dev", "banner")
    ss = spark.createDataFrame(
        [(*live, "red", "all", 10, 0, 4, ""), (*live, "red", "all", 40, 1, 2, ""), (*live, "red", "eu", 10, 0, 3, ""),
         (*live, "blue", "all", 11, 0, 7, ""), (*dev, "blue", "all", 11, 0, 50, "")],
        schemas.SESSION_STATS,
    )
    sa = spark.createDataFrame(
        [(*live, "red", "all", 10, "buy", 0, 2, 9.5, ""), (*live, "red", "all", 40, "buy", 1, 1, 0.5, ""),
         (*live, "blue", "all", 11, "share", 0, 5, 2.5, ""), (*live, "blue", "all", 11, "sessions", 0, 2, 3.0, ""),
         (*dev, "blue", "all", 11, "buy", 0, 9, 9.0, "")],
        schemas.ACTIVITY_STATS,
    )
    totals = rollups.experiment_totals(ss, sa)
    (rep,) = rollups.experiment_report(totals, "shop", "banner", "live").collect()
    red, blue = rep.variations["red"].segments, rep.variations["blue"].segments
    assert red["all"].sessions == 6 and red["eu"].sessions == 3 and red["eu"].actions == {}
    assert (red["all"].actions["buy"]["count"], red["all"].actions["buy"]["amount"]) == (3, 10.0)
    assert blue["all"].sessions == 7 and blue["all"].actions["share"]["count"] == 5
    (empty,) = rollups.experiment_report(totals, "shop", "missing", "live").collect()
    assert empty.variations == {}
    docs = {(r.projectId, r.experimentName, r.environment): json.loads(r.report) for r in rollups.experiment_report_json(totals).collect()}
    told = docs[("shop", "banner", "live")]["variations"]
    assert told["red"]["segments"]["all"]["sessions"] == 6
    # As served, an action named "sessions" takes the place of the session count.
    assert told["blue"]["segments"]["all"]["sessions"] == {"count": 2, "amount": 3.0}


def test_row_id_has_no_separator(spark):
    df = spark.createDataFrame([("project_id_1", "prod", "exp_1", "variation1", "all", 28)], "p string, e string, x string, v string, s string, h int")
    (row,) = df.select(row_id("p", "e", "x", "v", "s", "h").alias("id")).collect()
    assert row.id == "f2abaadf09aff774785496958f31d67dd3ee7b8b4c78501011e17d8fb0191fa4"


def _requests(spark, rows):
    at = datetime.datetime(2026, 2, 10, 12, 0, 0)
    return spark.createDataFrame([(i, at, p, b) for i, p, b in rows], schemas.REQUESTS)


P = "a" * 24


def test_session_ingest_rules(spark):
    # Made-up request bodies for the test.
    reqs = _requests(
        spark,
        [
            (1, P, '{"userId": "testUser", "environment": "prod", "segments": ["test", "test1", "test1"]}'),
            (2, P.upper(), '{"userId": "u", "environment": "prod", "segments": [], "timestamp": 0}'),
            (3, P, '{"userId": "u", "environment": "prod", "segments": ["aLl"]}'),
            (4, P, '{"userId": "u", "segments": []}'),
            (5, P, '{"userId": 5, "environment": "prod", "segments": []}'),
            (6, P, '{"userId": "u", "environment": "prod", "segments": ["x", null]}'),
            (7, P, '{"userId": "u", "environment": "prod", "segments": [], "timestamp": "12.7"}'),
            (8, P, '{"userId": "u", "environment": "prod", "segments": [], "timestamp": "soon"}'),
            (9, "abc", '{"userId": "u", "environment": "prod", "segments": []}'),
            (10, P, '{"userId": "u", "environment": "prod", "segm'),
            (11, P, '{"userId": "", "environment": "prod", "segments": []}'),
        ],
    )
    accepted, rejected = ingest.ingest_sessions(reqs)
    acc = {r.requestId: r for r in accepted.collect()}
    rej = {r.requestId: r.reason for r in rejected.collect()}
    now_ms = int(datetime.datetime(2026, 2, 10, 12, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    assert acc[1].userId == "33ef37db24f3a27fb520847dcd549e9f"
    assert acc[1].segments == ["test", "test1", "all"] and acc[1].timestamp == now_ms
    assert acc[2].segments == ["all"] and acc[2].projectId == P and acc[2].timestamp == now_ms
    assert acc[7].timestamp == 12 and acc[7].hourNumber == 0
    assert rej == {
        3: "reserved_segment", 4: "invalid_environment", 5: "invalid_userId", 6: "invalid_segments",
        8: "invalid_timestamp", 9: "invalid_projectId", 10: "invalid_body", 11: "invalid_userId",
    }
    assert set(acc) | set(rej) == set(range(1, 12)) and not set(acc) & set(rej)
    assert len({r["_id"] for r in acc.values()}) == len(acc)


def test_activity_ingest_rules(spark):
    sid = "b" * 24
    sess = sessions_df(spark, [(sid, P, "u", "prod", ["all"], 0, 0), (sid, P, "u", "prod", ["all"], 0, 0)])
    # Made-up request bodies for the test.
    reqs = _requests(
        spark,
        [
            (1, P, f'{{"sessionId": "{sid}", "userAction": "buy", "amount": 34}}'),
            (2, P, f'{{"sessionId": "{"c" * 24}", "userAction": "buy", "amount": 34}}'),
            (3, P, f'{{"sessionId": "{sid}", "userAction": "buy"}}'),
            (4, P, f'{{"sessionId": "{sid}", "userAction": "buy", "amount": 0}}'),
            (5, P, f'{{"sessionId": "{sid}", "userAction": "refund", "amount": -5, "timestamp": 0}}'),
            (6, "d" * 24, f'{{"sessionId": "{sid}", "userAction": "buy", "amount": 1}}'),
            (7, P, f'{{"sessionId": "{sid.upper()}", "userAction": "buy", "amount": "2.5", "currency": "EUR"}}'),
            (8, P, '{"sessionId": "short", "userAction": "buy", "amount": 1}'),
            (9, P, f'{{"sessionId": "{sid}", "userAction": "buy", "amount": "twelve"}}'),
        ],
    )
    checked = ingest.activity_reasons(reqs, sess)
    acc = {r.requestId: r for r in ingest.accepted_activities(checked, with_extra=True).collect()}
    rej = {r.requestId: r.reason for r in ingest.rejected(checked).collect()}
    assert set(acc) == {1, 5, 7}
    assert acc[5].amount == -5.0 and acc[7].sessionId == sid and acc[7].amount == 2.5
    assert acc[7].extra == '{"currency":"EUR"}'
    assert rej == {2: "unknown_session", 3: "invalid_amount", 4: "missing_amount", 6: "unknown_session",
                   8: "invalid_sessionId", 9: "invalid_amount"}
    valid = {r.requestId: r.valid for r in ingest.session_validity(reqs, sess).collect()}
    assert valid[1] and not valid[2] and not valid[6] and valid[7] and not valid[8]


def test_run_status_ties_and_missing_jobs(spark):
    now = 100 * DAY_MS
    runs = spark.createDataFrame(
        [("HourlyExperimentStats", now - HOUR_MS, now, False, "boom", now - 10),
         ("HourlyExperimentStats", now - HOUR_MS, now, True, "", now - 5)],
        schemas.BATCH_RUNS,
    )
    got = {r.batchName: (r.healthy, r.lastStart) for r in ledger.run_status(runs, now).collect()}
    assert got["HourlyExperimentStats"] == (True, now - HOUR_MS)
    assert got["MonthlyActiveUsers"] == (True, None)
    assert len(got) == 3


def test_pending_buckets_resume_after_failures(spark):
    now = 100 * DAY_MS + 5 * HOUR_MS
    runs = spark.createDataFrame(
        [("DailyPerformanceMetrics", 97 * DAY_MS, 98 * DAY_MS, True, "", 1),
         ("DailyPerformanceMetrics", 98 * DAY_MS, 99 * DAY_MS, False, "x", 2)],
        schemas.BATCH_RUNS,
    )
    got = [(r.bucketStart, r.bucketEnd) for r in ledger.pending_buckets(runs, now).where(F.col("batchName") == "DailyPerformanceMetrics").orderBy("bucketStart").collect()]
    assert got == [(98 * DAY_MS, 99 * DAY_MS), (99 * DAY_MS, 100 * DAY_MS)]


def test_exact_percentiles_match_brute_force(spark):
    import math
    import random

    from splitscope.operators import analysis

    rng = random.Random(7)
    amounts = [rng.choice([1.0, 1.0, 2.5, -3.0, 0.0, 1e-7, 2.5e7, -2.5e7]) for _ in range(40)]
    amounts += [round(rng.uniform(-50, 50), 2) for _ in range(300)] + [4.0000001, 4.0000002, 4.0000002]
    sess = sessions_df(spark, [("s1", "p1", "u1", "prod", ["all"], 0, 0), ("s2", "p1", "u2", "prod", ["all"], 0, 0)])
    acts = activities_df(spark, [(f"a{i}", f"s{1 + i % 2}", "buy", a, 0) for i, a in enumerate(amounts)])
    (row,) = analysis.amount_percentiles(sess, acts).collect()
    values = sorted(amounts)
    n = len(values)
    for pct, got in ((50, row.p50), (90, row.p90), (99, row.p99)):
        need = math.ceil(pct * n / 100)
        assert got == values[need - 1]
    assert row.n == n


def test_experiment_json_export_and_resolver(spark, tmp_path):
    # A made-up export of the experiment service for the test.
    export = tmp_path / "experiments.json"
    export.write_text(
        '[{"projectId": "p1", "_id": {"experimentName": "e1"}, "startTime": 1000, "endTime": 2000},'
        ' {"projectId": "p1", "_id": {"experimentName": "e2"}, "startTime": 1500, "endTime": "later"},'
        ' {"projectId": "p1", "_id": {"experimentName": "e3"}, "startTime": 1500, "endTime": 1.5},'
        ' {"projectId": "p1", "_id": {"experimentName": "e4"}, "startTime": 1500}]'
    )
    from splitscope.sources import tables

    exps = tables.experiments_from_json(spark, str(export))
    got = {(r.experimentName, r.endTime) for r in exps.collect()}
    assert got == {("e1", 2000), ("e2", None), ("e3", None), ("e4", None)}
    asg = assignments_df(spark, [("p1", "e1", "u1", "v1"), ("p1", "e2", "u1", "v2")])
    sess = sessions_df(spark, [("s1", "p1", "u1", "prod", ["all"], 1700, 0)])
    def resolver(keys):
        return keys.join(asg, ["projectId", "experimentName", "userId"])

    via_table = {(r.experimentName, r.variation) for r in exposure.experiment_sessions(sess, exps, asg).collect()}
    via_resolver = {(r.experimentName, r.variation) for r in exposure.experiment_sessions(sess, exps, resolver).collect()}
    assert via_table == via_resolver == {("e1", "v1"), ("e2", "v2")}


def test_broken_experiment_export_fails(spark, tmp_path):
    # A made-up export that ends in the middle.
    (tmp_path / "broken.json").write_text('[{"projectId": "p1", "_id": {"experimentName": "e1"}, "startTime": 1')
    with pytest.raises(Exception, match="MALFORMED|parse"):
        tables.experiments_from_json(spark, str(tmp_path / "broken.json")).collect()


def test_filters_reach_the_scan_below_the_removal_of_copies(spark, smoke_dir):
    late = tables.sessions(spark, smoke_dir).where(F.col("timestamp") > 1_770_940_800_000)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(timestamp,1770940800000)" in plan


def test_range_scan_sees_added_files(spark, tmp_path):
    at = 1_770_940_800_000
    for name in ("s1", "s2"):
        sessions_df(spark, [(name, "p1", "u", "prod", ["all"], at, 0)]).write.mode("append").parquet(f"{tmp_path}/user_sessions.parquet")
        found = {r["_id"] for r in ingest_jobs.session_range_scan(spark, str(tmp_path)).collect()}
        assert name in found
    assert found == {"s1", "s2"}


def test_infinite_and_undefined_amounts_rank_highest(spark):
    sess = sessions_df(spark, [("s1", "p1", "u1", "prod", ["all"], 0, 0)])
    amounts = [1.0, 2.0, 3.0, float("-inf"), float("inf"), float("nan")]
    acts = activities_df(spark, [(f"a{n}", "s1", "buy", a, 0) for n, a in enumerate(amounts)])
    (row,) = analysis.amount_percentiles(sess, acts).collect()
    assert row.p50 == 2.0 and row.p99 != row.p99


def test_repeated_json_key_takes_the_last_value(spark):
    body = '{"userId": "u", "environment": "dev", "environment": "prod", "segments": []}'
    accepted, rejected = ingest.ingest_sessions(_requests(spark, [(1, P, body)]))
    assert [r.environment for r in accepted.collect()] == ["prod"] and rejected.isEmpty()

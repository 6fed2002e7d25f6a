"""Segment counts: copies, users of several sessions, and how much a task has to hold."""

from __future__ import annotations

from splitscope.operators import usage

COLUMNS = "_id string, projectId string, userId string, environment string, segments array<string>, timestamp long"
# Made up for the test: the first session comes twice, and the last names a segment twice.
ROWS = [
    ("s1", "p", "u1", "prod", ["vip", "all"], 0),
    ("s1", "p", "u1", "prod", ["vip", "all"], 0),
    ("s2", "p", "u1", "prod", ["all"], 1),
    ("s3", "p", "u2", "prod", ["all", "all"], 2),
]


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sizes_count_each_user_and_session_once_without_repeating_rows(spark):
    sizes = usage.segment_sizes(spark.createDataFrame(ROWS, COLUMNS))
    assert {(r.segment, r.users, r.sessions) for r in sizes.collect()} == {("vip", 1, 1), ("all", 2, 3)}
    # An Expand would make one row per segment and kind of count before the rows are moved.
    assert "Expand" not in optimized(sizes)


def test_reach_keeps_sketches_that_grow_with_their_users(spark):
    reach = usage.approx_segment_reach(spark.createDataFrame(ROWS, COLUMNS), 2)
    assert {(r.segment, round(r.users)) for r in reach.collect()} == {("vip", 1), ("all", 2)}
    assert "hll_sketch_agg" in optimized(reach)

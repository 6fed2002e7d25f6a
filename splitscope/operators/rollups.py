"""Hourly experiment rollups and the lifetime experiment report built from them.

Session stats count exposure rows per cell and hour. Activity stats give, per
cell, hour and action, the summed amount and the number of exposure rows whose
session did the action (sessions, not events). Activity is credited to the
session's hour.

Plan shape: activities are summed per (session, action) *before* they meet the
sessions, which defines the session-level count and collapses a load-probe
session to a handful of rows before any join. Each session then travels once, with the
list of its actions, and only if an experiment was live at its time; experiments, segments
and actions are exploded just before the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope import schemas
from splitscope.functions.columns import day_of_hour, packed_hex, row_id
from splitscope.operators.exposure import (
    assign,
    attach_experiments,
    distinct_experiments,
    exposures,
)
from splitscope.schemas import CELL, HOUR_MS

# Activity look-ahead of the scheduled hourly run: [hourStart, hourStart + 4h).
LOOKAHEAD_HOURS = 4
# Sessions meet their activities by spans of so many hours, which spreads a session that never ends.
SPAN_HOURS = 72
# Parts in which the statistics of one day are computed and written.
DAY_PARTS = 16
# What the statistics need to know of a session besides its id.
SESSION_COLUMNS = ["projectId", "userId", "environment", "segments", "timestamp", "hourNumber"]
# Extra activity time a backfill over [start, end] accepts: end + 3h.
RANGE_LOOKAHEAD_MS = 3 * HOUR_MS


def _with_ids(stats: DataFrame, id_fields: list[str]) -> DataFrame:
    return stats.withColumn("dayNumber", day_of_hour("hourNumber")).withColumn("_id", row_id(*id_fields))


def _span(hour):
    """The span of hours that holds ``hour``."""
    return F.floor(hour / SPAN_HOURS)


def exposed_sessions(sessions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct sessions at whose time an experiment of their project was live.

    They are dealt out by their id ``_session`` and the span ``_span`` of their hour. The ids of
    sessions and users are packed.
    """
    live = (F.col("s.timestamp") >= F.col("e.startTime")) & (
        F.col("e.endTime").isNull() | (F.col("s.timestamp") <= F.col("e.endTime"))
    )
    return (
        sessions.alias("s")
        .join(experiments.alias("e"), (F.col("s.projectId") == F.col("e.projectId")) & live, "left_semi")
        .select(packed_hex("_id").alias("_session"), _span(F.col("hourNumber")).alias("_span"), *SESSION_COLUMNS)
        .withColumn("userId", packed_hex("userId"))
        .repartition("_session", "_span")
        .distinct()
    )


def _labelled(exposed: DataFrame, experiments: DataFrame, assignments: DataFrame, *more: str) -> DataFrame:
    """One row per exposed session, live experiment and assignment of its user.

    Assignments come first: a session then moves to its user once, not once per experiment.
    """
    moved = exposed.select("projectId", "userId", "environment", "timestamp", "hourNumber", "segments", *more)
    assigned = assign(moved, assignments.withColumn("userId", packed_hex("userId")))
    return attach_experiments(assigned, distinct_experiments(experiments))


def _by_day(labelled: DataFrame, *more: str) -> DataFrame:
    """``labelled`` rows of a day laid together in at most ``DAY_PARTS`` partitions, one row per segment.

    Rows of one cell and hour share a partition, so they are summed and written where they lie.
    """
    cell = [c for c in CELL if c != "segment"]
    part = F.pmod(F.xxhash64(*cell, "hourNumber"), F.lit(DAY_PARTS)).alias("_part")
    return (
        labelled.select(*cell, "hourNumber", "segments", *more, day_of_hour("hourNumber").alias("dayNumber"), part)
        .repartition("dayNumber", "_part")
        .withColumn("segment", F.explode("segments"))
    )


def hourly_session_stats(sessions: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Exposure rows per CELL and hour, with ``dayNumber`` and the row ``_id``.

    Copied rows of ``sessions`` count once. Rows are ready to be written by day.
    """
    labelled = _labelled(exposed_sessions(sessions, experiments), experiments, assignments)
    stats = (
        _by_day(labelled)
        .groupBy(*CELL, "hourNumber", "dayNumber", "_part")
        .agg(F.count("*").alias("count"))
        .withColumn("_id", row_id(*CELL, "hourNumber"))
    )
    return stats.select(*[f.name for f in schemas.SESSION_STATS.fields])


def session_action_amounts_by_hour(sessions: DataFrame, activities: DataFrame) -> DataFrame:
    """Amount per (session, action) of activity inside the session's look-ahead window.

    The window ``[hour * 1h, hour * 1h + 4h)`` is hour-aligned, so activities are
    first summed per (session, action, activity hour) and the window becomes a
    test on the activity hour. A null activity time never matches.
    """
    per_hour = (
        activities.where(F.col("timestamp").isNotNull())
        .groupBy("sessionId", "userAction", F.floor(F.col("timestamp") / HOUR_MS).alias("_ahour"))
        .agg(F.sum("amount").alias("amount"))
    )
    hours = sessions.select(F.col("_id").alias("sessionId"), "hourNumber")
    in_window = per_hour.join(hours, "sessionId").where(
        (F.col("_ahour") >= F.col("hourNumber"))
        & (F.col("_ahour") < F.col("hourNumber") + LOOKAHEAD_HOURS)
    )
    return in_window.groupBy("sessionId", "userAction").agg(F.sum("amount").alias("amount"))


def session_action_amounts_in_range(activities: DataFrame, start: int, end: int) -> DataFrame:
    """Amount per (session, action) of activity in ``[start, end + 3h]``, any hour of the session."""
    return (
        activities.where(F.col("timestamp").between(F.lit(start), F.lit(end + RANGE_LOOKAHEAD_MS)))
        .groupBy("sessionId", "userAction")
        .agg(F.sum("amount").alias("amount"))
    )


def activity_stats_from_amounts(
    session_amounts: DataFrame,
    sessions: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Joins per-(session, action) amounts to the exposure rows and rolls them up.

    ``count`` is the number of exposure rows whose session did the action.
    """
    exposed = assign(exposures(sessions, distinct_experiments(experiments)), assignments)
    labelled = exposed.select("sessionId", "projectId", "environment", "experimentName", "variation", "hourNumber", "segments")
    joined = session_amounts.join(labelled, "sessionId")
    stats = (
        joined.select(*[c for c in CELL if c != "segment"], "hourNumber", "userAction", "amount", F.explode("segments").alias("segment"))
        .groupBy(*CELL, "hourNumber", "userAction")
        .agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
    )
    stats = _with_ids(stats, CELL + ["hourNumber", "userAction"])
    return stats.select(*[f.name for f in schemas.ACTIVITY_STATS.fields])


def acting_sessions(sessions: DataFrame, activities: DataFrame, experiments: DataFrame, how: str) -> DataFrame:
    """Distinct sessions at whose time an experiment of ``experiments`` was live, with their ``actions``.

    ``actions`` lists each action of the session's look-ahead window with its amount. With
    ``how`` "inner" only sessions that have one are returned, with "left" all. Copied rows of
    either table count once.

    Both tables are dealt out once, by session and span of hours, which copies share and which
    spreads a session that is active all the time. An activity near the start of a span also
    goes to the span before, as sessions there may look ahead to it.
    """
    hour = F.floor(F.col("timestamp") / HOUR_MS)
    spans = F.sequence(_span(hour - (LOOKAHEAD_HOURS - 1)), _span(hour))
    per_hour = (
        activities.where(F.col("timestamp").isNotNull())
        .select(
            packed_hex("_id").alias("_id"), packed_hex("sessionId").alias("sessionId"),
            "userAction", "amount", hour.alias("_ahour"), F.explode(spans).alias("_span"),
        )
        .repartition("sessionId", "_span")
        .distinct()
        .groupBy(F.col("sessionId").alias("_session"), "_span", "_ahour", "userAction")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("_acted", F.lit(True))
    )
    exposed = exposed_sessions(sessions, experiments)
    same = (exposed["_session"] == per_hour["_session"]) & (exposed["_span"] == per_hour["_span"])
    in_window = (F.col("_ahour") >= F.col("hourNumber")) & (F.col("_ahour") < F.col("hourNumber") + LOOKAHEAD_HOURS)
    of_session = [exposed[c] for c in ("_session", "_span", *SESSION_COLUMNS)]
    return (
        exposed.join(per_hour, same & in_window, how)
        .groupBy(*of_session, "userAction", "_acted")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*of_session)
        .agg(F.collect_list(F.when(F.col("_acted"), F.struct("userAction", "amount"))).alias("actions"))
    )


def hourly_activity_stats(
    sessions: DataFrame, activities: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Activity rollup crediting each session's activity in its hour plus three more hours.

    Copied rows of ``sessions`` and ``activities`` count once. Rows are ready to be written by day.
    """
    acting = acting_sessions(sessions, activities, experiments, "inner")
    stats = (
        _by_day(_labelled(acting, experiments, assignments, "actions"), "actions")
        .withColumn("action", F.explode("actions"))
        .groupBy(*CELL, "hourNumber", F.col("action.userAction").alias("userAction"), "dayNumber", "_part")
        .agg(F.count("*").alias("count"), F.sum("action.amount").alias("amount"))
        .withColumn("_id", row_id(*CELL, "hourNumber", "userAction"))
    )
    return stats.select(*[f.name for f in schemas.ACTIVITY_STATS.fields])


def _entries():
    """What a session counts for: once for its cell, flagged ``summary``, and once for each of its ``actions``."""
    entry = lambda summary, action, amount: F.struct(
        F.lit(summary).alias("summary"), action.cast("string").alias("userAction"), amount.cast("double").alias("amount")
    )
    return F.concat(
        F.array(entry(True, F.lit(None), F.lit(None))),
        F.transform("actions", lambda a: entry(False, a["userAction"], a["amount"])),
    )


def hourly_stats(
    sessions: DataFrame, activities: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Both hourly rollups in one pass over the stored rows, to be told apart by :func:`split_stats`."""
    acting = acting_sessions(sessions, activities, experiments, "left")
    return (
        _by_day(_labelled(acting, experiments, assignments, "actions"), "actions")
        .withColumn("entry", F.explode(_entries()))
        .groupBy(*CELL, "hourNumber", "dayNumber", "_part", "entry.summary", "entry.userAction")
        .agg(F.count("*").alias("count"), F.sum("entry.amount").alias("amount"))
        .drop("_part")
    )


def split_stats(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`hourly_session_stats` and of :func:`hourly_activity_stats` among those of :func:`hourly_stats`."""
    of_sessions = stats.where("summary").withColumn("_id", row_id(*CELL, "hourNumber"))
    of_actions = stats.where(~F.col("summary")).withColumn("_id", row_id(*CELL, "hourNumber", "userAction"))
    return (
        of_sessions.select(*schemas.SESSION_STATS.fieldNames()),
        of_actions.select(*schemas.ACTIVITY_STATS.fieldNames()),
    )


def lifetime_totals(
    sessions: DataFrame, activities: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """The totals of :func:`experiment_totals` straight from the stored rows, without the rollups of each hour.

    All totals of an experiment and environment share a partition, where tests and reports find them.
    """
    acting = acting_sessions(sessions, activities, experiments, "left")
    labelled = _labelled(acting, experiments, assignments, "actions")
    sums = (
        labelled.withColumn("entry", F.explode(_entries()))
        .withColumn("segment", F.explode("segments"))
        .groupBy(*CELL, "entry.summary", "entry.userAction")
        .agg(F.count("*").alias("n"), F.sum("entry.amount").alias("amount"))
        .repartition("projectId", "environment", "experimentName")
    )
    of_cell = F.max(F.when(F.col("summary"), F.col("n"))).over(Window.partitionBy(*CELL))
    return sums.withColumn("sessions", of_cell).select(
        *CELL, "userAction", "sessions", F.when(~F.col("summary"), F.col("n")).alias("count"), "amount"
    )


def hourly_activity_stats_range(
    sessions: DataFrame,
    activities: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame,
    start: int,
    end: int,
) -> DataFrame:
    """Backfill variant: sessions in ``[start, end]``; all their activity in ``[start, end + 3h]`` counts."""
    in_range = sessions.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
    amounts = session_action_amounts_in_range(activities, start, end)
    return activity_stats_from_amounts(amounts, in_range, experiments, assignments)


def experiment_totals(session_stats: DataFrame, activity_stats: DataFrame) -> DataFrame:
    """Lifetime totals per CELL: one summary row (``userAction`` null) and one row per action.

    The hourly measures add up, so each side is summed over hours before the
    join. Activity cells without session rows are dropped.
    """
    sessions = session_stats.groupBy(*CELL).agg(F.sum("count").cast("long").alias("sessions"))
    actions = activity_stats.groupBy(*CELL, "userAction").agg(
        F.sum("count").cast("long").alias("count"), F.sum("amount").alias("amount")
    )
    summary = sessions.select(
        *CELL,
        F.lit(None).cast("string").alias("userAction"),
        "sessions",
        F.lit(None).cast("long").alias("count"),
        F.lit(None).cast("double").alias("amount"),
    )
    per_action = actions.join(sessions, CELL).select(*CELL, "userAction", "sessions", "count", "amount")
    return summary.unionByName(per_action)


def _segment_level(totals: DataFrame, group: list[str]) -> DataFrame:
    action = F.struct(F.col("count"), F.col("amount"))
    return totals.groupBy(*group, "variation", "segment").agg(
        F.max("sessions").alias("sessions"),
        F.map_from_entries(
            F.filter(
                F.collect_list(F.struct(F.col("userAction").alias("key"), action.alias("value"))),
                lambda e: e["key"].isNotNull(),
            )
        ).alias("actions"),
    )


def experiment_reports(totals: DataFrame) -> DataFrame:
    """Nested report per (projectId, experimentName, environment).

    variations: variation -> {segments: segment -> {sessions, actions: action -> {count, amount}}}.
    Actions live in their own map, so an action named ``sessions`` cannot clash
    with the session count. Each level collects one entry per variation, segment
    or action of a single experiment, never the rows of a group.
    """
    group = ["projectId", "experimentName", "environment"]
    seg = _segment_level(totals, group)
    var = seg.groupBy(*group, "variation").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("segment").alias("key"),
                    F.struct(F.col("sessions"), F.col("actions")).alias("value"),
                )
            )
        ).alias("segments")
    )
    return var.groupBy(*group).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("variation").alias("key"), F.struct(F.col("segments")).alias("value")))
        )
        .cast(schemas.REPORT_VARIATIONS)
        .alias("variations")
    )


def experiment_report(totals: DataFrame, project_id: str, experiment_name: str, environment: str) -> DataFrame:
    """The nested report of one experiment in one environment; always exactly one row."""
    for name, value in (("projectId", project_id), ("experimentName", experiment_name), ("environment", environment)):
        if not isinstance(value, str) or value == "":
            raise ValueError(f"{name} is required")
    chosen = totals.where(
        (F.col("projectId") == project_id)
        & (F.col("experimentName") == experiment_name)
        & (F.col("environment") == environment)
    )
    nested = experiment_reports(chosen)
    header = chosen.sparkSession.createDataFrame(
        [(project_id, experiment_name, environment)], "projectId string, experimentName string, environment string"
    )
    out = header.join(nested, ["projectId", "experimentName", "environment"], "left")
    return out.select(
        "projectId",
        "experimentName",
        "environment",
        F.coalesce(F.col("variations"), F.create_map().cast(schemas.REPORT_VARIATIONS)).alias("variations"),
    )


def experiment_report_json(totals: DataFrame) -> DataFrame:
    """Every report as JSON text in the served layout.

    A segment object holds ``sessions`` and one key per action; as served, an
    action named ``sessions`` takes the place of the count.
    """
    group = ["projectId", "experimentName", "environment"]
    seg = _segment_level(totals, group)
    action_entries = F.transform(
        F.map_entries("actions"),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.parse_json(F.to_json(F.struct(e["value"]["count"].alias("count"), e["value"]["amount"].alias("amount")))).alias("value"),
        ),
    )
    count_entry = F.array(
        F.struct(F.lit("sessions").alias("key"), F.parse_json(F.col("sessions").cast("string")).alias("value"))
    )
    has_sessions_action = F.array_contains(F.map_keys("actions"), "sessions")
    no_entries = F.array().cast("array<struct<key:string,value:variant>>")
    entries = F.concat(F.when(has_sessions_action, no_entries).otherwise(count_entry), action_entries)
    seg = seg.withColumn("_obj", F.map_from_entries(entries))
    var = seg.groupBy(*group, "variation").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("segment").alias("key"), F.col("_obj").alias("value")))).alias("segments")
    )
    rep = var.groupBy(*group).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("variation").alias("key"), F.struct(F.col("segments")).alias("value")))
        ).alias("variations")
    )
    return rep.select(
        *group,
        F.to_json(F.struct("projectId", "experimentName", "environment", "variations")).alias("report"),
    )

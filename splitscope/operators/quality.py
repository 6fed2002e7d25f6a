"""Data-quality reports over the stored tables.

Each report is one or two aggregations; groups are keyed so that copies and
hot keys collapse in the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.functions.columns import hour_number, is_lower_hex, storage_time_ms
from splitscope.schemas import DAY_MS, HOUR_MS

# The scheduled hourly run reads an hour three hours after it starts.
HOURLY_RUN_OFFSET_MS = 3 * HOUR_MS


def _first_rule(required: Sequence[str], rules: Sequence[tuple[str, Column]]) -> Column:
    """The first broken rule: a null required column first, then the table's rules in order."""
    chain = None
    for c in required:
        cond, name = F.col(c).isNull(), f"missing_{c}"
        chain = F.when(cond, name) if chain is None else chain.when(cond, name)
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(True))
        chain = F.when(cond, name) if chain is None else chain.when(cond, name)
    return chain


def session_rule() -> Column:
    """First contract rule a stored session breaks, or null."""
    segs = F.col("segments")
    bad_segments = (
        F.exists(segs, lambda s: s.isNull())
        | (F.try_element_at(segs, F.lit(-1)) != "all")
        | (F.size(F.filter(segs, lambda s: s == "all")) != 1)
    )
    rules = [
        ("bad_id", ~(is_lower_hex("_id", 24) & is_lower_hex("projectId", 24))),
        ("bad_userId", ~is_lower_hex("userId", 32)),
        ("bad_environment", F.col("environment") == ""),
        ("bad_segments", F.when(F.size(segs) == 0, True).otherwise(bad_segments)),
        ("bad_hour", F.col("hourNumber") != hour_number("timestamp")),
    ]
    required = ["_id", "projectId", "userId", "environment", "segments", "timestamp", "hourNumber"]
    return _first_rule(required, rules)


def activity_rule() -> Column:
    """First contract rule a stored activity breaks, or null (a null time is allowed)."""
    rules = [
        ("bad_id", ~(is_lower_hex("_id", 24) & is_lower_hex("sessionId", 24))),
        ("bad_userAction", F.col("userAction") == ""),
        ("bad_amount", (F.col("amount") == 0) | F.isnan("amount")),
    ]
    return _first_rule(["_id", "sessionId", "userAction", "amount"], rules)


def conform(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Splits a table into (conforming rows, violating rows with their ``rule``)."""
    checked = df.withColumn("rule", rule)
    return checked.where(F.col("rule").isNull()).drop("rule"), checked.where(F.col("rule").isNotNull())


def contract_violations(stored_sessions: DataFrame, stored_activities: DataFrame) -> DataFrame:
    """One row per offending stored row and its first broken rule; copies give one row."""
    _, bad_sessions = conform(stored_sessions, session_rule())
    _, bad_activities = conform(stored_activities, activity_rule())
    return (
        bad_sessions.select(F.lit("user_sessions").alias("tableName"), "_id", "rule")
        .unionByName(bad_activities.select(F.lit("user_activities").alias("tableName"), "_id", "rule"))
        .distinct()
    )


def orphan_activities(activities: DataFrame, sessions: DataFrame) -> DataFrame:
    """Activities whose session id names no stored session, per session id.

    Activities are aggregated per session id first, so each side of the anti
    join has one row per id and a load-probe session cannot skew it.
    """
    per_session = activities.groupBy("sessionId").agg(
        F.count_distinct("_id").alias("activities"),
        F.min("timestamp").alias("firstTime"),
        F.max("timestamp").alias("lastTime"),
    )
    known = sessions.select(F.col("_id").alias("sessionId")).distinct()
    return per_session.join(known, "sessionId", "left_anti")


def retry_duplicate_activities(activities: DataFrame) -> DataFrame:
    """Payloads (session, action, amount, time) carried by two or more distinct activity ids."""
    payload = ["sessionId", "userAction", "amount", "timestamp"]
    return (
        activities.select(*payload, "_id")
        .distinct()
        .groupBy(*payload)
        .agg(F.count("*").alias("copies"), F.min("_id").alias("firstId"))
        .where(F.col("copies") >= 2)
    )


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Assignment keys with two or more distinct variations (case-sensitive)."""
    key = ["projectId", "experimentName", "userId"]
    return (
        assignments.groupBy(*key)
        .agg(F.sort_array(F.collect_set("variation")).alias("variations"), F.count("*").alias("rows"))
        .where(F.size("variations") >= 2)
    )


def late_session_hours(sessions: DataFrame, offset_ms: int = HOURLY_RUN_OFFSET_MS) -> DataFrame:
    """Per hour: sessions stored after the scheduled run read that hour, and all sessions of it."""
    late = storage_time_ms("_id") > F.col("hourNumber").cast("long") * HOUR_MS + offset_ms
    return (
        sessions.groupBy("hourNumber")
        .agg(F.count(F.when(late, 1)).alias("late"), F.count("*").alias("total"))
        .where(F.col("late") > 0)
    )


def arrival_lag_by_day(sessions: DataFrame) -> DataFrame:
    """Per UTC day of client time: spread between storage time and client time."""
    lag = storage_time_ms("_id") - F.col("timestamp")
    return (
        sessions.withColumn("_lag", lag)
        .groupBy(F.floor(F.col("timestamp") / DAY_MS).cast("long").alias("day"))
        .agg(
            F.count("*").alias("sessions"),
            F.max("_lag").alias("maxLag"),
            F.min("_lag").alias("minLag"),
            F.count(F.when(F.col("_lag") > HOUR_MS, 1)).alias("over1h"),
            F.count(F.when(F.col("_lag") > DAY_MS, 1)).alias("over1d"),
        )
    )

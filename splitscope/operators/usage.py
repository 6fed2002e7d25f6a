"""Product-usage metrics: monthly and daily active users, daily performance and retention.

All windows are closed at both ends unless stated: MAU at instant T covers
``[T - 30 days, T]`` and daily performance ``[T - 1 day, T]``, so a session exactly
at midnight counts for two dates. Labels are ``dd-MM-yyyy`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.columns import date_label, date_label_of_day, day_number, day_of_hour, hour_number, row_id
from splitscope.schemas import DAY_MS

MAU_DAYS = 30
USER = ["projectId", "userId"]


def _in_closed_window(end_ms: int, length_ms: int):
    return F.col("timestamp").between(F.lit(end_ms - length_ms), F.lit(end_ms))


def monthly_active_users(sessions: DataFrame, as_of_ms: int, days: int = MAU_DAYS) -> DataFrame:
    """Exact distinct users per project over ``[T - days, T]``, labelled with T's date.

    A user in two projects counts in each. Distinct (project, user) pairs are
    formed first, so a project holding a third of all sessions is spread over
    the pair shuffle, and the per-project count is a map-side partial aggregate.
    """
    window = sessions.where(_in_closed_window(as_of_ms, days * DAY_MS))
    counts = window.select("projectId", "userId").distinct().groupBy("projectId").agg(F.count("*").alias("count"))
    label = date_label(F.lit(as_of_ms))
    return counts.select(
        "projectId", label.alias("date"), "count", row_id(label, F.col("projectId")).alias("_id")
    )


def _midnight_flag(ts: str = "timestamp"):
    return (F.col(ts) - F.floor(F.col(ts) / DAY_MS) * DAY_MS) == 0


def _check_days(first_day: int, last_day: int) -> None:
    if first_day > last_day:
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")


def _seen_by_midnights(df: DataFrame, first_day: int, last_day: int, days: int) -> DataFrame:
    """Rows within ``days`` days before any midnight of the range; the bounds reach the scan."""
    return df.where(F.col("timestamp").between(F.lit((first_day - days) * DAY_MS), F.lit(last_day * DAY_MS)))


def mau_series(sessions: DataFrame, first_day: int, last_day: int, days: int = MAU_DAYS) -> DataFrame:
    """Exact MAU for every midnight ``T = d * 1 day``, ``first_day <= d <= last_day``, in one job.

    A session at ``t`` counts for the midnights ``ceil(t / D) .. floor(t / D) + days``.
    Per (project, user) these intervals are merged into disjoint runs with a
    window over the user's distinct active days (bounded by the span, even for a
    hot user); each run adds +1 at its first midnight and -1 after its last, and
    a running sum per project over the days gives the exact distinct count.
    Nothing is exploded per user and day.
    """
    runs = _merge_runs(active_spans(sessions, first_day, last_day, days), USER)
    return _running_counts(user_changes(runs), first_day, last_day, "count")


def active_spans(sessions: DataFrame, first_day: int, last_day: int, days: int = MAU_DAYS) -> DataFrame:
    """Per (project, user) the midnights ``a .. b`` of the range for which each session counts, distinct."""
    _check_days(first_day, last_day)
    d = F.floor(F.col("timestamp") / DAY_MS)
    own = _seen_by_midnights(sessions, first_day, last_day, days).select(
        *USER,
        F.when(_midnight_flag(), d).otherwise(d + 1).cast("long").alias("a"),
        (d + days).cast("long").alias("b"),
    )
    clipped = own.distinct().select(*USER, F.greatest("a", F.lit(first_day)).alias("a"), F.least("b", F.lit(last_day)).alias("b"))
    return clipped.where(F.col("a") <= F.col("b"))


def user_changes(runs: DataFrame) -> DataFrame:
    """Per project and midnight the change in users: +1 where a run begins, -1 after its end."""
    change = lambda day, delta: F.struct(day.alias("dayNumber"), F.lit(delta).alias("delta"))
    both_ends = F.array(change(F.col("a"), 1), change(F.col("b") + 1, -1))
    deltas = runs.select("projectId", F.inline(both_ends))
    return deltas.groupBy("projectId", "dayNumber").agg(F.sum("delta").alias("delta"))


def newly_active(spans: DataFrame, known: DataFrame) -> DataFrame:
    """The midnights of ``spans`` that ``known`` lacks, as disjoint runs ``a .. b`` per (project, user).

    ``known`` holds disjoint runs. Known and new ones together form islands; what lies
    between the known runs of an island is new. A user has at most one run per day.
    """
    both = spans.select(*USER, "a", "b", F.lit(False).alias("old")).unionByName(known.select(*USER, "a", "b", F.lit(True).alias("old")))
    islands = _islands(both, USER).groupBy(*USER, "_run").agg(
        F.min("a").alias("first"),
        F.max("b").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("old"), F.struct("a", "b")))).alias("held"),
    )
    begins = F.concat(F.array("first"), F.transform("held", lambda run: run.b + 1))
    ends = F.concat(F.transform("held", lambda run: run.a - 1), F.array("last"))
    gaps = islands.select(*USER, F.inline(F.arrays_zip(begins.alias("a"), ends.alias("b"))).alias("a", "b"))
    return gaps.where(F.col("a") <= F.col("b"))


def mau_of_changes(changes: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """MAU for every midnight of the range from the changes of all batches."""
    total = changes.groupBy("projectId", "dayNumber").agg(F.sum("delta").alias("delta"))
    return _running_counts(total, first_day, last_day, "count")


def _islands(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Numbers the groups of overlapping or adjacent integer intervals [a, b] per key, as ``_run``."""
    w = Window.partitionBy(*keys).orderBy("a", "b")
    prev_end = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", F.when(prev_end.isNull() | (F.col("a") > prev_end + 1), 1).otherwise(0))
    return starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _merge_runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merges overlapping or adjacent integer intervals [a, b] per key into disjoint runs."""
    return _islands(spans, keys).groupBy(*keys, "_run").agg(F.min("a").alias("a"), F.max("b").alias("b"))


def _running_counts(per_day: DataFrame, first_day: int, last_day: int, name: str) -> DataFrame:
    """Running sum of deltas per project over every day of the range; rows with a positive count."""
    # A project has at most one change per day, so all of its changes fit in a row.
    changes = per_day.groupBy("projectId").agg(F.map_from_entries(F.collect_list(F.struct("dayNumber", "delta"))).alias("changes"))
    days = F.sequence(F.lit(first_day).cast("long"), F.lit(last_day).cast("long"))
    filled = changes.select("projectId", "changes", F.explode(days).alias("dayNumber")).select(
        "projectId", "dayNumber", F.coalesce(F.try_element_at("changes", F.col("dayNumber")), F.lit(0)).alias("delta")
    )
    w = Window.partitionBy("projectId").orderBy("dayNumber").rowsBetween(Window.unboundedPreceding, 0)
    counted = filled.withColumn(name, F.sum("delta").over(w).cast("long")).where(F.col(name) > 0)
    label = date_label_of_day(F.col("dayNumber"))
    return counted.select(
        F.col("dayNumber").cast("long").alias("dayNumber"),
        "projectId",
        label.alias("date"),
        name,
        row_id(label, F.col("projectId")).alias("_id"),
    )


def approx_mau_series(sessions: DataFrame, first_day: int, last_day: int, lg_k: int = 12) -> DataFrame:
    """Approximate MAU for every midnight from mergeable HLL sketches.

    One sketch per (project, day) of the users seen that day and one of users seen
    exactly at that midnight; the window of midnight ``m`` unions the day
    sketches of ``m - 30 .. m - 1`` and the midnight sketch of ``m``. Memory per
    row is the sketch size, independent of the user base.
    """
    _check_days(first_day, last_day)
    sessions = _seen_by_midnights(sessions, first_day, last_day, MAU_DAYS)
    d = F.floor(F.col("timestamp") / DAY_MS).cast("long")
    full = sessions.groupBy("projectId", d.alias("day")).agg(F.hll_sketch_agg("userId", lg_k).alias("sk"))
    mid = (
        sessions.where(_midnight_flag())
        .groupBy("projectId", d.alias("day"))
        .agg(F.hll_sketch_agg("userId", lg_k).alias("sk"))
    )
    spread = full.select(
        "projectId", F.explode(F.sequence(F.col("day") + 1, F.col("day") + MAU_DAYS)).alias("dayNumber"), "sk"
    ).unionByName(mid.select("projectId", F.col("day").alias("dayNumber"), "sk"))
    spread = spread.where(F.col("dayNumber").between(first_day, last_day))
    return spread.groupBy("dayNumber", "projectId").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("users")
    )


def approx_segment_reach(sessions: DataFrame, as_of_ms: int, days: int = MAU_DAYS, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (project, segment) over ``[T - days, T]``, within about 1%.

    The sketch of a segment with few users is small, so a task can hold those of many projects.
    """
    window = sessions.where(_in_closed_window(as_of_ms, days * DAY_MS))
    return (
        window.select("projectId", "userId", F.explode("segments").alias("segment"))
        .groupBy("projectId", "segment")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("users"))
    )


def sessions_per_project(sessions: DataFrame, as_of_ms: int) -> DataFrame:
    """Sessions per project within ``[T - 1 day, T]``."""
    return (
        sessions.where(_in_closed_window(as_of_ms, DAY_MS))
        .groupBy("projectId")
        .agg(F.count("*").alias("numberOfSessions"))
    )


def daily_performance(sessions: DataFrame, activities: DataFrame, as_of_ms: int) -> DataFrame:
    """Amount per project and action over ``[T - 1 day, T]``, with the project's session count.

    Both the activity and its session must lie in the window. Activities are
    summed per (session, action) before meeting the sessions, so a session with
    a tenth of all activity adds only a row per action to the join.
    """
    in_sessions = sessions.where(_in_closed_window(as_of_ms, DAY_MS)).select(
        F.col("_id").alias("sessionId"), "projectId"
    )
    per_session = (
        activities.where(_in_closed_window(as_of_ms, DAY_MS))
        .groupBy("sessionId", "userAction")
        .agg(F.sum("amount").alias("amount"))
    )
    amounts = (
        per_session.join(in_sessions, "sessionId")
        .groupBy("projectId", "userAction")
        .agg(F.sum("amount").alias("amount"))
    )
    counts = in_sessions.groupBy("projectId").agg(F.count("*").alias("numberOfSessions"))
    label = date_label(F.lit(as_of_ms))
    return amounts.join(counts, "projectId").select(
        "projectId",
        "userAction",
        label.alias("date"),
        "amount",
        "numberOfSessions",
        row_id(label, F.col("userAction"), F.col("projectId")).alias("_id"),
    )


def _one_day_windows(first_day: int, last_day: int):
    """Midnights ``m`` whose window ``[(m - 1) D, m D]`` holds a row of the hour ``_hour``, or of its day's ``_midnight``."""
    d = day_of_hour("_hour")
    days = F.sequence(F.when(F.col("_midnight"), d).otherwise(d + 1), d + 1)
    return F.filter(days, lambda m: (m >= first_day) & (m <= last_day))


def performance_series(sessions: DataFrame, activities: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Daily performance for every midnight of ``first_day .. last_day`` in one job.

    Each session and each activity is assigned to the one or two midnights whose
    window holds it; an activity counts on a date only with its session. Copied rows of
    either table count once. Activities are dealt out by session and hour, which spreads a
    session that is active all the time, and summed before they meet the sessions.
    """
    _check_days(first_day, last_day)
    time = [hour_number().alias("_hour"), _midnight_flag().alias("_midnight")]
    windows = _one_day_windows(first_day, last_day)
    s = (
        _seen_by_midnights(sessions, first_day, last_day, 1)
        .select(F.col("_id").alias("sessionId"), "projectId", *time)
        .repartition("sessionId")
        .distinct()
        .select("sessionId", "projectId", windows.alias("days"))
    )
    a = (
        _seen_by_midnights(activities, first_day, last_day, 1)
        .select("_id", "sessionId", "userAction", "amount", *time)
        .repartition("sessionId", "_hour")
        .distinct()
        .groupBy("sessionId", "_hour", "_midnight", "userAction")
        .agg(F.sum("amount").alias("amount"))
        .select("sessionId", "userAction", "amount", windows.alias("active"))
    )
    amounts = (
        a.join(s, "sessionId")
        .select("projectId", "userAction", "amount", F.explode(F.array_intersect("active", "days")).alias("dayNumber"))
        .groupBy("dayNumber", "projectId", "userAction")
        .agg(F.sum("amount").alias("amount"))
    )
    counts = s.select("projectId", F.explode("days").alias("dayNumber")).groupBy("dayNumber", "projectId").agg(
        F.count("*").alias("numberOfSessions")
    )
    label = date_label_of_day(F.col("dayNumber"))
    return amounts.join(counts, ["dayNumber", "projectId"]).select(
        F.col("dayNumber").cast("long").alias("dayNumber"),
        "projectId",
        "userAction",
        label.alias("date"),
        "amount",
        "numberOfSessions",
        row_id(label, F.col("userAction"), F.col("projectId")).alias("_id"),
    )


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct users and sessions per project and UTC day, all environments together."""
    return sessions.groupBy("projectId", F.date_from_unix_date(day_number().cast("int")).alias("day")).agg(
        F.count_distinct("userId").alias("users"), F.count_distinct("_id").alias("sessions")
    )


def stickiness(sessions: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """DAU / MAU per project for every midnight; DAU counts users of the day before (half-open)."""
    mau = mau_series(sessions, first_day, last_day).select("dayNumber", "projectId", F.col("count").alias("mau"))
    dau = (
        _seen_by_midnights(sessions, first_day, last_day, 1)
        .select("projectId", "userId", (day_number() + 1).alias("dayNumber"))
        .where(F.col("dayNumber").between(first_day, last_day))
        .distinct()
        .groupBy("dayNumber", "projectId")
        .agg(F.count("*").alias("dau"))
    )
    joined = mau.join(dau, ["dayNumber", "projectId"], "left").fillna(0, ["dau"])
    return joined.select(
        "dayNumber", "projectId", "dau", "mau", (F.col("dau") / F.col("mau")).cast("double").alias("ratio")
    )


def _active_periods(sessions: DataFrame, period) -> DataFrame:
    """Distinct (project, user, period) with the user's first period, from a window over
    the user's distinct periods (bounded by the span, not by the user's sessions)."""
    p = sessions.select("projectId", "userId", period.alias("period")).distinct()
    first = F.min("period").over(Window.partitionBy("projectId", "userId"))
    return p.withColumn("first", first)


def player_retention(sessions: DataFrame) -> DataFrame:
    """Day-1, day-7 and day-28 retention per project and first-seen day."""
    p = _active_periods(sessions, day_number())
    offset = F.col("period") - F.col("first")
    return p.groupBy("projectId", F.col("first").alias("firstDay")).agg(
        F.count(F.when(offset == 0, 1)).alias("cohort"),
        F.count(F.when(offset == 1, 1)).alias("d1"),
        F.count(F.when(offset == 7, 1)).alias("d7"),
        F.count(F.when(offset == 28, 1)).alias("d28"),
    )


def retention_cohorts_weekly(sessions: DataFrame, week_zero_ms: int) -> DataFrame:
    """Active users per project, first-seen week and weeks since, with the cohort size."""
    week = F.floor((F.col("timestamp") - F.lit(week_zero_ms)) / F.lit(7 * DAY_MS)).cast("long")
    p = _active_periods(sessions, week)
    cells = p.groupBy("projectId", F.col("first").alias("cohortWeek"), (F.col("period") - F.col("first")).alias("offset")).agg(
        F.count("*").alias("active")
    )
    w = Window.partitionBy("projectId", "cohortWeek")
    cohort = F.max(F.when(F.col("offset") == 0, F.col("active"))).over(w)
    return cells.withColumn("cohort", cohort).select("projectId", "cohortWeek", "offset", "cohort", "active")


def new_vs_returning_users(sessions: DataFrame) -> DataFrame:
    """Per project and day: active users, first-time users and returning users."""
    p = _active_periods(sessions, day_number())
    return (
        p.groupBy("projectId", F.col("period").alias("day"))
        .agg(F.count("*").alias("active"), F.count(F.when(F.col("period") == F.col("first"), 1)).alias("new"))
        .withColumn("returning", F.col("active") - F.col("new"))
    )


def segment_sizes(sessions: DataFrame) -> DataFrame:
    """Distinct users and sessions per project, environment and exact segment name.

    Copied rows count once. Sessions are moved once, to those of their user, and counted per
    user where they lie; after that only one row per segment and task is left to add up.
    """
    rows = sessions.select("projectId", "environment", "userId", "_id", "segments")
    distinct = rows.repartition("projectId", "userId").distinct()
    per_user = (
        distinct.select("projectId", "environment", "userId", "_id", F.explode(F.array_distinct("segments")).alias("segment"))
        .groupBy("projectId", "environment", "segment", "userId")
        .agg(F.count("_id").alias("sessions"))
    )
    return per_user.groupBy("projectId", "environment", "segment").agg(
        F.count("userId").alias("users"), F.sum("sessions").alias("sessions")
    )


def revenue_cohorts_weekly(sessions: DataFrame, activities: DataFrame, action: str, week_zero_ms: int) -> DataFrame:
    """Amount of one action per project, first-seen week cohort and weeks since, with the
    cohort's cumulative amount per user (a lifetime-value curve).

    Activity counts in the week of its session. Amounts are summed per session
    before meeting the sessions, and per (user, week) before the cohort join.
    """
    week = F.floor((F.col("timestamp") - F.lit(week_zero_ms)) / F.lit(7 * DAY_MS)).cast("long")
    periods = _active_periods(sessions, week)
    cohorts = periods.where(F.col("period") == F.col("first")).groupBy("projectId", F.col("first").alias("cohortWeek")).agg(
        F.count("*").alias("cohort")
    )
    first = periods.select("projectId", "userId", "first").distinct()
    spend = (
        activities.where(F.col("userAction") == action)
        .groupBy("sessionId")
        .agg(F.sum("amount").alias("amount"))
        .join(sessions.select(F.col("_id").alias("sessionId"), "projectId", "userId", week.alias("week")), "sessionId")
        .groupBy("projectId", "userId", "week")
        .agg(F.sum("amount").alias("amount"))
        .join(first, ["projectId", "userId"])
    )
    cells = spend.groupBy("projectId", F.col("first").alias("cohortWeek"), (F.col("week") - F.col("first")).alias("offset")).agg(
        F.sum("amount").alias("amount"), F.count("*").alias("payers")
    )
    running = Window.partitionBy("projectId", "cohortWeek").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    out = cells.join(cohorts, ["projectId", "cohortWeek"]).withColumn("_cum", F.sum("amount").over(running))
    return out.select(
        "projectId", "cohortWeek", "offset", "cohort", "payers", "amount",
        (F.col("_cum") / F.col("cohort")).alias("cumulativePerUser"),
    )


def active_days_histogram(sessions: DataFrame, as_of_ms: int, days: int = MAU_DAYS) -> DataFrame:
    """Users per project by number of active UTC days among the ``days`` days before ``T``.

    The engagement histogram behind stickiness: a user seen on k distinct days of
    the window counts once in bucket k. Distinct (project, user, day) triples are
    formed first; the per-user count is then a partial aggregate.
    """
    last = as_of_ms // DAY_MS - 1
    active = (
        _seen_by_midnights(sessions, last + 1, last + 1, days)
        .select("projectId", "userId", day_number().alias("day"))
        .where(F.col("day") <= last)
        .distinct()
    )
    per_user = active.groupBy("projectId", "userId").agg(F.count("*").alias("activeDays"))
    return per_user.groupBy("projectId", F.col("activeDays").cast("int").alias("activeDays")).agg(
        F.count("*").alias("users")
    )

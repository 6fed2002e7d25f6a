"""Experiment analysis and activity reports built on the rollups and exposure rows.

The statistical tests work on per-cell totals (one row per variation), so the
heavy lifting is the rollup; the tests themselves touch a handful of rows per
experiment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.frames import union_all
from splitscope.functions.stats import chi2_p_value
from splitscope.operators.exposure import attach_experiments, distinct_experiments
from splitscope.schemas import DAY_MS

GROUP = ["projectId", "environment", "experimentName", "segment"]
SRM_ALPHA = 0.001
PRE_PERIOD_MS = 14 * DAY_MS


def conversion_rates(totals: DataFrame) -> DataFrame:
    """Share of a cell's sessions that did each action, and amount per session."""
    actions = totals.where(F.col("userAction").isNotNull())
    return actions.select(
        "projectId",
        "environment",
        "experimentName",
        "variation",
        "segment",
        "userAction",
        "sessions",
        F.col("count").alias("converting"),
        (F.col("count") / F.col("sessions")).cast("double").alias("rate"),
        (F.col("amount") / F.col("sessions")).cast("double").alias("amountPerSession"),
    )


def variation_chi_square(totals: DataFrame) -> DataFrame:
    """Pearson chi-square (no continuity correction) of converting vs not, across variations.

    One test per (project, environment, experiment, segment, action) where at least
    two variations have sessions in the segment; a variation without the action
    converts 0 sessions. Statistic and p-value are null when an expected cell is 0.
    """
    summary = F.col("userAction").isNull()
    of_group, of_action = Window.partitionBy(*GROUP), Window.partitionBy(*GROUP, "userAction")
    counts = (
        totals.dropna(subset=GROUP)
        .withColumn("variations", F.count(F.when(summary, 1)).over(of_group).cast("int"))
        .withColumn("_n", F.sum(F.when(summary, F.col("sessions"))).over(of_group))
        .where(~summary & (F.col("variations") >= 2))
        .withColumn("conv", F.col("count").cast("double"))
        .withColumn("_c", F.sum("conv").over(of_action))
    )
    n, c = F.col("_n"), F.col("_c")
    e_conv, e_not = F.col("sessions") * c / n, F.col("sessions") * (n - c) / n
    o_not = F.col("sessions") - F.col("conv")
    term = F.try_divide((F.col("conv") - e_conv) ** 2, e_conv) + F.try_divide((o_not - e_not) ** 2, e_not)
    tests = counts.groupBy(*GROUP, "userAction", "variations", "_n", "_c").agg(
        F.sum(term).alias("_acting"), F.sum("sessions").alias("_in_acting")
    )
    # The terms of all variations without the action, where every session is one that did not convert.
    idle = F.try_divide((n - F.col("_in_acting")) * c, n - c)
    tests = tests.withColumn("statistic", F.when((c > 0) & (c < n), F.col("_acting") + idle))
    tests = tests.withColumn("df", F.col("variations") - 1)
    return tests.select(
        *GROUP, "userAction", "variations", "statistic", "df", chi2_p_value("statistic", "df").alias("pValue")
    )


def sample_ratio_mismatch(exposed: DataFrame, alpha: float = SRM_ALPHA) -> DataFrame:
    """Exposed users per variation against an equal split, per experiment.

    ``exposed`` are experiment session rows (with variation). A user in two
    variations counts in both.
    """
    per_variation = (
        exposed.select("projectId", "experimentName", "variation", "userId")
        .distinct()
        .groupBy("projectId", "experimentName", "variation")
        .agg(F.count("*").alias("n"))
    )
    w = Window.partitionBy("projectId", "experimentName")
    k = F.count("*").over(w)
    total = F.sum("n").over(w)
    scored = per_variation.withColumn("_k", k).withColumn("_total", total)
    expected = F.col("_total") / F.col("_k")
    scored = scored.withColumn("_term", (F.col("n") - expected) ** 2 / expected)
    tests = scored.groupBy("projectId", "experimentName").agg(
        F.count("*").cast("int").alias("variations"),
        F.sum("n").alias("users"),
        F.sum("_term").alias("statistic"),
    )
    df = F.when(F.col("variations") > 1, F.col("variations") - 1)
    tests = tests.withColumn("pValue", chi2_p_value("statistic", df))
    return tests.select(
        "projectId",
        "experimentName",
        "variations",
        "users",
        "statistic",
        "pValue",
        (F.col("pValue") < alpha).alias("mismatch"),
    )


def revenue_per_user_by_variation(exposed: DataFrame, session_amounts: DataFrame) -> DataFrame:
    """Amount per exposed user for each variation, environment and action.

    ``exposed`` are experiment session rows; ``session_amounts`` the per-(session,
    action) amounts inside each session's look-ahead window. Users counts every
    exposed user of the variation, with or without activity.
    """
    keys = ["projectId", "environment", "experimentName", "variation"]
    users = exposed.groupBy(*keys).agg(F.count_distinct("userId").alias("users"))
    amounts = (
        exposed.select(*keys, "sessionId")
        .join(session_amounts, "sessionId")
        .groupBy(*keys, "userAction")
        .agg(F.sum("amount").alias("amount"))
    )
    return amounts.join(users, keys).select(
        *keys, "userAction", "users", "amount", (F.col("amount") / F.col("users")).cast("double").alias("perUser")
    )


def experiment_daily_cumulative(session_stats: DataFrame) -> DataFrame:
    """Daily and running total of exposed sessions (segment ``all``) per variation."""
    keys = ["projectId", "environment", "experimentName", "variation"]
    daily = (
        session_stats.where(F.col("segment") == "all")
        .groupBy(*keys, "dayNumber")
        .agg(F.sum("count").cast("long").alias("daily"))
    )
    w = Window.partitionBy(*keys).orderBy("dayNumber").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("daily").over(w).cast("long"))


def concurrent_experiment_overlap(exposed: DataFrame) -> DataFrame:
    """Users exposed to both experiments of each pair in a project.

    Users are first reduced to their exposure profile (the sorted set of
    experiments they saw), counted per profile; pairs are expanded from the
    distinct profiles only, never per user.
    """
    profiles = (
        exposed.select("projectId", "userId", "experimentName")
        .distinct()
        .groupBy("projectId", "userId")
        .agg(F.sort_array(F.collect_list("experimentName")).alias("p"))
        .where(F.size("p") >= 2)
        .groupBy("projectId", "p")
        .agg(F.count("*").alias("users"))
    )
    pairs = F.expr(
        "flatten(transform(sequence(1, size(p)), i -> "
        "transform(slice(p, i + 1, size(p)), b -> named_struct('experimentA', p[i - 1], 'experimentB', b))))"
    )
    return (
        profiles.select("projectId", "users", F.explode(pairs).alias("pair"))
        .groupBy("projectId", F.col("pair.experimentA").alias("experimentA"), F.col("pair.experimentB").alias("experimentB"))
        .agg(F.sum("users").cast("long").alias("users"))
    )


def variance_reduced_effect(
    exposed: DataFrame, experiments: DataFrame, sessions: DataFrame, activities: DataFrame
) -> DataFrame:
    """Regression-adjusted (CUPED) amount per user for each variation.

    Per exposed user of an experiment row: ``y`` = amount of their activity in the
    live interval, ``x`` = amount in the 14 days before it starts. ``theta`` =
    cov(x, y) / var(x) over all users of the experiment (0 when var(x) is 0);
    adjusted = mean of ``y - theta * (x - mean x)``.
    """
    exp_rows = distinct_experiments(experiments)
    units = exposed.select("projectId", "experimentName", "startTime", "endTime", "userId", "variation").distinct()
    # Amounts are summed per (session, instant) first; the windows compare instants, so
    # this is exact and shrinks the session join for a session with many activities.
    per_instant = (
        activities.where(F.col("timestamp").isNotNull())
        .groupBy("sessionId", "timestamp")
        .agg(F.sum("amount").alias("amount"))
    )
    user_activity = per_instant.join(sessions.select(F.col("_id").alias("sessionId"), "projectId", "userId"), "sessionId")
    windowed = attach_experiments(
        user_activity.select("projectId", "userId", "timestamp", "amount"),
        exp_rows.withColumn("_liveStart", F.col("startTime")).withColumn("startTime", F.col("startTime") - PRE_PERIOD_MS),
    )
    windowed = windowed.withColumn("startTime", F.col("_liveStart")).drop("_liveStart")
    pre = F.col("timestamp") < F.col("startTime")
    sums = windowed.groupBy("projectId", "experimentName", "startTime", "endTime", "userId").agg(
        F.sum(F.when(pre, F.col("amount")).otherwise(0.0)).alias("x"),
        F.sum(F.when(~pre, F.col("amount")).otherwise(0.0)).alias("y"),
    )
    # endTime is null for a running experiment, so the unit key compares null-safely.
    keys = ["projectId", "experimentName", "startTime", "endTime", "userId"]
    s = sums.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "x", "y")
    match = [units[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    data = units.join(s, match, "left").drop(*[f"_s_{k}" for k in keys]).fillna(0.0, ["x", "y"])
    per_exp = data.groupBy("projectId", "experimentName").agg(
        F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_var"), F.avg("x").alias("_mx")
    )
    theta = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(0.0)
    data = data.join(per_exp.withColumn("_theta", theta), ["projectId", "experimentName"])
    return data.groupBy("projectId", "experimentName", "variation").agg(
        F.count("*").alias("users"),
        F.avg("y").alias("meanY"),
        F.avg(F.col("y") - F.col("_theta") * (F.col("x") - F.col("_mx"))).alias("adjusted"),
    )


def session_funnel(sessions: DataFrame, activities: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Sessions per project reaching each step of an ordered action sequence.

    Step k keeps, per session, the earliest time of action k not before the time
    kept for step k - 1 (the greedy earliest completion, which reaches step k
    whenever any time-ordered sequence does). Each step is one join against a
    one-row-per-session table.
    """
    timed = activities.where(F.col("timestamp").isNotNull()).select("sessionId", "userAction", "timestamp")
    owners = sessions.select(F.col("_id").alias("sessionId"), "projectId")
    reached = None
    parts = []
    for k, action in enumerate(steps, start=1):
        at = timed.where(F.col("userAction") == action).select("sessionId", "timestamp").distinct()
        if reached is not None:
            at = at.join(reached, "sessionId").where(F.col("timestamp") >= F.col("_t"))
        reached = at.groupBy("sessionId").agg(F.min("timestamp").alias("_t"))
        per_project = reached.join(owners, "sessionId").groupBy("projectId").agg(F.count("*").alias("sessions"))
        parts.append(per_project.select("projectId", F.lit(k).alias("step"), F.lit(action).alias("action"), "sessions"))
    return union_all(parts)


def top_spenders(sessions: DataFrame, activities: DataFrame, action: str, k: int = 10) -> DataFrame:
    """The ``k`` users per project with the highest total amount of one action.

    The rank filter becomes a partial per-partition top-k before the shuffle,
    so a project holding most users never sends them all to one task.
    """
    owners = sessions.select(F.col("_id").alias("sessionId"), "projectId", "userId")
    totals = (
        activities.where(F.col("userAction") == action)
        .groupBy("sessionId")
        .agg(F.sum("amount").alias("amount"))
        .join(owners, "sessionId")
        .groupBy("projectId", "userId")
        .agg(F.sum("amount").alias("total"))
    )
    w = Window.partitionBy("projectId").orderBy(F.desc("total"), F.asc("userId"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("projectId", F.col("rank").cast("int").alias("rank"), "userId", "total")


# Level-1 buckets of the exact percentile search: 1/256 of an octave of |amount|.
BUCKETS_PER_OCTAVE = 256
PERCENTILES = (50, 90, 99)


def _amount_bucket():
    """Order-preserving bucket of an amount: negatives below zero below positives."""
    a = F.col("amount")

    def octave(x):
        return F.floor(F.log2(x) * BUCKETS_PER_OCTAVE)

    return (
        F.when(F.isnan(a), F.lit(3_000_000))
        .when(F.abs(a) == float("inf"), F.signum(a) * 2_900_000)
        .when(a > 0, octave(a) + 1_000_000)
        .when(a < 0, -octave(-a) - 1_000_000)
        .when(a == 0, F.lit(0))
        .otherwise(F.lit(3_000_000))
        .cast("long")
    )


def amount_percentiles(sessions: DataFrame, activities: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 of amount per project and action.

    pq is the smallest amount v with at least ceil(q * n) amounts <= v. The search is
    a two-level radix select, so no task ever ranks a whole group: amounts are
    counted per distinct value, then per narrow value bucket; a running count over
    a group's buckets finds the bucket holding each target rank, and only the
    distinct amounts of that one bucket are ranked.
    """
    g = ["projectId", "userAction"]
    hist = (
        activities.groupBy("sessionId", "userAction", "amount")
        .agg(F.count("*").alias("c"))
        .join(sessions.select(F.col("_id").alias("sessionId"), "projectId"), "sessionId")
        .groupBy(*g, "amount")
        .agg(F.sum("c").alias("c"))
        .withColumn("bucket", _amount_bucket())
    )
    buckets = hist.groupBy(*g, "bucket").agg(F.sum("c").alias("bc"))
    upto = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("cum", F.sum("bc").over(upto)).withColumn("n", F.sum("bc").over(Window.partitionBy(*g)))
    targets = buckets.select(*g, "n", F.explode(F.array(*[F.lit(p) for p in PERCENTILES])).alias("pct")).distinct()
    targets = targets.withColumn("need", F.floor((F.col("n") * F.col("pct") + 99) / 100))  # ceil(pct * n / 100)
    chosen = (
        targets.join(buckets.select(*g, "bucket", "bc", "cum"), g)
        .where(F.col("cum") >= F.col("need"))
        .groupBy(*g, "n", "pct", "need")
        .agg(F.min(F.struct("bucket", "bc", "cum")).alias("b"))
        .select(*g, "n", "pct", "need", F.col("b.bucket").alias("bucket"), (F.col("b.cum") - F.col("b.bc")).alias("below"))
    )
    inside = hist.join(chosen, g + ["bucket"])
    within = Window.partitionBy(*g, "pct").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("rank", F.col("below") + F.sum("c").over(within))
    values = ranked.where(F.col("rank") >= F.col("need")).groupBy(*g, "n", "pct").agg(F.min("amount").alias("v"))
    wide = values.groupBy(*g, "n").pivot("pct", list(PERCENTILES)).agg(F.first("v"))
    return wide.select(
        *g,
        F.col("n").cast("long").alias("n"),
        *[F.col(str(p)).alias(f"p{p}") for p in PERCENTILES],
    )


# Accuracy of the quantile sketches: with k = 1000 the rank error stays near 0.3% of n.
KLL_K = 1000


def approx_amount_quantiles(sessions: DataFrame, activities: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate p50, p90, p99 of amount per project and action from mergeable KLL sketches.

    One sketch per (session, action) is built where the activities are, so a session
    with a tenth of all activity contributes one sketch row to the session join;
    the sketches are merged per (project, action). Returned values are amounts that
    occur in the group.
    """
    per_session = activities.groupBy("sessionId", "userAction").agg(F.kll_sketch_agg_double("amount", k).alias("sk"))
    owners = sessions.select(F.col("_id").alias("sessionId"), "projectId")
    merged = (
        per_session.join(owners, "sessionId")
        .groupBy("projectId", "userAction")
        .agg(F.kll_merge_agg_double("sk", k).alias("sk"))
    )

    def q(rank: float):
        return F.kll_sketch_get_quantile_double("sk", F.lit(rank))

    return merged.select(
        "projectId",
        "userAction",
        F.kll_sketch_get_n_double("sk").cast("long").alias("n"),
        q(0.5).alias("p50"),
        q(0.9).alias("p90"),
        q(0.99).alias("p99"),
    )


# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959963984540054


def variation_lift(totals: DataFrame, baseline: str = "control") -> DataFrame:
    """Conversion of each variation against a baseline variation, per segment and action.

    For every (project, environment, experiment, segment, action) whose baseline
    variation has sessions in the segment: each other variation's rate, the
    baseline rate, relative lift (null when the baseline rate is 0), the rate
    difference and its 95% normal-approximation interval. A variation without the
    action converts 0 sessions.
    """
    sessions = totals.where(F.col("userAction").isNull()).select(*GROUP, "variation", "sessions")
    counts = totals.where(F.col("userAction").isNotNull()).select(*GROUP, "variation", "userAction", "count")
    actions = counts.select(*GROUP, "userAction").distinct()
    grid = (
        actions.join(sessions, GROUP)
        .join(counts, GROUP + ["variation", "userAction"], "left")
        .withColumn("converting", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
        .withColumn("rate", (F.col("converting") / F.col("sessions")).cast("double"))
        .drop("count")
    )
    base = grid.where(F.col("variation") == baseline).select(
        *GROUP,
        "userAction",
        F.col("sessions").alias("baselineSessions"),
        F.col("converting").alias("baselineConverting"),
        F.col("rate").alias("baselineRate"),
    )
    pairs = grid.where(F.col("variation") != baseline).join(base, GROUP + ["userAction"])
    diff = F.col("rate") - F.col("baselineRate")
    se = F.sqrt(
        F.col("rate") * (1 - F.col("rate")) / F.col("sessions")
        + F.col("baselineRate") * (1 - F.col("baselineRate")) / F.col("baselineSessions")
    )
    return pairs.select(
        *GROUP,
        "userAction",
        "variation",
        "sessions",
        "converting",
        "rate",
        "baselineSessions",
        "baselineConverting",
        "baselineRate",
        (F.try_divide(F.col("rate"), F.col("baselineRate")) - 1).alias("lift"),
        diff.alias("difference"),
        (diff - Z_95 * se).alias("ciLow"),
        (diff + Z_95 * se).alias("ciHigh"),
    )


def experiment_daily_conversion(session_stats: DataFrame, activity_stats: DataFrame, action: str) -> DataFrame:
    """Per variation and day: exposed sessions (segment ``all``), sessions that did ``action`` and the rate.

    Both hourly rollups add up over a day's hours; days without the action convert 0.
    """
    keys = ["projectId", "environment", "experimentName", "variation", "dayNumber"]
    sessions = (
        session_stats.where(F.col("segment") == "all").groupBy(*keys).agg(F.sum("count").cast("long").alias("sessions"))
    )
    converting = (
        activity_stats.where((F.col("segment") == "all") & (F.col("userAction") == action))
        .groupBy(*keys)
        .agg(F.sum("count").cast("long").alias("converting"))
    )
    joined = sessions.join(converting, keys, "left").fillna(0, ["converting"])
    return joined.select(*keys, "sessions", "converting", (F.col("converting") / F.col("sessions")).cast("double").alias("rate"))


# Prior standard deviation of the conversion-rate difference in the sequential test.
SEQUENTIAL_TAU = 0.05


def experiment_sequential_test(
    daily: DataFrame, baseline: str = "control", tau: float = SEQUENTIAL_TAU
) -> DataFrame:
    """Always-valid p-value per day for each variation's conversion against the baseline.

    ``daily`` holds exposed and converting sessions per (project, environment,
    experiment, variation, day). Counts accumulate over the experiment's days;
    each day the mixture sequential probability ratio of the rate difference
    (normal approximation, mixing variance ``tau**2``) gives ``1 / ratio``, and the
    p-value is the running minimum, so it may be read every day without
    inflating false positives. Windows run over the days of one experiment.
    """
    exp_keys = ["projectId", "environment", "experimentName"]
    days = daily.select(*exp_keys, "dayNumber").distinct()
    variations = daily.select(*exp_keys, "variation").distinct()
    grid = days.join(variations, exp_keys).join(daily, exp_keys + ["variation", "dayNumber"], "left").fillna(0, ["sessions", "converting"])
    upto = Window.partitionBy(*exp_keys, "variation").orderBy("dayNumber").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.select(
        *exp_keys, "variation", "dayNumber",
        F.sum("sessions").over(upto).cast("long").alias("sessions"),
        F.sum("converting").over(upto).cast("long").alias("converting"),
    )
    base = cum.where(F.col("variation") == baseline).select(
        *exp_keys, "dayNumber", F.col("sessions").alias("baselineSessions"), F.col("converting").alias("baselineConverting")
    )
    pairs = cum.where(F.col("variation") != baseline).join(base, exp_keys + ["dayNumber"])
    rate = F.try_divide(F.col("converting"), F.col("sessions"))
    base_rate = F.try_divide(F.col("baselineConverting"), F.col("baselineSessions"))
    pairs = pairs.withColumn("_r", rate).withColumn("_b", base_rate)
    variance = F.try_divide(F.col("_r") * (1 - F.col("_r")), F.col("sessions")) + F.try_divide(
        F.col("_b") * (1 - F.col("_b")), F.col("baselineSessions")
    )
    pairs = pairs.withColumn("_v", variance).withColumn("difference", F.col("_r") - F.col("_b"))
    t2 = F.lit(tau * tau)
    log_ratio = 0.5 * F.log(F.col("_v") / (F.col("_v") + t2)) + F.col("difference") ** 2 * t2 / (
        2 * F.col("_v") * (F.col("_v") + t2)
    )
    daily_p = F.when(F.col("_v") > 0, F.least(F.lit(1.0), F.exp(-log_ratio))).otherwise(F.lit(1.0))
    running = Window.partitionBy(*exp_keys, "variation").orderBy("dayNumber").rowsBetween(Window.unboundedPreceding, 0)
    return pairs.withColumn("_p", daily_p).select(
        *exp_keys, "variation", "dayNumber", "sessions", "converting", "baselineSessions", "baselineConverting",
        "difference", F.min("_p").over(running).alias("pValue"),
    )

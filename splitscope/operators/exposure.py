"""Experiment exposure: which sessions fall inside which live experiment, and in which variation.

A session is exposed to every experiment row of its project whose interval holds
the session's client time (both bounds inclusive, a null end is open). The
variation comes from the assignment of (project, experiment, hashed user);
unassigned users drop out and a repeated assignment row counts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope import schemas

ASSIGNMENT_KEY = ["projectId", "experimentName", "userId"]


def distinct_experiments(flat: DataFrame) -> DataFrame:
    """One row per distinct (projectId, experimentName, startTime, endTime)."""
    return flat.select("projectId", "experimentName", "startTime", "endTime").distinct()


def _live(ts: str = "timestamp"):
    return (F.col(ts) >= F.col("startTime")) & (
        F.col("endTime").isNull() | (F.col(ts) <= F.col("endTime"))
    )


def attach_experiments(sessions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Interval join of sessions with the experiment rows live at their time.

    An equi-join on the project with the interval as a further condition. Spark broadcasts
    the experiments where their size allows it, and otherwise splits a hot project. Sessions
    that already name an experiment, as :func:`assign` gives them, only meet that one.
    """
    keys = [k for k in ("projectId", "experimentName") if k in sessions.columns]
    return sessions.join(experiments, keys).where(_live())


def exposures(sessions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct sessions x live experiment rows, before the variation is known.

    Columns: sessionId, projectId, environment, userId, experimentName, startTime,
    endTime, hourNumber, segments, timestamp.
    """
    joined = attach_experiments(sessions, experiments)
    return joined.select(
        F.col("_id").alias("sessionId"),
        "projectId",
        "environment",
        "userId",
        "experimentName",
        "startTime",
        "endTime",
        "hourNumber",
        "segments",
        "timestamp",
    )


def assign(exposed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Inner equi-join with the assignments on (projectId, experimentName, userId).

    Rows that name no experiment yet meet every assignment of their user in the project.
    The assignment table is as large as the user base, so it is not forced to
    broadcast; adaptive execution picks the strategy and splits skewed keys.
    """
    keys = [k for k in ASSIGNMENT_KEY if k in exposed.columns]
    return exposed.join(assignments.select(*ASSIGNMENT_KEY, "variation"), keys)


def experiment_sessions(
    sessions: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame | Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Every session labelled with each live experiment of its project and the user's variation.

    ``sessions`` must already be distinct by ``_id``; ``experiments`` is the flat
    experiment table (repeats are removed here). ``hourNumber`` is carried from
    the session, never recomputed. ``assignments`` is either the assignment table
    or a resolver that maps the distinct exposure keys to assignment rows (for
    example :func:`batched_assignment_lookup` over a remote service).
    """
    exposed = exposures(sessions, distinct_experiments(experiments))
    if callable(assignments):
        assignments = assignments(exposed.select(*ASSIGNMENT_KEY).distinct())
    return assign(exposed, assignments).select(*[f.name for f in schemas.EXPERIMENT_SESSIONS.fields])


def exposure_keys(sessions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct (projectId, experimentName, userId) keys that need a variation."""
    exposed = exposures(sessions, distinct_experiments(experiments))
    return exposed.select(*ASSIGNMENT_KEY).distinct()


def unassigned_exposures(sessions: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per (projectId, experimentName, environment): exposed sessions, those dropped for
    lack of an assignment, and the distinct users behind the dropped ones."""
    exposed = (
        exposures(sessions, distinct_experiments(experiments))
        .select("sessionId", "projectId", "experimentName", "environment", "userId")
        .distinct()
    )
    keys = assignments.select(*ASSIGNMENT_KEY).distinct().withColumn("_assigned", F.lit(True))
    flagged = exposed.join(keys, ASSIGNMENT_KEY, "left")
    missing = F.col("_assigned").isNull()
    return flagged.groupBy("projectId", "experimentName", "environment").agg(
        F.count("*").alias("sessions"),
        F.count(F.when(missing, 1)).alias("unassigned"),
        F.count_distinct(F.when(missing, F.col("userId"))).alias("users_unassigned"),
    )


# A lookup answers a chunk of keys (projectId, experimentName, userId) with the
# matching assignment rows (the same columns plus variation).
Lookup = Callable[[pd.DataFrame], pd.DataFrame]


def table_lookup(rows: pd.DataFrame) -> Lookup:
    """A lookup backed by assignment rows: every matching row is returned, repeats included.

    ``rows`` may carry a ``copies`` column (identical rows counted once); each
    answer row is then repeated that many times.
    """

    def lookup(keys: pd.DataFrame) -> pd.DataFrame:
        found = keys.merge(rows, on=ASSIGNMENT_KEY, how="inner")
        if "copies" in found.columns:
            found = found.loc[found.index.repeat(found["copies"])].drop(columns="copies")
        return found

    return lookup


def batched_assignment_lookup(
    keys: DataFrame,
    lookup_factory: Callable[[pd.DataFrame | None], Lookup],
    chunk_size: int = 100,
    reference: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Resolves exposure keys to variations through a replaceable lookup called in chunks.

    The keys are hash-partitioned and each executor task calls the lookup on
    chunks of at most ``chunk_size`` keys, so no key passes through the Spark
    driver. Without a ``reference`` table the factory receives ``None`` once per
    task and may open a client to a remote service; keys stream through in
    chunks. With a ``reference`` table of assignment rows, the rows are
    co-partitioned with the keys and sorted so that each key follows its rows;
    the task merges them in one pass, holding the rows of at most ``chunk_size``
    waiting keys and one batch, and the factory receives those rows (use
    :func:`table_lookup`). The result is the union of all chunk answers, so the
    chunk size never changes it. A key with a null part matches nothing.
    """
    out_schema = schemas.ASSIGNMENTS
    tagged = keys.select(*ASSIGNMENT_KEY).withColumn("variation", F.lit(None).cast("string"))
    tagged = tagged.withColumn("copies", F.lit(None).cast("long")).withColumn("_is_key", F.lit(True))
    if reference is not None:
        # Identical rows travel once with their count, so a group of copies stays one row.
        ref = reference.dropna(subset=ASSIGNMENT_KEY).groupBy(*ASSIGNMENT_KEY, "variation").agg(F.count("*").alias("copies"))
        tagged = tagged.unionByName(ref.withColumn("_is_key", F.lit(False)))
    session = keys.sparkSession
    n = partitions or max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    tagged = tagged.repartition(n, *ASSIGNMENT_KEY).sortWithinPartitions(*ASSIGNMENT_KEY, "_is_key")
    has_reference = reference is not None
    columns = ASSIGNMENT_KEY + ["variation"]

    def answer(lookup: Lookup, chunk: pd.DataFrame) -> pd.DataFrame:
        found = lookup(chunk.reset_index(drop=True))
        return found[columns]

    def stream_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = lookup_factory(None)
        pending = pd.DataFrame(columns=ASSIGNMENT_KEY)
        for batch in batches:
            pending = pd.concat([pending, batch.loc[batch["_is_key"], ASSIGNMENT_KEY]], ignore_index=True)
            while len(pending) >= chunk_size:
                found = answer(lookup, pending.iloc[:chunk_size])
                pending = pending.iloc[chunk_size:]
                if len(found):
                    yield found
        if len(pending):
            found = answer(lookup, pending)
            if len(found):
                yield found

    def merge_with_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.DataFrame(columns=columns + ["copies"])
        pending = pd.DataFrame(columns=ASSIGNMENT_KEY)

        for batch in batches:
            rows = pd.concat([rows, batch.loc[~batch["_is_key"], columns + ["copies"]]], ignore_index=True)
            pending = pd.concat([pending, batch.loc[batch["_is_key"], ASSIGNMENT_KEY]], ignore_index=True)
            while len(pending) >= chunk_size:
                found = answer(lookup_factory(rows), pending.iloc[:chunk_size])
                pending = pending.iloc[chunk_size:]
                if len(found):
                    yield found
            # Records arrive in order: only pending keys and the last one read can still need their rows.
            wanted = pd.concat([pending, batch[ASSIGNMENT_KEY].tail(1)]).drop_duplicates()
            rows = rows.merge(wanted, on=ASSIGNMENT_KEY)
        if len(pending):
            found = answer(lookup_factory(rows), pending)
            if len(found):
                yield found

    return tagged.mapInPandas(merge_with_rows if has_reference else stream_keys, out_schema)

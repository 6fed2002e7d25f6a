"""Experiment analysis and activity report jobs over a dataset folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import analysis, exposure, rollups
from splitscope.plans.experiment_jobs import stored_totals, totals_of
from splitscope.plans.inputs import Dataset
from splitscope.sources import store

DEFAULT_FUNNEL = ("view", "click", "buy")


def _exposed(ds: Dataset, sessions: DataFrame | None = None) -> DataFrame:
    """Exposure rows with variation and the experiment interval (distinct sessions by default)."""
    sessions = ds.sessions if sessions is None else sessions
    return exposure.assign(exposure.exposures(sessions, exposure.distinct_experiments(ds.experiments)), ds.assignments)


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.conversion_rates(totals_of(Dataset(spark, data_dir)))


def variation_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.variation_chi_square(totals_of(Dataset(spark, data_dir)))


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    # Users are counted distinct, so copied session rows need no deduplication first.
    return analysis.sample_ratio_mismatch(_exposed(ds, ds.stored_sessions))


def revenue_per_user_by_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    amounts = rollups.session_action_amounts_by_hour(ds.sessions, ds.activities)
    return analysis.revenue_per_user_by_variation(_exposed(ds), amounts)


def experiment_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    stats = rollups.hourly_session_stats(ds.stored_sessions, ds.experiments, ds.assignments)
    return analysis.experiment_daily_cumulative(stats)


def concurrent_experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return analysis.concurrent_experiment_overlap(_exposed(ds, ds.stored_sessions))


def variance_reduced_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return analysis.variance_reduced_effect(_exposed(ds), ds.experiments, ds.sessions, ds.activities)


def session_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = DEFAULT_FUNNEL) -> DataFrame:
    ds = Dataset(spark, data_dir)
    # Each step keeps distinct (session, time) pairs, which absorbs copied activity rows.
    return analysis.session_funnel(ds.sessions, ds.stored_activities, steps)


def top_spenders(spark: SparkSession, data_dir: str, action: str = "buy") -> DataFrame:
    ds = Dataset(spark, data_dir)
    return analysis.top_spenders(ds.sessions, ds.activities, action)


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return analysis.amount_percentiles(ds.sessions, ds.activities)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return analysis.approx_amount_quantiles(ds.sessions, ds.activities)


def variation_lift(spark: SparkSession, data_dir: str, baseline: str = "control") -> DataFrame:
    """Each variation's conversion against the baseline variation, with a 95% interval."""
    return analysis.variation_lift(stored_totals(Dataset(spark, data_dir)), baseline)


def experiment_daily_conversion(spark: SparkSession, data_dir: str, action: str = "buy") -> DataFrame:
    """Daily exposed and converting sessions per variation, for experiment timeline charts.

    Both hourly rollups come from one pass and are written once, as far as the days need them.
    """
    ds = Dataset(spark, data_dir)
    acted = ds.stored_activities.where(F.col("userAction") == action)
    both = rollups.hourly_stats(ds.stored_sessions, acted, ds.experiments, ds.assignments).where(F.col("segment") == "all")
    session_stats, activity_stats = rollups.split_stats(store.checkpointed(both, spark, "hourly-stats"))
    return analysis.experiment_daily_conversion(session_stats, activity_stats, action)


def experiment_sequential_test(spark: SparkSession, data_dir: str, action: str = "buy", baseline: str = "control") -> DataFrame:
    """Daily always-valid p-values of each variation's conversion against the baseline."""
    daily = experiment_daily_conversion(spark, data_dir, action)
    return analysis.experiment_sequential_test(daily, baseline)

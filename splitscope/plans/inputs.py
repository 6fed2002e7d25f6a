"""The stored tables of one dataset folder, loaded lazily under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from splitscope.sources import tables


class Dataset:
    """Readers for the tables of one dataset folder.

    ``sessions`` and ``activities`` are distinct by ``_id``; ``experiments`` is
    the flattened export. Nothing is read until a plan runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def sessions(self) -> DataFrame:
        return tables.sessions(self.spark, self.data_dir)

    @cached_property
    def stored_sessions(self) -> DataFrame:
        return tables.stored_sessions(self.spark, self.data_dir)

    @cached_property
    def activities(self) -> DataFrame:
        return tables.activities(self.spark, self.data_dir)

    @cached_property
    def stored_activities(self) -> DataFrame:
        return tables.stored_activities(self.spark, self.data_dir)

    @cached_property
    def experiments_export(self) -> DataFrame:
        return tables.experiments_export(self.spark, self.data_dir)

    @cached_property
    def experiments(self) -> DataFrame:
        return tables.flatten_experiments(self.experiments_export)

    @cached_property
    def assignments(self) -> DataFrame:
        return tables.assignments(self.spark, self.data_dir)

    @cached_property
    def batch_runs(self) -> DataFrame:
        return tables.batch_runs(self.spark, self.data_dir)

    @cached_property
    def session_requests(self) -> DataFrame:
        return tables.session_requests(self.spark, self.data_dir)

    @cached_property
    def activity_requests(self) -> DataFrame:
        return tables.activity_requests(self.spark, self.data_dir)

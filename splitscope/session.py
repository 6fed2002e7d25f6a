"""Spark settings the jobs are designed for.

The library never creates a session; callers bring theirs. These settings let
adaptive execution coalesce small shuffle partitions, split skewed join
partitions (the load-probe session and hot users), and keep labels in UTC.
"""

from __future__ import annotations

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended(spark) -> None:
    """Sets the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)

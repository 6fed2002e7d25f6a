"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of one or more DataFrames with the same columns."""
    if not parts:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), parts)

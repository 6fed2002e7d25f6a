"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of an edge.

    ``edges`` has columns ``a`` and ``b``; direction, order and repeats do not matter.
    Every round each node joins the smallest one around it, and the edges are redrawn
    between the joined nodes, so that the graph shrinks until no edge is left.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not both.isEmpty():
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        joined = staged(nearest.select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "joined-nodes")
        further = joined.select(F.col("old").alias("new"), F.col("new").alias("newer"))
        joined = staged(joined.join(further, "new").select("old", F.col("newer").alias("new")), "joined-nodes")
        moved = labels.join(joined, F.col("component") == F.col("old"), "left")
        labels = staged(moved.select("node", F.coalesce("new", "component").alias("component")), "labels")
        for end in ("a", "b"):
            both = both.join(joined, F.col(end) == F.col("old")).withColumn(end, F.col("new")).select("a", "b")
        both = staged(both.where("a <> b").distinct(), "edges")
    return labels

"""Approximate nearest neighbours by a hierarchical navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard links its vectors to near ones
in different directions and to a few far ones; sparser layers of the same kind lie above
and lead a search to the right region. All neighbours stand in flat arrays, and many
queries walk the graph at once. The best of all shards are merged.

Largest inner product is turned into nearness by one more coordinate, which gives all
vectors the same length. Equal vectors are one node, so copies cannot cut the graph apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.staging import staged

SHARD_VECTORS = 8192
LINKS = 24
FAR_LINKS = 4
#: Each layer holds about this fraction of the one below.
THINNING = 16
#: Candidates a query keeps on the lowest layer.
BREADTH = 96
QUERIES_AT_ONCE = 512


def layer_links(points: np.ndarray, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Neighbour array of one layer: near nodes that do not hide each other, and far ones."""
    n = len(nodes)
    width = LINKS + FAR_LINKS
    links = np.repeat(nodes[:, None], width, axis=1)
    if n <= width:
        links[:, :n] = nodes
        return links
    own = points[nodes]
    wide = min(n - 1, 3 * LINKS)
    for start in range(0, n, 256):
        near = own[start : start + 256] @ own.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        best = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        closeness = np.take_along_axis(near, best, 1)
        order = np.argsort(-closeness, axis=1)
        best, closeness = np.take_along_axis(best, order, 1), np.take_along_axis(closeness, order, 1)
        between = np.einsum("qad,qbd->qab", own[best], own[best])
        taken = np.zeros(best.shape, bool)
        for k in range(wide):  # hidden if a taken neighbour is nearer to it than the node is
            hidden = (taken & (between[:, k] > closeness[:, k : k + 1])).any(1)
            taken[:, k] = ~hidden & (taken.sum(1) < LINKS)
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]  # the nearest others fill up
        links[start : start + len(near), :LINKS] = nodes[np.take_along_axis(best, rank, 1)]
    links[:, LINKS:] = nodes[rng.integers(0, n, (n, FAR_LINKS))]
    return links


def build(points: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top down, each the row of every node and the neighbour array."""
    rng = np.random.default_rng(seed)
    nodes, layers = np.arange(len(points)), []
    while True:
        row = np.full(len(points), -1)
        row[nodes] = np.arange(len(nodes))
        layers.append((row, layer_links(points, nodes, rng)))
        if len(nodes) <= 2 * THINNING:
            return layers[::-1]
        nodes = np.sort(rng.choice(nodes, len(nodes) // THINNING, replace=False))


def walk(points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, breadth: int) -> np.ndarray:
    """For every query the nearest nodes found, -1 where there are fewer than ``breadth``."""
    q = len(queries)
    every = np.arange(q)[:, None]
    entry = np.repeat(np.unique(layers[0][1])[None, :breadth], q, axis=0)
    for depth, (row, links) in enumerate(layers):
        keep = breadth if depth == len(layers) - 1 else min(breadth, 16)
        seen = np.zeros((q, len(points) + 1), bool)
        seen[every, entry] = True
        seen[:, -1] = True
        beam = np.full((q, keep + entry.shape[1]), -1)
        beam[:, : entry.shape[1]] = entry
        near = np.full(beam.shape, -np.inf)
        near[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qkd,qd->qk", points[entry], queries), -np.inf)
        order = np.argsort(-near, axis=1)[:, :keep]
        beam, near = np.take_along_axis(beam, order, 1), np.take_along_axis(near, order, 1)
        walked = beam < 0
        while True:
            ahead = np.where(walked, -np.inf, near)
            step = ahead.argmax(1)
            active = np.flatnonzero(ahead[np.arange(q), step] > -np.inf)
            if not len(active):
                break
            at = step[active]
            walked[active, at] = True
            reached = links[row[beam[active, at]]]
            reached = np.where(seen[active[:, None], reached], -1, reached)
            seen[active[:, None], reached] = True
            found = np.where(reached >= 0, np.einsum("qkd,qd->qk", points[reached], queries[active]), -np.inf)
            ordered = np.sort(reached, axis=1)
            twice = np.zeros(reached.shape, bool)
            if (ordered[:, 1:] == ordered[:, :-1])[ordered[:, 1:] >= 0].any():
                twice = np.tril(reached[:, :, None] == reached[:, None, :], -1).any(2)
            found[twice] = -np.inf
            reached = np.where(found > -np.inf, reached, -1)
            beams = np.concatenate([beam[active], reached], 1)
            nears = np.concatenate([near[active], found], 1)
            done = np.concatenate([walked[active], reached < 0], 1)
            order = np.argpartition(-nears, keep - 1, axis=1)[:, :keep]
            beam[active], near[active], walked[active] = (np.take_along_axis(x, order, 1) for x in (beams, nears, done))
        entry = beam
    return beam


def searched(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, breadth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of each query's best ``k`` in one shard."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    members = np.argsort(node.ravel(), kind="stable")  # of equal vectors the smaller ids first
    begin = np.concatenate([[0], np.cumsum(np.bincount(node.ravel(), minlength=len(distinct)))])
    squares = (distinct**2).sum(1)
    points = np.concatenate([distinct, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], 1).astype(np.float32)
    layers = build(points)
    results = [[], [], []]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[start : start + QUERIES_AT_ONCE]
        beam = walk(points, layers, np.pad(some, ((0, 0), (0, 1))).astype(np.float32), max(breadth, 2 * k))
        for own, query, found in zip(query_ids[start:], some, beam):
            found = found[found >= 0]
            exact = (distinct[found] * query).sum(1)
            found, exact = found[np.argsort(-exact)][: k + 1], np.sort(exact)[::-1][: k + 1]
            rows = [members[begin[n] : min(begin[n] + k + 1, begin[n + 1])] for n in found]
            scores = np.repeat(exact, [len(r) for r in rows])
            names = ids[np.concatenate(rows)]
            keep = names != own
            names, scores = names[keep], scores[keep]
            best = np.lexsort((names, -scores))[:k]
            for column, values in zip(results, (np.full(len(best), own), names[best], scores[best])):
                column.append(values)
    return tuple(np.concatenate(c) for c in results)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and double vectors, without null and zero vectors and those with null or non-finite numbers."""
    v = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fine = v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)
    return vectors.where(fine).select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))


def nearest_vectors(
    vectors: DataFrame,
    every: int = 20,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
    breadth: int = BREADTH,
) -> DataFrame:
    """The ``k`` nearest vectors of each one whose id is divisible by ``every``.

    Nearness is the inner product; ties go to smaller ids. Returns ``query_id``, ``rank``
    from 1, the neighbour's id and ``score``. Null and zero vectors and those with null or
    non-finite numbers take no part, nor do those whose length is not the most common one.
    """
    clean = staged(usable(vectors, id_col, vector_col), "usable-vectors")
    sizes = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    clean = clean.where(F.size("vector") == (sizes["size"] if sizes else 0))
    shards = 1 + (sizes["count"] if sizes else 0) // shard_vectors
    dealt = clean.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = clean.where(F.col("id") % every == 0).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int"))))

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64()))})
        read = lambda t: (t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
        found = searched(*read(index), *read(queries), k, breadth)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    found = dealt.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

One more coordinate gives all vectors the same length, so that the nearest
vector by distance is the one with the largest inner product.  A tree splits
its vectors by their distance from a vantage point.  The triangle inequality
tells which half can't hold a nearer vector.  ``relax`` divides the distance
that must be beaten: one is exact, more skips more halves.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.sources.tables import read_table

LEAF = 256
#: Vectors in a shard and queries in a block, on average.
SHARD_ROWS = 20_000


class VantagePointTree:
    """Index of the rows of ``points``; searched for many queries at a time."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rows[0]]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        radius = float(np.median(distance))
        inside = distance <= radius
        if inside.all():
            return rows
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, count: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the nearest points found (-1: none) and their squared distances, by query."""
        best = np.full((len(queries), count), np.inf)
        found = np.full((len(queries), count), -1)
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, asking, bound = stack.pop()
            asking = asking[bound <= np.sqrt(best[asking, -1]) / relax]
            if not asking.size:
                continue
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), 8 * self.leaf):
                    self._scan(queries, asking, node[start : start + 8 * self.leaf], best, found)
                continue
            vantage, radius, inner, outer = node
            gap = np.linalg.norm(queries[asking] - vantage, axis=1) - radius
            within, zero = gap <= 0, np.zeros(len(asking))
            # last in, first out: the halves that hold the query come first
            stack.append((outer, asking[within], -gap[within]))
            stack.append((inner, asking[~within], gap[~within]))
            stack.append((inner, asking[within], zero[within]))
            stack.append((outer, asking[~within], zero[~within]))
        return found, best

    def _scan(self, queries, asking, rows, best, found) -> None:
        points, count = self.points[rows], best.shape[1]
        for start in range(0, len(asking), 1024):
            at = asking[start : start + 1024]
            near = (queries[at] ** 2).sum(1)[:, None] + (points**2).sum(1) - 2 * queries[at] @ points.T
            distances = np.concatenate([best[at], np.maximum(near, 0)], axis=1)
            names = np.concatenate([found[at], np.broadcast_to(rows, near.shape)], axis=1)
            order = np.argsort(distances, axis=1, kind="stable")[:, :count]
            best[at], found[at] = np.take_along_axis(distances, order, 1), np.take_along_axis(names, order, 1)


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, count: int, relax: float, longest: float) -> pd.DataFrame:
    if vectors.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    points, asked = np.stack(vectors["vector"]), np.stack(queries["vector"])
    scale = longest or 1.0
    height = np.sqrt(np.maximum(1 - ((points / scale) ** 2).sum(1), 0))
    tree = VantagePointTree(np.column_stack([points / scale, height]))
    # a query's own length doesn't change its order, so all get length one
    unit = asked / np.linalg.norm(asked, axis=1)[:, None]
    # the spare places hold the query itself and vectors that rounding puts out of order
    found, _ = tree.search(np.column_stack([unit, np.zeros(len(unit))]), 2 * count + 2, relax)
    query, place = np.nonzero(found >= 0)
    rows = found[query, place]
    out = pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[query], "vec_id": vectors["vec_id"].to_numpy()[rows], "score": (asked[query] * points[rows]).sum(axis=1)})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(count)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id, embedding``; a query is never its own neighbour.
    Returns ``query_id, rank, vec_id, score``, nearest first and ties by the
    smaller vec_id.  Rows whose id or vector is null, or whose vector is zero
    or has a null or non-finite component, take no part.  All vectors need
    the same number of components.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    # of equal vectors only the first can be among the nearest
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1).drop("copy")
    size, longest = vectors.agg(F.count("*"), F.max(F.expr("sqrt(aggregate(vector, 0d, (s, x) -> s + x * x))"))).first()
    shards, blocks = -(-size // SHARD_ROWS) or 1, -(-queries.count() // SHARD_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = indexed.select("*", part(shards).alias("shard")).select("*", every(blocks).alias("block"))
    right = queries.select("*", part(blocks).alias("block")).select("*", every(shards).alias("shard"))
    search = partial(_search_shard, count=count, relax=relax, longest=longest or 0.0)
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        lambda a, b: search(a, b), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that can be compared."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return rows.where(f"vec_id is not null and vector is not null and {finite} and exists(vector, x -> x <> 0)")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

"""Nearest vectors by inner product, found with one vantage-point tree per shard.

A tree splits its vectors by their distance from a vantage point. If ``d`` is the distance
of a query from that point and ``t`` its distance from the worst neighbour found so far,
the triangle inequality rules out a side that lies farther than ``t`` from the query.
``reach`` scales ``t``: at 1 the search is exact, below 1 it looks at less. One more
coordinate gives all vectors the same length, which turns the largest inner product into
the smallest distance.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

SHARD_ROWS = 8_192
QUERY_ROWS = 16_384
LEAF_ROWS = 128
REACH = 0.9


class VantageTree:
    """Distinct vectors of a shard; each knows the smallest ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float, keep: int):
        order = np.argsort(ids, kind="stable")
        distinct, where = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(where.ravel(), kind="stable")
        held = np.split(ids[order][by_vector], np.cumsum(np.bincount(where.ravel()))[:-1])
        self.radius, self.nodes = radius, []
        self.vectors, self.order = distinct.astype(np.float64), np.arange(len(distinct))
        self.lengths = (self.vectors**2).sum(axis=1)
        self.root = self._split(0, len(distinct))
        self.vectors = self.vectors[self.order]
        self.ids = [held[k][:keep] for k in self.order]

    def _split(self, start: int, end: int) -> int:
        if end - start <= LEAF_ROWS:
            self.nodes.append((start, end, None, 0.0, 0.0, -1, -1))
            return len(self.nodes) - 1
        rows = self.order[start:end]
        point = rows[len(rows) // 2]
        lift = np.sqrt(np.maximum(self.radius**2 - self.lengths, 0))
        vantage = np.append(self.vectors[point], lift[point])
        distance = np.sqrt(np.maximum(2 * self.radius**2 - 2 * (self.vectors[rows] @ vantage[:-1] + lift[rows] * vantage[-1]), 0))
        by_distance = np.argsort(distance, kind="stable")
        self.order[start:end], distance = rows[by_distance], distance[by_distance]
        half = len(rows) // 2
        inner, outer = self._split(start, start + half), self._split(start + half, end)
        self.nodes.append((start, end, vantage, distance[half - 1], distance[half], inner, outer))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows of the ``k`` best distinct vectors of each query; unused places have a score of minus infinity."""
        best, rows = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        constant = self.radius**2 + (queries**2).sum(axis=1)

        def visit(node: int, who: np.ndarray) -> None:
            if not len(who):
                return
            start, end, vantage, inside, outside, inner, outer = self.nodes[node]
            if vantage is None:
                scores = np.concatenate([best[who], queries[who] @ self.vectors[start:end].T], axis=1)
                found = np.concatenate([rows[who], np.broadcast_to(np.arange(start, end), (len(who), end - start))], axis=1)
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best[who], rows[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
                return
            distance = np.sqrt(np.maximum(constant[who] - 2 * queries[who] @ vantage[:-1], 0))
            near = distance <= (inside + outside) / 2
            visit(inner, who[near])
            visit(outer, who[~near])
            worst = reach * np.sqrt(np.maximum(constant[who] - 2 * best[who].min(axis=1), 0)) + 1e-9
            visit(outer, who[near & (outside - distance <= worst)])
            visit(inner, who[~near & (distance - inside <= worst)])

        visit(self.root, np.arange(len(queries)))
        return best, rows


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` of the vectors that are not null or zero and hold finite numbers only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(fit).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def nearest(vectors: DataFrame, is_query: Column, folder: str, k: int = 20, reach: float = REACH) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row of ``vectors`` where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores are ordered
    by ``vec_id``. See :func:`usable_vectors` for rows that take no part; of vectors of
    different lengths, only those of the commonest length do. Every vector is indexed.
    """
    usable = usable_vectors(vectors)
    size = usable.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    common = size.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    radius = float(np.sqrt(common["longest"]))
    usable = usable.where(F.size("embedding") == common["n"])
    shards, groups = -(-common["rows"] // SHARD_ROWS), -(-common["rows"] // QUERY_ROWS)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), radius, k + 1)
        return pd.DataFrame({"shard": [key[0]], "tree": [pickle.dumps(tree)]})

    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    trees = usable.withColumn("shard", place(shards, 0)).groupBy("shard").applyInPandas(build, "shard long, tree binary")
    trees = stored(trees, f"{folder}/trees")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "queries": [np.stack(rows["embedding"]).tobytes()]})

    asked = usable.join(vectors.where(is_query).select("vec_id").distinct(), "vec_id", "left_semi").withColumn("group", place(groups, 1))
    asked = asked.groupBy("group").applyInPandas(pack, "ids binary, queries binary")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, ids, queries in zip(*(batch.column(c) for c in ("tree", "ids", "queries")), strict=True):
                tree = pickle.loads(packed.as_py())  # written by this job
                ids, queries = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(queries.as_py()).reshape(-1, common["n"])
                for at in range(0, len(ids), 512):
                    yield _answers(tree, ids[at : at + 512], queries[at : at + 512], k, reach)

    found = asked.join(trees, "shard").select("tree", "ids", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> pa.RecordBatch:
    best, rows = tree.search(queries, k + 1, reach)  # one more, as a query may find itself
    who, place = np.nonzero(np.isfinite(best))
    rows = rows[who, place]
    scores = (tree.vectors[rows] * queries[who]).sum(axis=1)  # summed alike for equal vectors, wherever they are
    times = np.fromiter((len(tree.ids[r]) for r in rows), np.int64, len(rows))
    who, scores = np.repeat(who, times), np.repeat(scores, times)
    found = np.concatenate([tree.ids[r] for r in rows]) if len(rows) else np.empty(0, np.int64)
    other = found != ids[who]
    who, scores, found = who[other], scores[other], found[other]
    order = np.lexsort((found, -scores, who))
    who, scores, found = who[order], scores[order], found[order]
    first = np.searchsorted(who, who)
    top = np.arange(len(who)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(ids[who[top]]), pa.array(found[top]), pa.array(scores[top])], names=["query_id", "vec_id", "score"])


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, run_dir(spark, "nearest"))

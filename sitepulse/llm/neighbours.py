"""Nearest vectors by inner product, over stable random projections.

Vectors are projected to a few dimensions with Gaussian weights and indexed by a
kd-tree. A query takes projected neighbours in order of distance and checks them
on the original vectors. The squared ratio of projected to true distance follows
a chi-square distribution, so the search stops once a vector nearer than the
worst one kept would almost surely have shown up already.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import read_table


DIMENSIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.9
LEAF_SIZE = 64
INDEX_ROWS = 12_500
QUERY_ROWS = 1_500


def chi_square_share(x: float) -> float:
    """Share of a chi-square distribution of ``DIMENSIONS`` degrees that lies below ``x``."""
    term = total = 1.0
    for k in range(1, DIMENSIONS // 2):
        term *= x / 2 / k
        total += term
    return 1 - math.exp(-x / 2) * total if x < 700 else 1.0


class ProjectedTree:
    """Distinct vectors by projected position, each with the smallest ids that share it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        order = np.argsort(ids)
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        rows = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        _, first, which = np.unique(rows, return_index=True, return_inverse=True)
        by_vector = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[by_vector], np.arange(len(first) + 1))
        # The nearest ``keep`` can hold no more than that many of equal vectors, the smallest ids.
        self.ids = [ids[by_vector[a:min(b, a + keep)]] for a, b in zip(starts[:-1], starts[1:])]
        self.vectors, self.keep = vectors[first].astype(np.float64), keep
        # One more coordinate makes all lengths equal; then the nearest vector has the largest inner product.
        squares = (self.vectors**2).sum(1)
        self.top = squares.max()
        lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(0, self.top - squares))])
        self.weights = np.random.default_rng(8).normal(size=(lifted.shape[1], DIMENSIONS))
        self.points = lifted @ self.weights
        leaves, open_ = [], [np.arange(len(self.points))]
        while open_:
            part = open_.pop()
            if len(part) <= LEAF_SIZE:
                leaves.append(part)
                continue
            widest = np.ptp(self.points[part], axis=0).argmax()
            split = np.argpartition(self.points[part, widest], len(part) // 2)
            open_ += [part[split[:len(part) // 2]], part[split[len(part) // 2:]]]
        self.leaves = leaves
        self.low = np.array([self.points[leaf].min(0) for leaf in leaves])
        self.high = np.array([self.points[leaf].max(0) for leaf in leaves])

    def nearest(self, query_id: int, query: np.ndarray) -> list[tuple[int, float]]:
        """(id, inner product) of the nearest vectors found, other than the query's own id, nearest first."""
        length = float(query @ query)
        scale = math.sqrt(self.top / length) if length else 1.0  # order is the same for a scaled query
        point = (query * scale) @ self.weights[:-1]
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = (gaps**2).sum(1)
        order = np.argsort(distance)
        scores, places, at, step = np.zeros(0), np.zeros(0, np.int64), 0, 8
        while at < len(order):
            if len(scores) >= self.keep:
                worst = 2 * self.top - 2 * scale * scores.min()
                if worst <= 0 or chi_square_share(distance[order[at]] / worst) >= CONFIDENCE:
                    if distance[order[at]] > 0:
                        break
            rows = np.concatenate([self.leaves[i] for i in order[at:at + step]])
            places = np.concatenate([places, rows])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            if len(scores) > self.keep:  # all that tie with the last one kept stay, up to rounding
                best = scores >= np.partition(scores, -self.keep)[-self.keep] - 1e-9 * self.top / scale
                scores, places = scores[best], places[best]
            at += step
        # Summed row by row, equal vectors have equal scores in every block.
        scores = (self.vectors[places] * query).sum(1)
        found = [(id_, score) for place, score in zip(places.tolist(), scores.tolist())
                 for id_ in self.ids[place].tolist() if id_ != query_id]
        return sorted(found, key=lambda x: (-x[1], x[0]))[:self.keep - 1]


def is_searchable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, *, id_column: str = "vec_id",
                       vector_column: str = "embedding", count: int = 20) -> DataFrame:
    """The ``count`` nearest vectors of every row that ``queries`` selects, among all other rows.

    Returns (query_id, rank, vec_id, score), nearest first from rank 1, ties to
    the smaller id. The score is the inner product in double precision. Rows
    without an id, and vectors that are null, zero or hold null or non-finite
    components take no part. Only vectors of equal length are compared.

    Queries and indexed vectors meet in blocks of a fixed size: each task builds
    the tree of one index block and searches it for one block of queries.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where(F.col("vec_id").isNotNull() & is_searchable(F.col("vector")))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    index_blocks, query_blocks = math.ceil(total / INDEX_ROWS) or 1, math.ceil(asked / QUERY_ROWS) or 1
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.withColumn("index_block", block(index_blocks, 1)).withColumn("query_block", every(query_blocks))
    asking = rows.where("asks").withColumn("query_block", block(query_blocks, 2)).withColumn(
        "index_block", every(index_blocks))
    both = indexed.withColumn("asks", F.lit(False)).unionByName(asking).withColumn("size", F.size("vector"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = []
        if asks.any() and not asks.all():
            tree = ProjectedTree(ids[~asks], matrix[~asks], count + 1)
            for query_id, query in zip(ids[asks].tolist(), matrix[asks].astype(np.float64)):
                found += [(query_id, *hit) for hit in tree.nearest(query_id, query)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    near = both.groupBy("index_block", "query_block", "size").applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)

"""Approximate nearest neighbours by stable random projections and a kd-tree.

A Gaussian projection to few dimensions scales squared distances by a chi-square variable. So the
tree over projected points is searched outwards from the query, every point met is compared by its
true distance, and the search ends when a point as near as the k-th best, but still unseen, would
lie this close in the projection with at least the wanted probability. One tree deals the table into cells,
and each cell has a tree of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evoforest.session import checkpoint_dir

LEAF_POINTS = 64


def chi_square_quantile(p: float, dims: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with probability ``p``."""
    low, high = 0.0, 100.0 * dims
    for _ in range(100):
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(dims // 2))
        low, high = ((low + high) / 2, high) if below < p else (low, (low + high) / 2)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_POINTS:
            leaves.append(rows)
        else:
            own = points[rows]
            order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def projection(length: int, dims: int) -> np.ndarray:
    return np.random.default_rng(8).normal(size=(length, dims))


class CellTree:
    """A kd-tree over the projected space whose leaves are the parts that the table is dealt into.

    It is fitted on a sample, and every row belongs to exactly one cell. Node ``i`` has the children
    ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, points: np.ndarray, depth: int):
        inner, dims = (1 << depth) - 1, points.shape[1]
        self.depth, self.dim, self.cut = depth, np.zeros(inner, np.int64), np.zeros(inner)
        low, high = np.full((2 * inner + 1, dims), -np.inf), np.full((2 * inner + 1, dims), np.inf)
        rows = {0: points}
        for i in range(inner):
            own = rows.pop(i)
            d = self.dim[i] = np.argmax(np.ptp(own, axis=0)) if len(own) else 0
            self.cut[i] = np.median(own[:, d]) if len(own) else 0.0
            below = own[:, d] < self.cut[i] if len(own) else np.empty(0, bool)
            for child, part in ((2 * i + 1, below), (2 * i + 2, ~below)):
                rows[child], low[child], high[child] = own[part], low[i], high[i]
            high[2 * i + 1, d] = low[2 * i + 2, d] = self.cut[i]
        self.low, self.high = low[inner:], high[inner:]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.dim[node]] >= self.cut[node]
            node = 2 * node + 1 + right
        return node - len(self.cut)

    def near(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The cells that come within the squared distance ``reach`` of a point."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return np.flatnonzero((gap ** 2).sum(axis=1) <= reach)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int,
           dims: int, certainty: float) -> list[tuple[int, int, float]]:
    """``(query_id, vec_id, distance)`` of the k nearest found of each query, itself left out.

    ``bounds`` holds a distance for each query within which it has k neighbours already."""
    points, limit = vectors @ projection(vectors.shape[1], dims), chi_square_quantile(certainty, dims)
    leaves = kd_leaves(points)
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    found = []
    for query_id, query, point, worst in zip(query_ids.tolist(), queries, queries @ projection(vectors.shape[1], dims), bounds.tolist()):
        gaps = (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(gaps):
            if gaps[leaf] > limit * worst ** 2:
                break
            rows = leaves[leaf]
            distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            near = (ids[rows] != query_id) & (distances <= worst)
            if near.any():
                best_ids, best = np.append(best_ids, ids[rows][near]), np.append(best, distances[near])
                order = np.lexsort((best_ids, best))[:k]
                best_ids, best = best_ids[order], best[order]
                worst = min(worst, best[-1]) if len(best) == k else worst
        found += [(query_id, i, d) for i, d in zip(best_ids.tolist(), best.tolist())]
    return found


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["v"].combine_chunks() if isinstance(table, pa.Table) else table.column("v")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, is_query: str, k: int = 10, dims: int = 8, certainty: float = 0.98,
            cell_rows: int = 20_000, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows found for each row that the SQL condition ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance in double precision; ties go to the smaller id. Vectors that
    are null, zero, or hold nulls or non-finite numbers take no part, and vectors of different
    length are not compared. Rows with equal ids count once; if their vectors differ, the smallest counts.
    ``certainty`` is how likely each true neighbour is found.

    The projected space is cut once into cells of about ``cell_rows`` rows, by a tree fitted on at most
    ``sample_rows`` rows. A query first looks for neighbours in its own cell. How far the k-th of these is tells which other
    cells the stopping test still allows, and only there the search goes on.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
              .select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
              .where("forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x != 0)")
              .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("length", F.size("v")))
    total = usable.count()
    depth = min(16, max(0, (max(1, total) - 1) // cell_rows).bit_length())
    sample: dict[int, list] = {}
    if depth:
        for row in usable.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toLocalIterator():
            sample.setdefault(row["length"], []).append(row["v"])
    trees = {n: CellTree(np.array(v) @ projection(n, dims), depth) for n, v in sample.items()}
    shared, limit = vectors.sparkSession.sparkContext.broadcast(trees), chi_square_quantile(certainty, dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            cells = np.zeros(batch.num_rows, np.int64)
            for n in np.unique(length):
                if n in shared.value:
                    own = batch.filter(pa.array(length == n))
                    cells[length == n] = shared.value[n].cell_of(_matrix(own) @ projection(n, dims))
            yield pa.record_batch([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    placed = usable.mapInArrow(place, "vec_id long, v array<double>, length int, cell long").checkpoint()
    # Equal vectors cannot be parted by a cut, so large cells are dealt into several parts.
    parts = placed.groupBy("length", "cell").agg(F.ceil(F.count("*") / (2 * cell_rows)).alias("parts"))
    rows = placed.join(parts, ["length", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    key = ["length", "cell", "part"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left["vec_id"].to_numpy(), _matrix(left), right["vec_id"].to_numpy(), _matrix(right), right["bound"].to_numpy(),
                       k, dims, certainty) if left.num_rows and right.num_rows else []
        return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    def look(queries: DataFrame) -> DataFrame:
        queries = queries.select(*[F.col(c).alias(c) for c in ("vec_id", "v", "bound", *key)])  # columns of its own
        return (rows.select("vec_id", "v", *key).groupBy(*key).cogroup(queries.groupBy(*key))
                .applyInArrow(run, "query_id long, vec_id long, score double"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for length, v, bound in zip(*(batch.column(c).to_pylist() for c in ("length", "v", "bound"))):
                tree = shared.value.get(length)
                cells.append([0] if tree is None else tree.near(np.array(v) @ projection(length, dims), limit * bound ** 2).tolist())
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    queries = rows.where(is_query).withColumn("bound", F.lit(float("inf")))
    if depth:
        home = look(queries).groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("far")).where(F.col("n") == k)
        queries = queries.drop("bound").join(home.select(F.col("query_id").alias("vec_id"), F.col("far").alias("bound")), "vec_id", "left")
    known = queries.select("vec_id", "v", "length", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    everywhere = (known.mapInArrow(visit, "vec_id long, v array<double>, length int, bound double, cells array<long>")
                  .withColumn("cell", F.explode("cells")).join(parts, ["length", "cell"])
                  .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return look(everywhere).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into halves, and each half is assigned to the nearest of its own centroids, so
that few centroids make many cells. A query visits cells by rising sum of its two distances,
found one after the other with a heap, until they hold enough entries; these are then ranked
by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.common import bounded_sample, ship_library, written

#: Centroids of each half; the index has this number squared of cells.
CENTROIDS = 128
#: Vectors that the centroids are fitted on, chosen by a hash of their ids if there are more.
TRAIN_ROWS = 10_000
#: Unless told otherwise, a query's cells hold this share of all vectors, and at least so many.
VISIT_SHARE, VISIT_ROWS = 0.5, 1_000
#: Queries sent to every task at once; more take further passes over the index.
QUERY_BLOCK = 20_000


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def fit_centroids(points: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Lloyd's k-means from random points; a centroid without points stays where it is."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass
class Cells:
    """Both centroid tables and how many vectors each cell holds."""
    halves: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the vectors' halves to their centroids."""
        at = self.halves[0].shape[1]
        return squared_distances(vectors[:, :at], self.halves[0]), squared_distances(vectors[:, at:], self.halves[1])

    def reach(self, first: np.ndarray, second: np.ndarray, wanted: int) -> float:
        """The summed distance up to which a query's cells hold the wanted number of vectors."""
        a, b = first.argsort(), second.argsort()
        x, y, counts = first[a].tolist(), second[b].tolist(), self.counts[a][:, b].tolist()
        heap, found, total = [(x[0] + y[0], 0, 0)], 0, 0.0
        while heap and found < wanted:
            total, i, j = heapq.heappop(heap)
            found += counts[i][j]
            if j + 1 < len(y):
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):  # each pair of centroids is reached in one way only
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        return total


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("vector").flatten(), float).reshape(batch.num_rows, -1)


def build_index(rows: DataFrame) -> tuple[DataFrame, Cells]:
    """The rows (id, vector) with their cell, written in order of cells, and the cells."""
    train = bounded_sample(rows, "id", TRAIN_ROWS).toPandas().sort_values("id")
    points = np.array(train["vector"].tolist(), float)
    at = max(1, points.shape[1] // 2)
    cells = Cells((fit_centroids(points[:, :at], CENTROIDS), fit_centroids(points[:, at:], CENTROIDS)))
    shape = tuple(map(len, cells.halves))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = cells.distances(_vectors(batch))
                cell = np.ravel_multi_index((first.argmin(1), second.argmin(1)), shape)
                yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32())], names=["id", "vector", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(assign, f"id bigint, vector {kind}, cell int")
    index = written(placed.repartitionByRange("cell", "id").sortWithinPartitions("cell"), "vector-index")
    counts = index.groupBy("cell").count().toPandas()  # one row a cell, however many vectors
    cells.counts = np.bincount(counts["cell"], counts["count"], np.prod(shape)).astype(int).reshape(shape)
    return index, cells


class Nearest:
    """The k nearest vectors of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.bounds = k, np.full(queries, np.inf)
        self.held, self.size = [(np.zeros(0, int), np.zeros(0), np.zeros(0, int))], 0

    def add(self, query: np.ndarray, distance: np.ndarray, found: np.ndarray) -> None:
        self.held.append((query, distance, found))
        self.size += len(query)
        if self.size > 200_000 + 2 * self.k * len(self.bounds):
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, distance, found = map(np.concatenate, zip(*self.held))
        order = np.lexsort((found, distance, query))
        query, distance, found = query[order], distance[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.bounds[query[place == self.k - 1]] = distance[place == self.k - 1]
        keep = place < self.k
        self.held, self.size = [(query[keep], distance[keep], found[keep])], int(keep.sum())
        return self.held[0]


def search(index: DataFrame, cells: Cells, queries: DataFrame, k: int, visit_share: float = VISIT_SHARE) -> DataFrame:
    """(query_id, vec_id, score): nearest visited vectors of each query, k or more per query.

    `queries` has the columns id and vector. They are sent to all tasks in blocks of bounded
    size; each task ranks its cells' entries for the queries that visit them.
    """
    wanted = max(VISIT_ROWS, int(visit_share * cells.counts.sum()))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = [np.inf if visit_share >= 1 else cells.reach(a, b, wanted) for a, b in zip(*cells.distances(_vectors(batch)))]
            yield pa.record_batch([*batch.columns, pa.array(reach, pa.float64())], names=["id", "vector", "reach"])

    kind = queries.schema["vector"].dataType.simpleString()
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    planned = written(queries.repartition(tasks, "id").mapInArrow(plan, f"id bigint, vector {kind}, reach double"), "queries")
    blocks = max(1, -(-planned.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        some = planned.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        ids, reach = some["id"].to_numpy(), some["reach"].to_numpy()
        vectors = np.array(some["vector"].tolist(), float).reshape(len(some), sum(c.shape[1] for c in cells.halves))
        shared = index.sparkSession.sparkContext.broadcast((ids, vectors, reach * (1 + 1e-12), cells.distances(vectors)))

        def rank(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, vectors, reach, (first, second) = shared.value
            best = Nearest(len(ids), k)
            for batch in batches:
                entries, names = _vectors(batch) if batch.num_rows else None, batch.column("id").to_numpy()
                cell = batch.column("cell").to_numpy()
                cuts = np.flatnonzero(np.diff(cell)) + 1
                for s, e in zip([0, *cuts], [*cuts, len(cell)]):
                    if s == e:
                        continue
                    i, j = divmod(int(cell[s]), len(cells.halves[1]))
                    visit = np.flatnonzero(first[:, i] + second[:, j] <= reach)
                    rough = squared_distances(vectors[visit], entries[s:e])
                    q, v = np.nonzero((rough <= best.bounds[visit, None] ** 2 * (1 + 1e-6) + 1e-6)
                                      & (ids[visit, None] != names[s:e]))
                    exact = np.sqrt(((vectors[visit[q]] - entries[s + v]) ** 2).sum(1))
                    best.add(visit[q], exact, names[s + v])
            query, distance, near = best.result()
            yield pa.record_batch([pa.array(ids[query]), pa.array(near), pa.array(distance)],
                                  names=["query_id", "vec_id", "score"])

        part = index.mapInArrow(rank, "query_id bigint, vec_id bigint, score double")
        found = part if found is None else found.unionByName(part)
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, *, id_col: str = "vec_id",
                       vector_col: str = "embedding", visit_share: float = VISIT_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors found for each query.

    A query visits the cells nearest to it until they hold `visit_share` of all vectors; with 1 it visits
    all, and the result is exact.

    `is_query` is a condition on the table's columns that picks the queries. Score is the
    Euclidean distance in double precision; ties go to the smaller id; fewer rows come out where
    there are fewer other vectors. Left out are rows without an id and vectors that are null,
    zero, hold null or non-finite numbers, or differ in length from most others. Repeated rows count once. Of
    equal vectors, only the k + 1 with the smallest ids can be among the nearest, so only those
    are indexed. An empty table gives an empty result.
    """
    ship_library(vectors.sparkSession)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & usable & F.exists(vector_col, lambda x: x != 0))
    rows = written(rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                               F.coalesce(is_query, F.lit(False)).alias("query")).distinct(), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score"))
    rows = rows.filter(F.size("vector") == lengths["n"])
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = written(rows.select("id", "vector", place.alias("place")).filter(F.col("place") <= k + 1)
                      .select("id", "vector"), "distinct-vectors")
    index, cells = build_index(entries)
    found = search(index, cells, rows.filter("query").select("id", "vector"), k, visit_share)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments; their means and deviations bound its inner
product with any other vector: within a segment of length L the product is at
most ``L * (mean * mean' + deviation * deviation')``. Few long segments are tried
first, then more and shorter ones, and the exact product is worked out only for
vectors that can still enter some query's best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks at once.
QUERY_BLOCK = 4096
#: Vectors that give the first lower bounds of the best scores.
SEED_VECTORS = 2048
#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)


def quantised(column: str, scale: int = 256):
    """Every component as the whole number below ``scale`` times it."""
    return F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))


def _usable(column: str):
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & (F.size(column) > 0) & ~bad


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that their inner product is the bound."""
    cuts = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))
    size = np.diff(cuts).astype(float)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / size
    spread = np.maximum(np.add.reduceat(x * x, cuts[:-1], axis=1) / size - mean * mean, 0)
    return np.hstack([mean, np.sqrt(spread)]) * np.sqrt(np.tile(size, 2))


class _Search:
    """The best k of the vectors seen so far, for one block of queries of equal length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.k, self.floor = ids, queries, k, floor.copy()
        self.levels = [(n, _statistics(queries, n)) for n in LEVELS if 2 * n < queries.shape[1]]
        self.slack = 1e-6 * (1 + np.linalg.norm(queries, axis=1))
        self.best = np.empty((0, 3), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for segments, own in self.levels:
            bound = own @ _statistics(vectors, segments).T
            slack = self.slack[:, None] * (1 + np.linalg.norm(vectors, axis=1))
            able = (bound + slack >= self.floor[:, None]).any(axis=0)
            ids, vectors = ids[able], vectors[able]
            if not len(ids):
                return
        score = self.queries @ vectors.T
        score[self.ids[:, None] == ids] = -np.inf
        if len(ids) > self.k:  # what is below this batch's own best k cannot be in the result
            self.floor = np.maximum(self.floor, np.partition(score, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((score >= self.floor[:, None]) & np.isfinite(score))
        found = np.column_stack([row, ids[column], score[row, column].astype(np.int64)]).astype(np.int64)
        self.best = _top(np.vstack([self.best, found]), self.k)
        rows, counts = np.unique(self.best[:, 0], return_counts=True)
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.floor[rows[full]] = np.maximum(self.floor[rows[full]], self.best[last[full], 2])


def _top(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows (query, vector, score) of each query, ties to the smaller vector id."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    _, first, counts = np.unique(found[:, 0], return_index=True, return_counts=True)
    return found[np.arange(len(found)) - np.repeat(first, counts) < k]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, best first.

    Both frames hold ``vec_id`` (long) and ``vector`` (array of whole doubles).
    A query is not compared with rows of its own id, nor with vectors of another
    length; ties go to the smaller id. Products must stay below 2^53. Queries
    are taken in blocks of ``QUERY_BLOCK``, each searched against all vectors.
    """
    spark = queries.sparkSession
    queries = queries.withColumn("n", F.size("vector"))
    blocks = queries.groupBy("n", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)).alias("h")).count().collect()
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for n, low, high in _ranges([(r["n"], r["h"], r["count"]) for r in blocks]):
        part = queries.where(
            (F.col("n") == n) & F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)).between(low, high)
        )
        rows = part.select("vec_id", "vector").toArrow()
        ids, block = _matrix(rows.combine_chunks().to_batches(), n)
        like = vectors.where(F.size("vector") == n)
        seed = like.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEED_VECTORS).toArrow()
        seeds, sample = _matrix(seed.combine_chunks().to_batches(), n)
        start = _Search(ids, block, k, np.full(len(ids), -np.inf))
        start.levels = []
        start.add(seeds, sample)
        sent = spark.sparkContext.broadcast((ids, block, start.floor))

        def search(batches: Iterator[pa.RecordBatch], sent=sent, n=n) -> Iterator[pa.RecordBatch]:
            ids, block, floor = sent.value
            state = _Search(ids, block, k, floor)
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    state.add(*_matrix([batch.slice(at, 2048)], n))
            row, vec, score = state.best.T
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(vec), pa.array(score)], names=["query_id", "vec_id", "score"]
            )

        found = found.union(like.select("vec_id", "vector").mapInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _ranges(counts: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Hash ranges of each vector length that hold about ``QUERY_BLOCK`` queries at most."""
    for n in sorted({c[0] for c in counts}):
        low, held = 0, 0
        for _, h, count in sorted(c for c in counts if c[0] == n):
            if held and held + count > QUERY_BLOCK:
                yield n, low, h - 1
                low, held = h, 0
            held += count
        yield n, low, 1 << 20


def _matrix(batches: list[pa.RecordBatch], n: int) -> tuple[np.ndarray, np.ndarray]:
    if not batches:
        return np.empty(0, np.int64), np.empty((0, n))
    ids = np.concatenate([b.column(0).to_numpy() for b in batches])
    flat = [b.column(1).flatten().to_numpy(zero_copy_only=False) for b in batches]
    return ids, np.concatenate(flat).reshape(-1, n)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` closest other embeddings of every fiftieth one, by inner product of whole-number vectors.

    Embeddings that are null, empty, or hold a null or non-finite component take no part.
    """
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .where(_usable("embedding"))
        .select("vec_id", quantised("embedding").alias("vector"))
    )
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k)

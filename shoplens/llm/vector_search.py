"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, each summed up by its mean and deviation.
From these alone, the distance of two vectors is at least the root of the
sum of ``length * ((mean difference)^2 + (deviation difference)^2)`` over the
segments, so their inner product, (|q|^2 + |x|^2 - distance^2) / 2, has an
upper bound. Candidates are tried coarse to fine: few segments first, more
for those that may still reach the query's k-th best score, and the exact
product only for the survivors. No candidate that belongs to the result can
be dropped.

Queries go to the tasks in blocks of bounded size. Every task reads its
candidates once per block and returns its best rows, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (2, 8, 16)  # segments, coarse to fine


def quantized(vector: str = "embedding", scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector holds null, NaN or an infinity."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, values)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, weighted so that products of rows bound inner products."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1)
    return np.concatenate([np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * p.shape[1] ** 0.5 for p in parts], axis=1)


class QueryBlock:
    """Queries of one dimension with the best candidates met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, s) for s in LEVELS] if vectors.shape[1] else []
        self.scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(ids)
        self.found: list[np.ndarray] = [np.empty(0, np.int64)] * len(ids)
        self.least = np.full(len(ids), -np.inf)  # a score that k candidates are known to reach

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the candidates that may belong to the result."""
        levels = [segment_statistics(vectors, s) for s in LEVELS] if vectors.shape[1] else []
        slack = 1e-9 * (1 + np.abs(vectors).sum(axis=1) * np.abs(self.vectors).max(initial=0))  # rounding
        for q, query in enumerate(self.vectors):
            left = np.flatnonzero(ids != self.ids[q])
            for own, theirs in zip(self.levels, levels):
                if np.isneginf(self.least[q]) or not len(left):
                    break
                left = left[theirs[left] @ own[q] + slack[left] >= self.least[q]]
            if not len(left):
                continue
            scores = np.concatenate([self.scores[q], vectors[left] @ query])
            found = np.concatenate([self.found[q], ids[left]])
            best = np.lexsort((found, -scores))[: self.k]
            self.scores[q], self.found[q] = scores[best], found[best]
            if len(best) == self.k:
                self.least[q] = max(self.least[q], scores[best[-1]])

    def forget(self) -> None:
        """Drop the candidates but keep the scores they prove reachable."""
        self.scores = [np.empty(0, np.int64)] * len(self.ids)
        self.found = [np.empty(0, np.int64)] * len(self.ids)


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors, by dimension."""
    lengths = vectors.value_lengths().to_numpy()
    ids = ids.to_numpy()
    for size in np.unique(lengths):
        own = np.flatnonzero(lengths == size)
        yield ids[own], vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), size)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 20_000) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    Both frames have ``vec_id`` and ``vector`` (an array of longs). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``; fewer rows where there are fewer candidates. Rows
    with a null id or vector take no part, a row is no candidate for a query
    of its own id, and vectors are compared with those of their own length.
    Repeated rows are candidates each; a repeated query is answered once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // block) or 1
    found = None
    for number in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        starts = []
        for batch in own.to_batches():
            for ids, matrix in _matrices(batch["vec_id"], batch["vector"]):
                start = QueryBlock(ids, matrix, k)
                for at in range(0, min(len(ids), 2000), 500):  # queries are candidates too: a first bound for all
                    start.offer(ids[at : at + 500], matrix[at : at + 500])
                start.forget()
                starts.append(start)
        shared = vectors.sparkSession.sparkContext.broadcast(starts)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            open_blocks = {b.vectors.shape[1]: b for b in shared.value}
            for b in open_blocks.values():
                b.forget()
            for batch in batches:
                for ids, matrix in _matrices(batch["vec_id"], batch["vector"]):
                    if matrix.shape[1] in open_blocks:
                        open_blocks[matrix.shape[1]].offer(ids, matrix)
            for b in open_blocks.values():
                sizes = [len(f) for f in b.found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(b.ids, sizes)), pa.array(np.concatenate(b.found)), pa.array(np.concatenate(b.scores))],
                    ["query_id", "vec_id", "score"],
                )

        part = vectors.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

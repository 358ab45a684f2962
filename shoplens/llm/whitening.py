"""Whiten embedding vectors: uncorrelated components of unit variance.

The covariance of two dimensions follows from variances alone:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Tasks therefore only sum
squares, one per dimension and per pair of dimensions, of integers centred
near their mean. These sums are exact whatever the order of rows or tasks; the
small distance between that centre and the true mean is taken out
afterwards, exactly as well. What reaches the driver has the size of the
covariance matrix.

Vectors of different lengths are fitted and whitened apart.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

BATCH_VALUES = 1 << 20


def quantized(vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * x) + shift`` of every component; null if the vector holds null, NaN or an infinity."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, values)


@dataclass
class Fit:
    """What vectors of one length have in common."""

    count: int
    centre: np.ndarray  # integers nearest to the means
    offset: np.ndarray  # count * (mean - centre), exact
    axes: np.ndarray | None = None  # a column per component
    values: np.ndarray | None = None  # their eigenvalues
    explained: np.ndarray | None = None
    identity_error: float | None = None

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the centre; plain Python integers where squares could leave 64 bits."""
        near = vectors - self.centre
        return near if np.abs(near).max(initial=0) < 1 << 20 else near.astype(object)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Components of unit variance; NaN for those without variance."""
        exact = (vectors - self.centre) - self.offset / self.count
        scale = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return exact @ self.axes / scale


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of one vector length each, with their vectors as a matrix of bounded size."""
    for batch in batches:
        lengths = batch["x"].value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            own = np.flatnonzero(lengths == length)
            step = max(1, BATCH_VALUES // int(length))
            for at in range(0, len(own), step):
                rows = batch.take(pa.array(own[at : at + step]))
                yield rows, rows["x"].flatten().to_numpy().reshape(-1, length)


def _totals(vectors: DataFrame, summed: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sums over all vectors, by vector length, of what ``summed`` makes of a matrix (one number per position)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = defaultdict(lambda: 0)
        for _, matrix in _matrices(batches):
            totals[matrix.shape[1]] = totals[matrix.shape[1]] + summed(matrix)
        for length, total in totals.items():
            values = pa.array([str(v) for v in total.tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), length)), pa.array(np.arange(len(total))), values], ["length", "place", "total"]
            )

    parts = vectors.select("x").mapInArrow(add, "length long, place long, total string")
    totals = parts.groupBy("length", "place").agg(F.sum(F.col("total").cast(kind)).alias("total")).toPandas()
    return {int(n): own.sort_values("place")["total"].to_numpy() for n, own in totals.groupby("length")}


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions, in the order of ``np.triu_indices``."""
    columns = np.ascontiguousarray(y.T)
    own = [(columns * columns).sum(axis=1)]
    for i in range(len(columns) - 1):
        both = columns[i] + columns[i + 1 :]
        own.append((both * both).sum(axis=1))
    return np.concatenate(own)


def covariance(squares: np.ndarray, fit: Fit) -> np.ndarray:
    """The covariance matrix from sums of squares around the centre (see :func:`_pair_squares`).

    ``count^2`` times each variance is an integer and computed as such.
    """
    n, size = fit.count, len(fit.centre)
    first, second = np.triu_indices(size, 1)
    offsets = fit.offset.astype(object)
    offsets = np.concatenate([offsets, offsets[first] + offsets[second]])
    variances = n * squares.astype(object) - offsets * offsets
    own, both = variances[:size], variances[size:]
    matrix = np.zeros((size, size))
    matrix[np.arange(size), np.arange(size)] = [v / n**2 for v in own]
    matrix[first, second] = matrix[second, first] = [v / (2 * n**2) for v in both - own[first] - own[second]]
    return matrix


def fit_whitening(vectors: DataFrame, components: int = 16) -> dict[int, Fit]:
    """Fit every vector length in ``vectors``, a frame of distinct integer vectors ``x``, which is read four times."""
    counted = _totals(vectors, lambda m: np.concatenate([[len(m)], m.sum(axis=0)]), "decimal(38,0)")
    fits = {}
    for length, total in counted.items():
        n, sums = int(total[0]), [int(v) for v in total[1:]]
        centre = [(2 * s + n) // (2 * n) for s in sums]
        fits[length] = Fit(n, np.array(centre, np.int64), np.array([s - n * c for s, c in zip(sums, centre)], np.int64))
    squares = _totals(vectors, lambda m: _pair_squares(fits[m.shape[1]].centred(m)), "decimal(38,0)")
    for length, fit in fits.items():
        matrix = covariance(np.array([int(v) for v in squares[length]], object), fit)
        values, axes = np.linalg.eigh(matrix)
        best = np.argsort(-values, kind="stable")[:components]
        least = length * np.finfo(float).eps * values.max()  # below it a value is a rounding error of zero
        fit.axes, fit.values = axes[:, best], np.where(values[best] > least, values[best], 0)
        fit.explained = fit.values / np.trace(matrix) if values.max() > 0 else np.zeros(len(best))

    def products(matrix: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(fits[matrix.shape[1]].whiten(matrix))
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    for length, total in _totals(vectors, products, "double").items():
        fit, size = fits[length], len(fits[length].values)
        mean = total[:size].astype(float) / fit.count
        error = total[size:].astype(float).reshape(size, size) / fit.count - np.outer(mean, mean) - np.diag(fit.values > 0)
        fit.identity_error = float(np.abs(error).max())
    return fits


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten ``embedding`` on the covariance of its distinct quantized vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns a row per vector and component, at most ``components`` of them:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum of ``(n * x - sum)^2`` over the dimensions,
    exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity, at most, as measured).

    Vectors that are null, empty or hold null, NaN or infinite entries are
    left out. Repeated vectors count once in the fit and keep their rows.
    Components without variance, as in a table of equal vectors, have a null
    ``whitened``. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    sound = vectors.select("vec_id", quantized().alias("x")).where("size(x) > 0")
    # Parquet packs the narrow range of the integers; a checkpoint would not.
    out = f"{checkpoint_root(spark)}/distinct-vectors-{uuid.uuid4().hex}"
    sound.select("x").distinct().write.parquet(out)
    shared = spark.sparkContext.broadcast(fit_whitening(spark.read.schema("x array<long>").parquet(out), components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _matrices(batches):
            fit = shared.value[matrix.shape[1]]
            near, n, size = fit.centred(matrix), fit.count, len(fit.values)
            squares, cross = (near * near).sum(axis=1).astype(object), (near @ fit.offset).astype(object)
            exact = n * n * squares - 2 * n * cross + sum(int(v) ** 2 for v in fit.offset)
            deviation = pa.array([v if v < 1 << 63 else None for v in exact.tolist()], pa.int64())
            each = pa.array(np.repeat(np.arange(len(matrix)), size))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(each),
                    pa.array(fit.whiten(matrix).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(matrix))),
                    pa.array(np.full(len(each), fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return sound.mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )

"""Embedding whitening with an exact covariance, found from variances alone.

Vectors are put on an integer grid, so that sums can be exact.  The covariance
of two dimensions follows from three variances (the polarisation identity)::

    2 cov(a, b) = var(a + b) - var(a) - var(b)

so one kind of aggregate is enough: the squared, centred values of every
dimension and of every sum of two dimensions.  Tasks add them up as integers,
Spark adds up the tasks' sums, and only dimensions squared many numbers reach the
Spark driver, which assembles the matrix and finds its eigenvectors.

The fit uses each distinct grid vector once, so copies don't weigh more; every
row is then projected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.plans.warehouse import materialize

#: A vector's entry c becomes the whole number floor(c * GRID) + SHIFT.
GRID, SHIFT = 64, 1_000_000
#: Rows that a task turns into a matrix at a time.
ROWS = 4096

_exact = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with per-dimension ``sums``, and the directions by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def residuals(self, grid: np.ndarray) -> np.ndarray:
        """``n * x - sums`` for each row x: the exact distance from the mean, times n."""
        farthest = self.n * max(int(grid.max(initial=0)), -int(grid.min(initial=0))) + max(map(abs, self.sums), default=0)
        return _numbers(grid, farthest) * self.n - np.array(self.sums, grid.dtype if farthest < 2**62 else object)

    def project(self, grid: np.ndarray) -> np.ndarray:
        """The whitened values of each row, one column for each direction."""
        return (self.residuals(grid) / self.n).astype(np.float64) @ self.directions / np.sqrt(self.variances)


def _numbers(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as they are if results up to ``largest`` fit 64 bits, else as unbounded integers."""
    return values if largest < 2**62 else values.astype(object)


def on_grid(vectors: DataFrame, vector_col: str, grid_col: str) -> DataFrame:
    """Rows whose vector is complete and finite, with the vector on the integer grid in ``grid_col``."""
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = vectors.where(F.col(vector_col).isNotNull() & ~bad)
    return whole.withColumn(grid_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * GRID) + SHIFT))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their last column, lists of equal length, as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _sum_rows(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The exact sums, over all rows of ``fit``, of the integers that ``of`` sums up for a matrix of some rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, grid in _matrices(batches):
            part = of(grid).astype(object)
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total.tolist()), _exact)], ["place", "part"])

    parts = fit.mapInArrow(add, "place int, part decimal(38,0)").groupBy("place").agg(F.sum("part").alias("total"))
    return [int(row["total"]) for row in parts.orderBy("place").collect()]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums up the squared centred values of every dimension and then of every sum of two dimensions."""

    def of(grid: np.ndarray) -> np.ndarray:
        y = grid - centre
        y = _numbers(y, len(y) * (2 * int(np.abs(y).max(initial=0))) ** 2)
        pairs = [((y[:, [i]] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(y.shape[1])]
        return np.concatenate([(y**2).sum(axis=0), *pairs])

    return of


def covariance(n: int, off_centre: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, each entry rounded once, from exact sums over n centred rows.

    ``off_centre`` has the sums of the centred values, which are not quite zero
    because the centre is a whole number; ``squares`` those of :func:`_squares`.
    """
    size = len(off_centre)
    own = [n * squares[i] - off_centre[i] ** 2 for i in range(size)]
    found = np.diag([v / n**2 for v in own])
    place = size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[place] - (off_centre[i] + off_centre[j]) ** 2
            found[i, j] = found[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            place += 1
    return found


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """The whitening of the distinct grid vectors in the only column of ``fit``; None without any variance.

    Directions whose variance is zero but for rounding are left out, so there may
    be fewer than ``components``.
    """
    n = fit.count()
    if not n:
        return None
    sums = _sum_rows(fit, lambda grid: _numbers(grid, len(grid) * int(np.abs(grid).max(initial=0))).sum(axis=0))
    centre = [(2 * s + n) // (2 * n) for s in sums]
    squares = _sum_rows(fit, _squares(np.array(centre, np.int64)))
    matrix = covariance(n, [s - n * c for s, c in zip(sums, centre)], squares)
    if not len(matrix):
        return None
    variances, directions = np.linalg.eigh(matrix)
    total = np.trace(matrix)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > total * len(matrix) * np.finfo(float).eps]
    if not len(order):
        return None
    return Whitening(n, sums, variances[order], directions[:, order], variances[order] / total)


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity: its largest entry off by that much."""
    shared, size = fit.sparkSession.sparkContext.broadcast(whitening), len(whitening.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, grid in _matrices(batches):
            white = shared.value.project(grid)
            total += white.T @ white
        yield pa.record_batch([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["place", "part"])

    parts = fit.mapInArrow(products, "place int, part double").groupBy("place").agg(F.sum("part").alias("total"))
    found = np.array([row["total"] for row in parts.orderBy("place").collect()]).reshape(size, size) / whitening.n
    return float(np.abs(found - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened values, one row for each of the first ``components`` directions.

    Columns: the id, ``component`` (from 1), ``n`` (distinct grid vectors),
    ``deviation`` (sum over dimensions of (n * x - sums)^2, exact, as a decimal),
    ``whitened``, ``explained`` (the direction's share of the variance) and
    ``identity_error``.  Rows whose vector is null or holds a null or non-finite
    entry are left out; repeated rows and rows without an id are projected like any
    other; other columns are ignored.  An empty table, or one whose vectors are all
    equal, gives an empty result.  All vectors must have one length.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type),
        T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()),
        T.StructField("identity_error", T.DoubleType()),
    ])
    rows = on_grid(vectors.select(F.col(id_col), F.col(vector_col).alias("__vector")), "__vector", "__grid").select(id_col, "__grid")
    fit = materialize(rows.select("__grid").distinct())
    lengths = fit.select(F.min(F.size("__grid")), F.max(F.size("__grid"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"{vector_col} has vectors of {lengths[0]} to {lengths[1]} entries")
    whitening = fit_whitening(fit, components)
    if whitening is None:
        return spark.createDataFrame([], schema)
    error = identity_error(fit, whitening)
    shared, size = spark.sparkContext.broadcast(whitening), len(whitening.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part, grid in _matrices(batches):
            far = fitted.residuals(grid)
            far = _numbers(far, far.shape[1] * int(np.abs(far).max(initial=0)) ** 2)
            deviation = (far**2).sum(axis=1)
            exact = pa.array(deviation).cast(_exact) if deviation.dtype != object else pa.array(map(Decimal, deviation.tolist()), _exact)
            each = np.repeat(np.arange(len(grid)), size)
            yield pa.record_batch(
                [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(grid))),
                    pa.array(np.full(len(each), fitted.n)),
                    exact.take(pa.array(each)),
                    pa.array(fitted.project(grid).ravel()),
                    pa.array(np.tile(fitted.explained, len(grid))),
                    pa.array(np.full(len(each), error)),
                ],
                schema.names,
            )

    return rows.mapInArrow(project, schema)

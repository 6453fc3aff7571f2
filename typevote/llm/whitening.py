"""Whitening of embedding vectors, with covariances from exact integer sums.

Vectors are moved to an integer grid, so every sum is exact whatever the order in
which tasks add it up. Covariances of two dimensions come from variances alone:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.llm.words import limit_batches

#: Grid steps in one unit of an embedding, and what is added to keep usual values positive.
STEPS, SHIFT = 1024, 100_000

#: Entries beyond this size have no place on the grid and count as not finite.
LARGEST = float(1 << 50)

#: Centred values below this can be squared and summed over a batch in 64 bits.
SQUARES_FIT = 1 << 24

#: A component with less than this share of the variance has none, apart from rounding.
LEAST_SHARE = 1e-12

EXACT = pa.decimal128(38, 0)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def grid(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(entries * STEPS).astype(np.int64) + SHIFT).reshape(len(column), -1)


def summable(values: np.ndarray) -> np.ndarray:
    """The same integers, as Python's own where squares could exceed 64 bits."""
    return values if not values.size or np.abs(values).max() < SQUARES_FIT else values.astype(object)


def _exact(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], EXACT)


def _sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for part in parts:
        if part.num_rows:
            total = total + grid(part.column(0)).astype(object).sum(0)
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _exact(total)], ["a", "total"])


def _squares(centre: np.ndarray):
    """For each dimension, and each sum of two, the sum of squared centred values."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        total = np.zeros((size, size), object)
        for part in parts:
            x = summable(grid(part.column(0)) - centre) if part.num_rows else np.zeros((0, size), np.int64)
            for a in range(size):
                total[a, a] += int((x[:, a] ** 2).sum())
                total[a, a + 1:] += ((x[:, a:a + 1] + x[:, a + 1:]) ** 2).sum(0)
        a, b = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), _exact(total[a, b])],
                                         ["a", "b", "total"])
    return batches


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. Means are kept as whole grid steps and an exact remainder."""

    rows: int
    centre: np.ndarray  #: by dimension: the mean, rounded to a grid step
    rest: np.ndarray  #: by dimension: sum of the values less ``rows`` times the centre (Python integers)
    directions: np.ndarray  #: by dimension and component: unit eigenvectors, largest variance first
    variances: np.ndarray  #: by component
    total: float  #: variance of all dimensions together

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total).tolist()

    def apply(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's whitened components, and its exact squared distance from the mean times ``rows`` squared."""
        x = grid(column) - self.centre
        away = x - self.rest.astype(float) / self.rows
        return away @ self.directions / np.sqrt(self.variances), ((x.astype(object) * self.rows - self.rest) ** 2).sum(1)


def usual_length(vectors: DataFrame, vector: str) -> int | None:
    """The most frequent length of usable vectors (of equally frequent ones the largest); None without any."""
    length = F.size(vector).alias("length")
    counts = vectors.where(usable(vector)).select(length).where("length > 0").groupBy("length").count()
    first = counts.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else None


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn the mean and the main components of all given vectors, which must be usable and of one length.

    Repeated rows count each time. Each task sends one number for each pair of
    dimensions. Components without variance are left out; None when none is left.
    """
    limit_batches(vectors)
    column = vectors.select(vector)
    rows = column.count()
    sums = column.mapInArrow(_sums, "a int, total decimal(38,0)").groupBy("a").agg(F.sum("total").alias("total"))
    sums = [int(r["total"]) for r in sums.orderBy("a").collect()]
    if not rows or not sums:
        return None
    centre = np.array([(2 * s + rows) // (2 * rows) for s in sums], np.int64)
    rest = np.array([s - rows * int(c) for s, c in zip(sums, centre)], object)
    squares = column.mapInArrow(_squares(centre), "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(
        F.sum("total").alias("total"))
    squares = {(r["a"], r["b"]): int(r["total"]) for r in squares.collect()}

    def spread(a: int, b: int) -> int:
        """Variance of a dimension, or of the sum of two, times ``rows`` squared."""
        return rows * squares[a, b] - (rest[a] if a == b else rest[a] + rest[b]) ** 2

    covariance = np.empty((len(sums), len(sums)))
    for a, b in squares:
        shared = spread(a, a) if a == b else Fraction(spread(a, b) - spread(a, a) - spread(b, b), 2)
        covariance[a, b] = covariance[b, a] = float(Fraction(shared, rows * rows))
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(covariance.trace())
    order = order[variances[order] > LEAST_SHARE * total]
    return Whitening(rows, centre, rest, directions[:, order], variances[order], total) if len(order) else None


def with_whitened(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number for each component) and ``deviation``, in place of columns of these names.

    The whitened vectors have mean 0 and the identity as covariance over the rows that
    the model was learnt from. ``deviation`` is the exact squared distance from the
    mean, in grid steps, times the squared number of those rows.
    """
    limit_batches(vectors)

    @F.arrow_udf("struct<whitened:array<double>,deviation:decimal(38,0)>")
    def applied(column: pa.Array) -> pa.Array:
        whitened, deviation = model.apply(column)
        return pa.StructArray.from_arrays([pa.array(list(whitened), pa.list_(pa.float64())), _exact(deviation)],
                                          ["whitened", "deviation"])

    names = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), applied(F.col(vector)).alias("new"))
    return rows.select(*[F.col(f"row.`{c}`") for c in names], "new.whitened", "new.deviation")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at most, in any entry."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                x = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                x = np.column_stack((np.ones(len(x)), x))
                a, b = np.triu_indices(x.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array((x.T @ x)[a, b])],
                                                 ["a", "b", "total"])

    sums = whitened.select("whitened").mapInArrow(batches, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total"))
    total = {(a, b): s for a, b, s in sums.collect()}
    rows = total[0, 0]
    return max(abs(s / rows - total[0, a] * total[0, b] / rows ** 2 - (a == b)) for (a, b), s in total.items() if a)

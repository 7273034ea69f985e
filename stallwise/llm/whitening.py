"""Whitening vectors along the principal components of their covariance.

Spark sums the vectors and then the products of what deviates from their mean. The covariance has one row for each
dimension, not for each vector, so the driver splits it into components: the polar factor of the covariance less a shift
is +1 on the space of larger eigenvalues and -1 on that of smaller ones, which gives a basis of each. Both are split
again until single components are left. The vectors then meet the components and the mean in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(matrix)
    x, least = matrix / max(np.linalg.norm(matrix), np.finfo(float).tiny), EPSILON
    for _ in range(20):
        # ``least`` is a lower bound of the singular values; the weights bring it to 1 as fast as they can.
        d = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        least = min(1.0, least * (a + b * least ** 2) / (1 + c * least ** 2))
        moved, x = np.linalg.norm(new - x), new
        if moved < EPSILON ** (1 / 3) and 1 - least < 10 * EPSILON:  # steps converge in third order
            break
    return x


def split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces of larger and smaller eigenvalues; None if all are equal to the precision of ``scale``."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    if np.linalg.norm(matrix - middle * np.eye(size)) <= 4 * EPSILON * scale:
        return None
    # The median of the diagonal halves the work; the mean always has eigenvalues on both sides.
    for shift in (np.median(np.diag(matrix)), middle, middle * (1 + 1e-9) + EPSILON * scale):
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = projector @ np.random.default_rng(size).standard_normal((size, rank))
        for _ in range(2):
            basis = projector @ np.linalg.qr(basis)[0]
        whole = np.linalg.qr(basis, mode="complete")[0]
        larger, smaller = whole[:, :rank], whole[:, rank:]
        if np.linalg.norm(smaller.T @ matrix @ larger) <= 100 * size * EPSILON * scale:
            return larger, smaller
    return None


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.linalg.norm(covariance)
    found: list[tuple[float, np.ndarray]] = []
    waiting = [np.eye(len(covariance))]
    while waiting and len(found) < most:  # larger eigenvalues come first
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        halves = split((part + part.T) / 2, scale) if len(part) > 1 else None
        if halves:
            waiting += [basis @ halves[1], basis @ halves[0]]
        else:
            found += [(v @ covariance @ v, v) for v in (basis / np.linalg.norm(basis, axis=0)).T]
    found.sort(key=lambda pair: -pair[0])
    return np.array([e for e, _ in found[:most]]), np.array([v for _, v in found[:most]]).T


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the sums ``sums`` in each dimension."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @classmethod
    def of_nothing(cls) -> Whitening:
        return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, measure, kind: str) -> np.ndarray:
    """The sum of ``measure(rows)``, a flat array, over blocks of vectors; Spark adds the blocks' arrays by place."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (measure(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if (first := next(parts, None)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array([reduce(np.add, parts, first)], pa.list_(
                pa.int64() if kind == "long" else pa.float64()))], ["sums"])

    places = (vectors.select("vector").mapInArrow(measured, f"sums array<{kind}>").select(F.posexplode("sums"))
              .groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect())
    return np.array([p["sum"] for p in places])


def fit_whitening(vectors: DataFrame, most: int) -> Whitening:
    """Principal components of ``vectors.vector``, arrays of one length; those along which nothing varies are left out.

    Driver and tasks hold matrices of the squared length.
    """
    kind = "long" if vectors.schema["vector"].dataType == T.ArrayType(T.LongType()) else "double"
    *sums, n = total(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)), kind)
    n, sums = int(n), np.array(sums)
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return (centred.T @ centred).ravel()

    covariance = total(vectors, products, "double").reshape(len(sums), -1) / n
    eigenvalues, components = principal_components(covariance, most)
    real = eigenvalues > len(sums) * EPSILON * np.trace(covariance)
    return Whitening(n, sums, components[:, real], eigenvalues[real], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    size = len(fitted.eigenvalues)
    if not size:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = total(vectors, products, "double") / fitted.n
    return float(np.abs(sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """``vectors`` with the coordinates of ``vector`` along its principal components, each of unit variance.

    ``vector`` is an array of longs or doubles. Rows whose array is null, empty or holds null, NaN or an infinity are
    dropped; all others are fitted, repeated rows each. Adds ``whitened`` (array of up to ``most`` coordinates, largest
    variance first), ``n`` and ``sums`` (rows fitted, and their sum in each dimension), ``explained`` (each component's
    share of the variance) and ``identity_error`` (largest difference of the whitened rows' covariance from the identity),
    in place of columns with these names. Arrays of different lengths are different spaces, each whitened by itself.
    """
    good = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = vectors.where((F.size("vector") > 0) & good)
    spaces = []
    for size in vectors.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():
        space = vectors.where(F.size("vector") == size["size"])
        spaces.append(_with_coordinates(space, fit_whitening(space, most)))
    return reduce(DataFrame.union, spaces or [_with_coordinates(vectors, Whitening.of_nothing())])


def _with_coordinates(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    @F.arrow_udf("array<double>")
    def apply(column: pa.Array) -> pa.Array:
        return pa.array(list(fitted.apply(matrix(column))), pa.list_(pa.float64()))

    constant = lambda values, kind: F.lit(values.tolist()).cast(f"array<{kind}>")
    return vectors.withColumns({
        "whitened": apply("vector"), "n": F.lit(fitted.n).cast("long"),
        "sums": constant(fitted.sums, vectors.schema["vector"].dataType.elementType.simpleString()),
        "explained": constant(fitted.eigenvalues / fitted.variance, "double"),
        "identity_error": F.lit(identity_error(vectors, fitted))})

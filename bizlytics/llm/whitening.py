"""Whiten embeddings: uncorrelated components of variance one, from the covariance of all different vectors.

The components are eigenvectors of the covariance, found by contour integration. A circle in the complex
plane around an interval of eigenvalues is walked in a few steps; at each the shifted covariance is solved for some
random vectors, and the sum of the solutions projects them onto the eigenvectors of that interval
(Rayleigh-Ritz then tells these apart). The number of eigenvalues in the interval is known beforehand from the
inertia of the shifted covariance, so none is missed.

Spark computes the sums over all vectors. Only the covariance, whose size depends on the dimensions
alone, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.storage import stored

#: Steps on the half circle; the other half follows by symmetry.
CONTOUR_POINTS = 8
LARGEST_LONG = 2**63 - 1


# -- eigenvectors of the largest eigenvalues ---------------------------------------------------
class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any number, from the signs of its pivots.

    The matrix is first brought to tridiagonal form by reflections, which keep its eigenvalues.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            length = np.linalg.norm(v)
            if length:
                v /= length
                a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        self.diagonal, self.beside = np.diag(a).tolist(), np.diag(a, 1).tolist()
        self.smallest = np.finfo(float).tiny ** 0.5

    def above(self, number: float) -> int:
        count, pivot = 0, 1.0
        for d, b in zip(self.diagonal, [0.0, *self.beside], strict=True):
            pivot = d - number - b * b / pivot
            if abs(pivot) < self.smallest:
                pivot = -self.smallest
            count += pivot > 0
        return count


def interval_eigenvectors(matrix: np.ndarray, low: float, high: float, count: int, size: int, known: np.ndarray,
                          rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns.

    ``size`` vectors are projected, at least ``count``; ``known`` eigenvectors are left out.
    """
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS)
    basis = np.random.default_rng(0).standard_normal((n, size))
    best = None
    for _ in range(rounds):
        projected = np.zeros((n, size))
        for turn in turns:
            shifted = (centre + radius * turn) * np.eye(n) - matrix
            projected += (radius * turn * np.linalg.solve(shifted, basis)).real / CONTOUR_POINTS
        for _ in range(2):  # once more, as rounding brings a little of the known vectors back
            projected -= known @ (known.T @ projected)
            projected, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(projected.T @ matrix @ projected)
        basis = projected @ mix
        inside = np.flatnonzero((values >= low) & (values <= high))[::-1]
        if len(inside) == count:
            vectors = basis[:, inside]
            error = np.abs(matrix @ vectors - vectors * values[inside]).max(initial=0)
            if best is not None and error >= best[0] / 2:
                return best[1:]
            best = (error, values[inside], vectors)  # go on until a round no longer helps
    if best is None:
        raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")
    return best[1:]


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that can't be told from zero in double precision are left out, so there may be fewer than ``wanted``.
    """
    n, inertia = len(matrix), Inertia(matrix)
    high = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    nothing = 8 * n * np.finfo(float).eps * high
    values, vectors, above = np.zeros(0), np.zeros((n, 0)), 0
    while above < wanted and high > nothing:
        # Each interval spans a factor of two; its end stands clear of any eigenvalue, so that the count is certain.
        low = max(high / 2, nothing)
        while low > nothing and inertia.above(low * (1 - 1e-7)) != inertia.above(low * (1 + 1e-7)):
            low *= 1 + 1e-5
        count = inertia.above(low) - above
        if count:
            near = inertia.above(low - (high - low) / 2) - inertia.above(high + (high - low) / 2)
            found, columns = interval_eigenvectors(matrix, low, high, count, min(n - above, max(near, count) + 4), vectors)
            values, vectors = np.append(values, found), np.hstack([vectors, columns])
            above += count
        high = low
    return values[:wanted], vectors[:, :wanted]


# -- sums over all vectors ---------------------------------------------------------------------
def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def whole_numbers(embeddings: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """All columns but the vector, with ``x``: floor(scale * entry) of each entry, for vectors of finite numbers only."""
    finite = F.forall(vector_col, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = embeddings.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(finite)
    return usable.withColumn("x", F.transform(vector_col, lambda e: F.floor(e.cast("double") * scale))).drop(vector_col)


def sum_vectors(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors ``x`` and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                small = x.max() < 2**40 and x.min() > -2**40  # then a batch's sum fits into a long
                part = [int(v) for v in x.sum(axis=0, dtype=np.int64 if small else object)]
                total = part if total is None else [a + b for a, b in zip(total, part, strict=True)]
                n += len(x)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"n": [n] * len(total), "dimension": np.arange(len(total), dtype=np.int32),
                                              "total": pa.array(map(Decimal, total), pa.decimal128(38, 0))})

    sums = (vectors.select("x").mapInArrow(add, "n long, dimension int, total decimal(38,0)")
            .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect())
    return (sums[0]["n"] if sums else 0), [int(r["total"]) for r in sums]


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance, with divisor n, of the vectors ``x`` less ``mean``, or of their products with ``weights``."""
    size = len(mean) if weights is None else weights.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")) - mean
                x = x if weights is None else x @ weights
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(size, dtype=np.int32), "products": pa.array(list(total), pa.list_(pa.float64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, products in zip(batch.column("dimension").to_pylist(), _matrix(batch.column("products")), strict=True):
                totals[k] = totals.get(k, 0) + products
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(totals.keys(), pa.int32()),
                                          "products": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    schema = "dimension int, products array<double>"
    rows = vectors.select("x").mapInArrow(multiply, schema).repartition("dimension").mapInArrow(add, schema).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["dimension"])]) / n


# -- the whitening -----------------------------------------------------------------------------
@dataclass
class Whitening:
    """What turns a vector of whole numbers into its components."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def weights(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean times n squared, exact; null beyond a long's range."""
        largest = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * largest**2 <= LARGEST_LONG else object
        distance = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(d) if d <= LARGEST_LONG else None for d in (distance * distance).sum(axis=1)]


def fit_whitening(different: DataFrame, components: int) -> Whitening | None:
    """Learn the components from a table of different vectors ``x``; None if there are none."""
    n, sums = sum_vectors(different)
    if not n:
        return None
    mean = np.array([s / n for s in sums])
    v = covariance(different, n, mean)
    values, vectors = largest_eigenpairs((v + v.T) / 2, components)
    fit = Whitening(n, sums, vectors, values, values / max(np.trace(v), np.finfo(float).tiny), 0.0)
    if len(values):
        fit.identity_error = float(np.abs(covariance(different, n, mean, fit.weights) - np.eye(len(values))).max())
    return fit


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: vec_id, component (from 1, by falling variance), n, deviation, whitened,
    explained and identity_error.

    Entries are rounded down to multiples of 1/``scale``. The components are learned from each different vector once: n of
    them. deviation is the squared distance from their mean, times n squared. explained is the component's
    share of the variance. identity_error is how far the covariance of the whitened vectors is from the identity.

    Null and empty vectors and those with null or non-finite entries are left out, and so are vectors that are not of the most common
    length (of several, the longest). Components without variance don't exist, so equal vectors give no
    rows. Repeated rows give repeated rows; other columns are ignored.
    """
    rows = whole_numbers(embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")), "vector", scale)
    different = stored(rows.select("x").distinct(), "vectors")
    length = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = 0 if length is None else length["length"]
    fit = fit_whitening(different.where(F.size("x") == size), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fit is None or not len(fit.values) or not batch.num_rows:
                continue
            x, k = _matrix(batch.column("x")), len(fit.values)
            repeat = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(repeat)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(repeat), fit.n), "deviation": pa.array(fit.deviations(x), pa.int64()).take(pa.array(repeat)),
                "whitened": ((x - fit.mean) @ fit.weights).ravel(), "explained": np.tile(fit.explained, len(x)),
                "identity_error": np.full(len(repeat), fit.identity_error)})

    return rows.where(F.size("x") == size).select("vec_id", "x").mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

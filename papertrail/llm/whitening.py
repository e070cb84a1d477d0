"""Whitening of embeddings: principal components that each have variance 1.

The vectors' scatter about their mean is summed up exactly, in whole numbers.
A pivoted Cholesky factorisation turns it into a triangular factor, and
one-sided Jacobi rotations make that factor's columns orthogonal. Their squared
lengths are the eigenvalues, their directions the components. Working on the
factor instead of the scatter keeps small eigenvalues as accurate as large ones.

Only sums over all vectors reach the driver, at most one number for each pair
of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.tables import load_table

#: Entries become whole numbers: this many to a unit, moved up by the offset.
STEPS, OFFSET = 64, 1_000_000
#: Whole numbers up to this size are exact as doubles.
_EXACT = 1 << 53

_ROWS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of whole numbers.

    ``components`` has one unit vector a column, by falling ``variances``.
    ``total`` is the variance of all dimensions together.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.count) @ (self.components / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Each vector's squared distance from the mean, times the squared number of vectors: a whole number."""
        return ((self.count * x - self.sums) ** 2).sum(axis=1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, x)``: vectors of finite entries, as whole numbers.

    Null vectors and those with a null or non-finite entry are left out, and so
    are vectors that don't have the commonest number of entries (of equally
    common ones, the largest).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = embeddings.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    sizes = kept.groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return kept.filter(F.size("embedding") == (common.size if common else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type = np.int64) -> np.ndarray:
    """The sum of ``measure`` over all vectors: a matrix of ``kind``, added up in each task and then row by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            rows = pa.array([row.tobytes() for row in total], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], ["row", "values"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, kind) for v in rows.column("values").to_pylist())
        return pa.table({"row": rows.column("row")[:1], "values": pa.array([total.tobytes()], pa.binary())})

    schema = "row int, values binary"
    rows = vectors.select("x").mapInArrow(run, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r["values"], kind) for r in sorted(rows)])


def scatter(x: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, exactly; in doubles where these are exact and faster."""
    largest = int(np.abs(x).max())
    if largest * largest * len(x) < _EXACT:
        x = x.astype(float)
    return (x.T @ x).astype(np.int64)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T`` equal to a positive semidefinite matrix.

    Each step takes the row with the most variance left, so the factor is
    triangular in that order of rows. It ends when only rounding is left and
    has one column for each independent dimension.
    """
    size = len(matrix)
    left, factor = matrix.diagonal().copy(), np.zeros((size, size))
    smallest = left.max(initial=0.0) * size * np.finfo(float).eps
    waiting = np.ones(size, bool)
    for step in range(size):
        row = int(np.where(waiting, left, -1.0).argmax())
        if left[row] <= smallest:
            return factor[:, :step]
        waiting[row] = False
        factor[row, step] = np.sqrt(left[row])
        rest = matrix[waiting, row] - factor[waiting, :step] @ factor[row, :step]
        factor[waiting, step] = rest / factor[row, step]
        left[waiting] -= factor[waiting, step] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, max_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal (one-sided Jacobi).

    A sweep meets every pair once, in rounds of disjoint pairs, as in a
    tournament.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    count = columns.shape[1]
    places = np.arange(count)
    for _ in range(max_sweeps):
        worst = 0.0
        for _ in range(count - 1):
            i, j = places[: count // 2], places[: count // 2 - 1 : -1]
            a, b = columns[:, i], columns[:, j]
            product, squares = (a * b).sum(axis=0), ((a * a).sum(axis=0), (b * b).sum(axis=0))
            sizes = np.sqrt(squares[0] * squares[1])
            turn = np.abs(product) > tolerance * sizes
            worst = max(worst, (np.abs(product[turn]) / sizes[turn]).max(initial=0.0))
            slope = (squares[1] - squares[0]) / np.where(turn, 2 * product, 1.0)
            tangent = np.where(turn, np.copysign(1.0, slope) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            places[1:] = np.roll(places[1:], 1)
        if worst <= tolerance * len(factor):
            break
    return columns[:, : factor.shape[1]]


def fit_whitening(vectors: DataFrame, k: int = 32) -> Whitening | None:
    """Whitening by the ``k`` strongest components of ``vectors`` (see ``whole_vectors``); None without vectors.

    Products are taken of differences from the whole number nearest the mean,
    so they are small and exact; what that number is off by is taken out of
    their sums.
    """
    found = sum_over(vectors, lambda x: np.concatenate((np.full((1, x.shape[1]), len(x)), x.sum(axis=0)[None])))
    if not len(found):
        return None
    count, sums = int(found[0, 0]), found[1]
    middle = (2 * sums + count) // (2 * count)
    products = sum_over(vectors, lambda x: scatter(x - middle))
    off = (sums - count * middle).astype(object)
    covariance = (count * products.astype(object) - np.outer(off, off)).astype(float) / count / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:k]
    components = columns[:, order] / np.sqrt(variances[order])
    return Whitening(count, sums, components, variances[order], float(covariance.trace()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``vectors``; ``whitened`` has one entry a component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                whitened = pa.FixedSizeListArray.from_arrays(model.whiten(x).ravel(), len(model.variances))
                columns = [batch.column(0), pa.array(model.deviations(x)), whitened.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whitened_rows(embeddings: DataFrame, k: int = 32) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for all vectors that can be used.

    ``explained`` is the component's share of all variance. ``identity_error``
    tells how far the whitened vectors' covariance is from the identity at
    most, measured over all of them. Dimensions that don't vary, or only with
    others, give no component; a table without variance gives no rows.
    """
    vectors = whole_vectors(embeddings)
    model = fit_whitening(vectors, k)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], _ROWS)
    products = sum_over(vectors, lambda x: (w := model.whiten(x)).T @ w, np.float64)
    error = float(np.abs(products / model.count - np.eye(len(model.variances))).max())
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str, k: int = 32) -> DataFrame:
    """Every embedding in up to ``k`` whitened components, one row each."""
    return whitened_rows(load_table(spark, sf_dir, "embeddings"), k)

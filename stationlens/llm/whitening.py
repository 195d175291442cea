"""Whitening: vectors on their principal components, each scaled to variance one.

Sums and products are added up as whole numbers over all vectors, so the
covariance is exact before it is rounded once. Its pivoted Cholesky factor is
rotated by one-sided Jacobi until its columns are at right angles; their squared
lengths are the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.vectors import finite_vectors, matrices
from stationlens.session import ship_package

SCALE, OFFSET = 1024, 100_000
#: Rows multiplied at once; their products' sums fit 64 bits.
ROWS = 1024

_OUT = "vec_id long, component int, deviation decimal(38,0), whitened double"
_ARROW_OUT = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.float64())])


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers: SCALE times their value, rounded down, plus OFFSET."""
    return np.floor(SCALE * vectors).astype(np.int64) + OFFSET


def _totals(rows: DataFrame, dim: int, measure: Callable[[np.ndarray], np.ndarray], exact: bool) -> list:
    """The sum over all rows of the numbers that measure gives for a matrix of them; whole numbers if exact."""
    kind, arrow = ("decimal(38,0)", pa.decimal128(38, 0)) if exact else ("double", pa.float64())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in matrices(batches, dim, ROWS):
            part = measure(vectors)
            part = part.astype(object) if exact else part
            total = part if total is None else total + part
        if total is not None:
            values = [Decimal(x) for x in total] if exact else total
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(values, arrow)], names=["place", "total"])

    sums = rows.select("embedding").mapInArrow(add_up, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r.total) if exact else r.total for r in sums.orderBy("place").collect()]


def _products(y: np.ndarray) -> np.ndarray:
    """y'y of whole numbers, exactly; products of doubles are exact, and much faster, while their sums stay below 2**53."""
    if len(y) * int(np.abs(y).max()) ** 2 < 2**53:
        doubles = y.astype(float)
        return (doubles.T @ doubles).astype(np.int64)
    return y.T @ y


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """F with FF' = matrix: a triangular factor whose rows are put back in the matrix's order.

    The largest remaining diagonal entry is the next pivot. It has as many
    columns as the matrix has rank, within rounding.
    """
    left, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * np.trace(matrix)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and their unit eigenvectors as columns, by one-sided Jacobi rotations."""
    columns = cholesky(covariance).T.copy()
    rotated = True
    while rotated:
        rotated = False
        for p in range(len(columns) - 1):
            for q in range(p + 1, len(columns)):
                a, b, c = columns[p] @ columns[p], columns[q] @ columns[q], columns[p] @ columns[q]
                if abs(c) <= 4 * np.finfo(float).eps * np.sqrt(a * b):
                    continue
                rotated = True
                zeta = (b - a) / (2 * c)
                tangent = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                cosine = 1 / np.hypot(1.0, tangent)
                turn = np.array([[cosine, -cosine * tangent], [cosine * tangent, cosine]])
                columns[[p, q]] = turn @ columns[[p, q]]
    lengths = np.sqrt((columns**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    units = (columns[order] / lengths[order, None]).T
    # The largest part of each component is positive, so that a rerun gives the same signs.
    return lengths[order] ** 2, units * np.sign(units[np.abs(units).argmax(axis=0), np.arange(units.shape[1])])


def whitened_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's values on the first components, by falling variance, each scaled to variance one.

    vectors holds vec_id and embedding; other columns are ignored. Returns one
    row for each vector and component: vec_id, component from 1, n (vectors),
    deviation (the exact squared distance of n times the vector from the sum of
    all), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of whitened is from the identity at
    most). Values are those of `whole`. Vectors that are null or hold a null or
    non-finite component take no part; repeated rows count each time. A
    component without any variance has null whitened and explained 0. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows, dim = finite_vectors(vectors)
    if not dim:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    n, *sums = _totals(rows, dim, lambda v: np.append(len(v), whole(v).sum(axis=0)), exact=True)
    # Vectors are centred on whole numbers first; what is left of the mean is below one and taken off exactly.
    middle = np.array([s // n for s in sums])
    rest = [s - n * int(m) for s, m in zip(sums, middle, strict=True)]
    upper = np.triu_indices(dim)
    products = _totals(rows, dim, lambda v: _products(whole(v) - middle)[upper], exact=True)
    covariance = np.zeros((dim, dim))
    for i, j, product in zip(*(axis.tolist() for axis in upper), products, strict=True):
        covariance[i, j] = covariance[j, i] = (n * product - rest[i] * rest[j]) / n**2
    variances, units = principal_components(covariance)
    kept = min(components, dim)
    variances, units = variances[:kept], units[:, :kept]
    scaled, mean = units / np.sqrt(variances), np.array([r / n for r in rest])

    def whiten(v: np.ndarray) -> np.ndarray:
        return (whole(v) - middle - mean) @ scaled

    def moments(v: np.ndarray) -> np.ndarray:
        values = whiten(v)
        return np.append(values.sum(axis=0), values.T @ values)

    found = len(variances)
    totals = np.array(_totals(rows, dim, moments, exact=False)) / n
    spread = totals[found:].reshape(found, found) - np.outer(totals[:found], totals[:found])
    error = float(np.abs(spread - np.eye(found)).max(initial=0.0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, v in matrices(batches, dim, ROWS):
            y = whole(v) - middle
            squares, crossed = (y * y).sum(axis=1).tolist(), (y @ np.array(rest)).tolist()
            own = sum(r * r for r in rest)
            deviation = [Decimal(n * n * s - 2 * n * c + own) for s, c in zip(squares, crossed, strict=True)]
            values = np.full((len(v), kept), np.nan)
            values[:, :found] = whiten(v)
            at = np.repeat(np.arange(len(v)), kept)
            columns = [
                block["vec_id"].take(pa.array(at)),
                pa.array(np.tile(np.arange(1, kept + 1), len(v)), pa.int32()),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(at)),
                pa.array(values.ravel(), from_pandas=True),
            ]
            yield pa.record_batch(columns, schema=_ARROW_OUT)

    shares = np.append(variances / np.trace(covariance), np.zeros(kept - found)).tolist() if found else [0.0] * kept
    return rows.mapInArrow(write, _OUT).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

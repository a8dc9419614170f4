"""Whitened principal components of embeddings.

Vectors become whole numbers, so that equal ones are found exactly and their sums
are exact. The centred scatter of the distinct vectors is factored by pivoted
Cholesky, and one-sided Jacobi rotations make the columns of that triangular factor
orthogonal. Their squared lengths are then the eigenvalues of the covariance, and
their directions its components. Neither the scatter's eigenvectors nor its inverse
are computed, which keeps small eigenvalues accurate.

Only sums, matrices and components of d by d numbers, for vectors of d, pass through
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.storage import stored

SCALE = 256
#: Partial results of tasks meet in so many tasks before they reach the driver.
MERGED = 8
_LONGEST = float(1 << 62)


def whole_numbers(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a column as whole numbers, by their length: rows and matrix.

    Null vectors, and those that hold a null, a non-finite entry or one too large
    for a 64-bit number, are left out.
    """
    size = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(column).cast(pa.float64())
    values = np.floor(flat.fill_null(np.nan).to_numpy(zero_copy_only=False) * SCALE)
    begin = np.cumsum(size) - size
    found = {}
    for n in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == n)
        matrix = values[begin[rows][:, None] + np.arange(n)]
        good = (np.abs(matrix) < _LONGEST).all(axis=1)
        if good.any():
            found[int(n)] = rows[good], matrix[good].astype(np.int64)
    return found


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum over all rows x (binary, 64-bit) of what `of` gives for matrices of them.

    Tasks add up their own rows; their results are added in MERGED tasks, and the driver adds the rest.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = b"".join(batch["x"].slice(at, 4096).to_pylist())
                found = of(np.frombuffer(part, dtype=np.int64).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x.as_buffer(), dtype=kind) for batch in batches for x in batch["total"]]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts[1:], parts[0]).tobytes()], pa.binary())], ["total"])

    parts = rows.select("x").mapInArrow(partial, "total binary").repartition(MERGED).mapInArrow(merged, "total binary")
    return sum(np.frombuffer(r.total, dtype=kind) for r in parts.collect())


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L of a positive semi-definite matrix, L @ L.T, by pivoted Cholesky.

    Its rows stand in the matrix's order; sorted by pivot they form a triangle. It has as many columns as
    the matrix has rank.
    """
    rest, columns = matrix.copy(), []
    least = np.finfo(float).eps * len(matrix) * max(matrix.diagonal().max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(matrix), -1)


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns after plane rotations that make them orthogonal, longest first.

    A sweep rotates each pair of columns once; pairs without a common column go together.
    """
    count = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((factor.shape[0], count))
    columns[:, : factor.shape[1]] = factor
    ring = np.arange(count)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(count - 1):
            a, b = ring[: count // 2], ring[count // 2 :][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            worst = max(worst, (np.abs(xy[turn]) / size[turn]).max(initial=0))
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring[1:] = np.roll(ring[1:], 1)
        if worst < 1e-14:
            break
    order = np.argsort(-(columns * columns).sum(axis=0), kind="stable")
    return columns[:, order[: factor.shape[1]]]


@dataclass(frozen=True)
class Whitening:
    """n distinct vectors with sums per dimension, and their components (columns), eigenvalues and shares of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def fit(embeddings: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from every distinct vector once; None if no two vectors differ.

    Vectors of another length than most (the longer of equally frequent ones) are left out.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (_, x) in whole_numbers(batch["embedding"]).items():
                held = pa.array([row.tobytes() for row in x], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), size)), held], ["size", "x"])

    vectors = embeddings.select("embedding").mapInArrow(distinct, "size long, x binary").distinct()
    vectors = stored(embeddings.sparkSession, vectors, "distinct-vectors")
    usual = vectors.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None or usual["count"] < 2:
        return None
    size, n = usual["size"], usual["count"]
    vectors = vectors.where(F.col("size") == size)
    sums = _summed(vectors, lambda x: x.sum(axis=0), size, np.int64)
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _summed(vectors, scatter, size, np.float64).reshape(size, size) / n
    columns = orthogonal_columns(cholesky(covariance))[:, :components]
    values = (columns * columns).sum(axis=0)
    columns = columns / np.sqrt(values)
    columns *= np.where(columns[np.abs(columns).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
    model = Whitening(n, sums, columns, values, values / np.trace(covariance), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return (white.T @ white).ravel()

    found = _summed(vectors, products, size, np.float64).reshape(len(values), -1) / n
    return Whitening(n, sums, columns, values, model.explained, float(np.abs(found - np.eye(len(values))).max()))


def whiten(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    component counts from 1 by falling eigenvalue. whitened is the centred vector's
    place along the component, in standard deviations. deviation is the exact sum of
    (n * x - sum)^2 over the dimensions, null where 64 bits can't hold it. explained
    is the component's share of the variance; identity_error tells how far the
    covariance of all whitened components is from the identity.

    Vectors that are null, of another length than the model's, or hold entries that
    are null or not finite get no row. Repeated rows and null ids are kept. Without a
    model, or with vectors of lower rank, there are no rows for the missing components.
    """
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole_numbers(batch["embedding"]).get(len(model.sums)) if model else None
            if found is None:
                continue
            rows, x = found
            count = len(model.eigenvalues)
            apart = model.n * x - model.sums
            fits = ((x * float(model.n) - model.sums) ** 2).sum(axis=1) < 0.999 * 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(rows)).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.n)),
                deviation.take(each),
                pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(len(each), model.identity_error)),
            ], names)

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(whitened, schema)

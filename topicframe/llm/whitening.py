"""Whitening of embeddings, with a covariance found from squares alone (by polarisation).

Components are rounded down to whole multiples of 1/256, so every sum is exact and doesn't depend
on how the rows are dealt out. For every dimension, and for the sum of every two dimensions, the
squares of the centred values are added up. The variance of a sum, less the variances of its
parts, is twice their covariance, which gives the whole matrix. Only sums leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.llm.tables import stored
from topicframe.llm.vectors import finite, matrix

#: Steps that a component's unit is cut into.
SCALE = 256
COMPONENTS = 4
_SUMS = "dims int, place int, total decimal(38,0)"


def _safe(values: np.ndarray, bits: int) -> np.ndarray:
    """The whole numbers, as Python's own if sums of their squares times 2^`bits` may pass 63 bits."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if 2 * most.bit_length() + bits < 62 else values.astype(object)


def _totals(batches: Iterator[pa.RecordBatch], sums: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """`sums` of all rows of a task, added up for each length of vectors; rows come as `dims, x`."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        dims = batch.column(0).to_numpy()
        for size in np.unique(dims).tolist():
            found = sums(matrix(batch.column(1).filter(pa.array(dims == size)))).astype(object)
            held[size] = held[size] + found if size in held else found
    for size, total in held.items():
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(total), size, np.int32)), pa.array(np.arange(len(total), dtype=np.int32)),
                pa.array([int(t) for t in total], pa.decimal128(38, 0)),
            ],
            names=["dims", "place", "total"],
        )


def _summed(rows: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """The totals of all rows in order of place, for each length of vectors."""
    parts = rows.select("dims", "x").mapInArrow(lambda batches: _totals(batches, sums), _SUMS)
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("dims", "place").agg(F.sum("total").alias("total")).orderBy("dims", "place").collect():
        found.setdefault(row.dims, []).append(int(row.total))
    return found


def count_and_sums(x: np.ndarray) -> np.ndarray:
    """The number of rows, then each dimension's sum."""
    return np.concatenate([[len(x)], _safe(x, len(x).bit_length()).sum(0)])


def squares_of_sums(y: np.ndarray) -> np.ndarray:
    """For each dimension i, and j from i on, the sum of the squares of y_i + y_j."""
    y = _safe(y, len(y).bit_length() + 2)
    return np.concatenate([((y[:, i, None] + y[:, i:]) ** 2).sum(0) for i in range(y.shape[1])])


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the squares of sums of values less their rounded means.

    `rest` is what is left of each dimension's sum after rounding: it makes the result exact.
    """
    d = len(rest)
    low, high = np.triu_indices(d)
    scatter = {}  # n times the sum of squares about the true mean, still in whole numbers
    for i, j, total in zip(low.tolist(), high.tolist(), squares, strict=True):
        scatter[i, j] = n * total - (rest[i] + rest[j]) ** 2
    out = np.zeros((d, d))
    for i, j in scatter:
        # the sum of a dimension with itself has four times its variance
        both = (4 * scatter[i, j] - scatter[i, i] - scatter[j, j]) if i != j else 2 * scatter[i, i]
        out[i, j] = out[j, i] = both / (8 * n * n)
    return out


@dataclass
class Whitening:
    """The fit for vectors of one length, with the components that have any variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, by falling variance, divided by its deviation
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row, the sum of the squares of n times a value less its dimension's sum."""
        most = max(max(map(abs, self.sums)), self.n * int(np.abs(x.astype(float)).max(initial=0)))
        if 2 * (most.bit_length() + 1) + x.shape[1].bit_length() >= 62:
            x = x.astype(object)
        return ((self.n * x - np.array(self.sums, x.dtype)) ** 2).sum(1).tolist()


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A fit for each length of vectors in the rows `dims, x` (whole numbers)."""
    sums = {d: (total[0], total[1:]) for d, total in _summed(rows, count_and_sums).items()}
    centres = {d: np.array([s // n for s in total], np.int64) for d, (n, total) in sums.items()}
    squares = _summed(rows, lambda x: squares_of_sums(x - centres[x.shape[1]]))
    fits = {}
    for d, (n, total) in sums.items():
        matrix_ = covariance(n, [s % n for s in total], squares[d])
        values, axes = np.linalg.eigh(matrix_)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        whole = float(np.trace(matrix_))
        some = values > whole * 1e-14
        fits[d] = Whitening(n, total, axes[:, some] / np.sqrt(values[some]), values[some] / (whole or 1.0))
    return fits


def _identity_errors(rows: DataFrame, fits: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened rows is from the identity, at most, for each length."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {d: np.zeros((f.axes.shape[1],) * 2) for d, f in fits.items()}
        for batch in batches:
            dims = batch.column(0).to_numpy()
            for size in np.unique(dims).tolist():
                z = fits[size].whitened(matrix(batch.column(1).filter(pa.array(dims == size))))
                held[size] += z.T @ z
        for size, total in held.items():
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), size, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                names=["dims", "place", "total"],
            )

    found = rows.select("dims", "x").mapInArrow(products, "dims int, place int, total double")
    errors: dict[int, float] = {}
    for row in found.groupBy("dims", "place").agg(F.sum("total").alias("total")).collect():
        fit = fits[row.dims]
        wanted = float(row.place % (fit.axes.shape[1] + 1) == 0)
        errors[row.dims] = max(errors.get(row.dims, 0.0), abs(row.total / fit.n - wanted))
    return errors


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """`id, component, n, deviation, whitened, explained, identity_error` for each row and component.

    Components are numbered from 1 by falling variance; those without any variance are left out.
    The fit counts each distinct vector (in steps of 1/`scale`) once; `n` is their number.
    `deviation` is the exact sum over the dimensions of (n times the value less its sum) squared.
    `explained` is the component's share of all variance, and `identity_error` the largest
    difference between the covariance of the whitened vectors and the identity. Vectors that are
    null or empty or hold a component that is null or not finite are left out. Vectors of
    different lengths are fitted apart. Rows that repeat, and null ids, are all returned.
    """
    steps = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = vectors.where(finite(vector_col)).select(F.col(id_col).cast("long").alias("id"), steps.alias("x"))
    rows = rows.withColumn("dims", F.size("x"))
    distinct = stored(rows.select("dims", "x").distinct(), "distinct")
    fits = fit_whitening(distinct, components)
    errors = _identity_errors(distinct, fits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(2).to_numpy()
            for size in np.unique(dims).tolist():
                part, fit = batch.filter(pa.array(dims == size)), fits[size]
                x, k = matrix(part.column(1)), fit.axes.shape[1]
                again = pa.array(np.repeat(np.arange(len(x)), k))
                count = len(again)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(count, fit.n)), pa.array(fit.deviations(x), pa.decimal128(38, 0)).take(again),
                        pa.array(fit.whitened(x).reshape(-1)), pa.array(np.tile(fit.explained, len(x))),
                        pa.array(np.full(count, errors.get(size, 0.0))),
                    ],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.select("id", "x", "dims").mapInArrow(
        run,
        "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )

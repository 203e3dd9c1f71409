"""Whitening of integer vectors such as quantised embeddings: uncorrelated components of variance one.

Sums and products are gathered by partition in whole numbers, so the covariance is exact however large n is or however far the
vectors lie from zero.  Its eigenvectors start in single precision.  Ogita-Aishima iterations, which consist of matrix
products in extended precision, correct them to double precision.  Eigenvalues too close for such a step are
solved as a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_LIMIT = 2.0**63
# Squares of deviations below 2^20 then add up exactly in a double.
ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of ``n`` vectors with per-dimension ``sums``.

    ``directions`` has one column for each of the largest ``values`` of the covariance, which adds up to ``trace`` on
    its diagonal.  ``identity_error`` is how far the whitened covariance is from the identity, at most.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        """The mean in whole numbers."""
        return np.array([round(int(s) / self.n) for s in self.sums], np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null and has neither null nor non-finite entries."""
    value = lambda x: x.cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, one matrix for each length among them."""
    column = batch.column("embedding")
    sizes = np.diff(column.offsets.to_numpy())
    entries, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes[sizes > 0]):
        for some in np.array_split(rows := np.flatnonzero(sizes == size), -(-len(rows) // ROWS)):
            yield some, entries[starts[some][:, None] + np.arange(size)].astype(np.int64)


def _totals(vectors: DataFrame, parts, keys: str) -> list:
    """Rows ``(*keys, total)``: arrays that ``parts(matrix)`` yields by key, added up over all vectors.

    Each partition adds up its own first, and each key is then added up by one task.
    """
    names = keys.split()
    schema = pa.schema([*((name, pa.int64()) for name in names), ("total", pa.list_(pa.int64()))])

    def rows(sums: dict) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*sums)] or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, list(sums.values())], schema)],
                                          schema=schema)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for _, matrix in _matrices(batch):
                for key, total in parts(matrix):
                    sums[key] = sums.get(key, 0) + total
        yield rows(sums)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for *key, total in zip(*(batch.column(c).to_pylist() for c in schema.names)):
                sums[tuple(key)] = sums.get(tuple(key), 0) + np.array(total, np.int64)
        yield rows(sums)

    ddl = ", ".join(f"{name} long" for name in names) + ", total array<long>"
    return vectors.select("embedding").mapInArrow(within, ddl).repartition(*names).mapInArrow(across, ddl).collect()


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # else rounding divided by a small gap would spoil the right angles
        values = np.diag(s) / (1 - np.diag(r))
        close = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
            if len(group) > 1:  # the step can't tell these apart: solve them within the space they span
                part = x[:, group].T @ a @ x[:, group]
                middle = np.trace(part) / len(group)
                x[:, group] = x[:, group] @ np.linalg.eigh((part - middle * np.eye(len(group))).astype(float))[1]
        if np.abs(step).max() < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def fitted(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn from all vectors (``embedding`` array<long>); None when there are none.

    Where lengths differ, the commonest counts (of equally common ones the longest) and other vectors are left
    out.  Components without variance are left out too.
    """
    # a one in front of each vector counts the rows
    def sums(matrix):
        yield (matrix.shape[1],), np.concatenate([[len(matrix)], matrix.sum(axis=0)])

    found = _totals(vectors, sums, "size")
    if not found:
        return None
    n, *totals = max((row["total"] for row in found), key=lambda total: (total[0], len(total)))
    plain = Whitening(n, np.array(totals, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    centre = plain.centre

    def products(matrix):
        if matrix.shape[1] == len(centre):
            away = (matrix - centre).astype(float)
            yield from (((i,), row) for i, row in enumerate((away.T @ away).astype(np.int64)))

    rest = [int(s) - n * int(c) for s, c in zip(totals, centre)]  # what the whole-number centre misses, times n
    covariance = np.empty((len(rest), len(rest)))
    for row in _totals(vectors, products, "i"):
        i = row["i"]
        covariance[i] = [(n * int(p) - rest[i] * r) / n**2 for p, r in zip(row["total"], rest)]
    values, directions = eigenvectors(covariance)
    kept = min(components, int((values > 1e-12 * max(values[0], 0)).sum()))
    values, directions = values[:kept], directions[:, :kept]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, plain.sums, values, directions, float(np.trace(covariance)), float(error))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every vector as long as the model's.

    ``whitened`` holds one number for each component.  ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum)^2``, a measure of how far out a vector lies; null where it exceeds a long.
    """
    centre = model.centre
    rest = np.array([int(s) - model.n * int(c) for s, c in zip(model.sums, centre)], np.int64)
    scaled = model.directions / np.sqrt(model.values)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch):
                if matrix.shape[1] != len(centre):
                    continue
                away = matrix - centre
                about = (((away - rest / model.n) * float(model.n)) ** 2).sum(axis=1)
                exact = ((away * model.n - rest) ** 2).sum(axis=1)
                projected = (away - rest / model.n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(exact, mask=about >= 0.999 * LONG_LIMIT),
                     pa.array(list(projected), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        each, f"vec_id {kind}, deviation long, whitened array<double>")

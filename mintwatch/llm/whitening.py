"""Embedding whitening: uncorrelated components of equal variance, from eigenvectors refined beyond double precision.

The covariance is summed over all vectors in the tasks, after taking off the mean.
Its eigenvectors are first found in float32 and then corrected by the iteration of
Ogita and Aishima: matrix products in extended precision tell how far the vectors
are from orthogonal and from diagonalising the matrix, and each step squares the
error. Eigenvalues too close to tell apart at a step form a cluster, which gets a
small eigenproblem of its own.

Vectors that are null, hold nulls or non-finite numbers, or have another length
than most are left out. Components without variance are left out too, so one
vector, or only equal ones, give none. An empty table gives an empty result. The
driver holds a few matrices as wide as the vectors are long, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors multiplied at a time.
CHUNK = 8192


class Whitening(NamedTuple):
    """What was learned from ``count`` vectors: ``sums`` of each dimension, and components by falling variance.

    A vector minus ``centre``, minus ``shift``, times ``directions`` is whitened. The
    mean is split into these two so that nothing is rounded away next to a large mean.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    shift: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def eigenpairs(matrix: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, refined from float32."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size, norm = len(a), lambda m: np.linalg.norm(m.astype(np.float64), 2)
    for _ in range(steps):
        off = np.eye(size) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(off))
        order = np.argsort(-values)
        x, off, s, values = x[:, order], off[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        close = 2 * (norm(s - np.diag(values)) + norm(a) * norm(off))
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > close
        turn = np.where(far, (s + (values[None, :] + values[:, None]) / 2 * off) / np.where(far, apart, 1), 0)
        change = off / 2 + turn  # the second part is a rotation, however close the eigenvalues
        x = x + x @ change
        for cluster in np.split(np.arange(size), np.flatnonzero(values[:-1] - values[1:] > close) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                inner = part.T @ (a @ part - values[cluster].mean() * part)
                inner = (inner + inner.T) / (2 * (np.abs(inner).max() or 1))
                x[:, cluster] = part @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1]
        if np.abs(change).max() < 1e-17:
            break
    x /= np.sqrt((x * x).sum(axis=0))
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    return (values * scale).astype(np.float64), (x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(size)])).astype(np.float64)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def moments(vectors: DataFrame, vector: str, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum and the sum of their outer products, all after taking off ``centre``."""
    width = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))  # a leading 1 in each vector gives the sum and the count
        for batch in batches:
            values = _matrix(batch.column(0), width) - centre
            for at in range(0, len(values), CHUNK):
                part = np.pad(values[at : at + CHUNK], ((0, 0), (1, 0)), constant_values=1)
                total += part.T @ part
        row, column = np.divmod(np.arange(total.size), width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["i", "j", "value"])

    parts = vectors.select(F.col(vector).cast("array<double>")).mapInArrow(add, "i long, j long, value double")
    total = np.zeros((width + 1, width + 1))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def fit(vectors: DataFrame, *, vector: str = "embedding", components: int = 32) -> Whitening:
    """Learn the ``components`` of greatest variance from all usable vectors."""
    lengths = usable(vectors, vector).groupBy(F.size(vector).alias("length")).count()
    most = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    rows = usable(vectors, vector).where(F.size(vector) == most)
    count, sums, _ = moments(rows, vector, np.zeros(most))
    centre = sums / max(1, count)
    _, rest, products = moments(rows, vector, centre)
    shift = rest / max(1, count)
    covariance = products / max(1, count) - np.outer(shift, shift)
    if not most or not count:
        return Whitening(count, sums, centre, shift, np.zeros((most, 0)), np.zeros(0))
    values, directions = eigenpairs(covariance)
    kept = np.flatnonzero(values > values[0] * most * np.finfo(np.float64).eps)[:components] if values[0] > 0 else []
    return Whitening(count, sums, centre, shift, directions[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def whiten(vectors: DataFrame, learned: Whitening, *, vector: str = "embedding") -> DataFrame:
    """``row`` (the input row) and its ``whitened`` components, for all usable vectors of the learned length."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, components = learned.directions.shape
        for batch in batches:
            out = (_matrix(batch.column("vector"), width) - learned.centre - learned.shift) @ learned.directions
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * components), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "whitened"])

    rows = usable(vectors, vector).where(F.size(vector) == len(learned.centre))
    rows = rows.select(F.struct("*").alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.mapInArrow(project, rows.select("row", F.col("vector").alias("whitened")).schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    count, rest, products = moments(whitened, "whitened", np.zeros(components))
    mean = rest / max(1, count)
    return float(np.abs(products / max(1, count) - np.outer(mean, mean) - np.eye(components)).max(initial=0))

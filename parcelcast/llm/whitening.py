"""Whitening embeddings: decorrelated coordinates of equal variance.

The principal components come from spectral divide and conquer: the polar
factor of the shifted covariance matrix tells which directions lie above the
shift, which splits the space into two invariant parts, and so on until each
part holds one eigenvalue. Only that small matrix, its size given by the
number of dimensions, is handled on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm.rows import column, stored

#: Steps of the whole-number grid in a unit of an embedding.
GRID = 256
#: Components that :func:`whitened_embeddings` reports.
COMPONENTS = 4
_EPS = np.finfo(float).eps


def grid_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows of a list column with finite entries only, and their vectors as whole numbers ``floor(GRID * c)``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    bounds = np.asarray(vectors.offsets, dtype=np.int64)
    entries = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls turn into NaN
    bad = np.append(0, np.cumsum(~np.isfinite(entries)))
    usable = np.asarray(vectors.is_valid()) & (bad[bounds[1:]] == bad[bounds[:-1]])
    rows = np.flatnonzero(usable)
    whole = np.floor(np.where(np.isfinite(entries), entries, 0) * GRID).astype(np.int64)
    return rows, [whole[bounds[r] : bounds[r + 1]] for r in rows]


def _matrix(packed: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` whole numbers from a column of their bytes."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype="<i8").reshape(-1, size)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, vectors = grid_vectors(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([v.astype("<i8").tobytes() for v in vectors], pa.binary())], ["x"])


def _summed(fit: DataFrame, size: int, products) -> np.ndarray:
    """Sum a square matrix of ``products(vectors)`` over all rows; each task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = products(_matrix(batch.column(0), size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = fit.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in cells.orderBy("cell").collect()])
    return values.reshape(int(len(values) ** 0.5), -1)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    Its eigenvalues are the signs of those of ``a``. Steps use QR factorisations only.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    for _ in range(30):
        square = low * low
        gamma = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + gamma)
        first = root + np.sqrt(8 - 4 * gamma + 8 * (2 - square) / (square * root)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        new = second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        new = (new + new.T) / 2
        low = min(low * (first + second * square) / (1 + third * square), 1.0)
        moved = np.linalg.norm(new - x)
        x = new
        if low > 1 - 10 * _EPS and moved < 100 * n * _EPS:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the two invariant subspaces above and below a shift, or None if ``a`` is a multiple of one.

    The shift is the mean eigenvalue, which lies between the least and the greatest. If an
    eigenvalue is so near it that the split is inexact, a shift beside it is tried.
    """
    n = len(a)
    mean, scale = np.trace(a) / n, np.linalg.norm(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * _EPS * scale:
        return None
    random = np.random.default_rng(n)
    best = None
    for aside in (0, 0.13, -0.13, 0.31, -0.31, 0.47, -0.47, 0.71, -0.71):
        above = (np.eye(n) + polar_factor(a - (mean + aside * spread) * np.eye(n))) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < n:
            continue
        basis = above @ random.standard_normal((n, rank))
        basis = np.linalg.qr(above @ np.linalg.qr(basis)[0])[0]
        full = np.linalg.qr(np.hstack([basis, random.standard_normal((n, n - rank))]))[0]
        left, right = full[:, :rank], full[:, rank:]
        error = np.linalg.norm(left.T @ a @ right)
        if best is None or error < best[0]:
            best = error, left, right
        if error <= 8 * n * _EPS * scale:
            break
    return None if best is None else best[1:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    values, vectors = [], []
    parts = [np.eye(len(covariance))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        halves = _halves((inner + inner.T) / 2) if len(inner) > 1 else None
        if halves is None:
            values.extend(np.diag(inner))
            vectors.extend(basis.T)
        else:
            parts.extend(np.linalg.qr(basis @ half)[0] for half in halves)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors)[order].T


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned: counts and sums of the fit list, components, and how well they whiten it."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, a column for each component."""
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.values)


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", components: int | None = None) -> Whitening | None:
    """Learn the whitening of a table of vectors, in which each distinct grid vector counts once.

    Vectors that are null or hold null or infinite entries don't count, nor
    do those of another length than most (of equally frequent lengths the
    longest is taken). Directions without variance have no component. Without
    any vector, or if all are equal, the result is None.
    """
    packed = embeddings.select(column(vector).cast("array<double>").alias("v")).mapInArrow(_pack, "x binary")
    distinct = stored(packed.distinct())
    sizes = distinct.groupBy(F.length("x").alias("bytes")).count().where("bytes > 0")
    commonest = sizes.orderBy(F.desc("count"), F.desc("bytes")).first()
    if commonest is None:
        return None
    size, n = commonest["bytes"] // 8, commonest["count"]
    fit = distinct.where(F.length("x") == commonest["bytes"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(b.column(0), size).sum(axis=0) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    totals = fit.mapInArrow(sum_up, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.array([r["value"] for r in totals.orderBy("cell").collect()], dtype=np.int64)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    covariance = _summed(fit, size, spread) / n
    values, vectors = principal_components(covariance)
    kept = np.flatnonzero(values > size * _EPS * max(values[0], 0))[:components]
    if not len(kept):
        return None
    model = Whitening(n, sums, vectors[:, kept], values[kept], values[kept] / np.trace(covariance), 0.0)

    def whitened_spread(x: np.ndarray) -> np.ndarray:
        y = model.coordinates(x)
        return y.T @ y

    model.identity_error = float(np.abs(_summed(fit, size, whitened_spread) / n - np.eye(len(kept))).max())
    return model


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Whitened coordinates of every usable vector, beside ``row`` (the input row or its columns ``keep``).

    ``whitened`` has a number for each component. ``norm`` is the sum of
    squares of the grid vector and ``dot`` its product with the fit list's
    sums, both exact. Vectors that :func:`fit_whitening` leaves out have no row.
    """
    kept = embeddings.columns if keep is None else keep
    rows = embeddings.select(F.struct(*[column(c).alias(c) for c in kept]).alias("row"), column(vector).cast("array<double>").alias("v"))
    held = embeddings.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = held.value
        for batch in batches:
            at, vectors = grid_vectors(batch.column(1))
            fits = [k for k, v in enumerate(vectors) if len(v) == len(fitted.sums)]
            x = np.array([vectors[k] for k in fits], dtype=np.int64).reshape(len(fits), len(fitted.sums))
            y = fitted.coordinates(x)
            bounds = pa.array(np.arange(len(fits) + 1) * y.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at[fits], pa.int64())), pa.ListArray.from_arrays(bounds, pa.array(y.ravel())),
                 pa.array((x * x).sum(axis=1)), pa.array(x @ fitted.sums)],
                ["row", "whitened", "norm", "dot"],
            )

    schema = rows.select("row").schema.add("whitened", T.ArrayType(T.DoubleType())).add("norm", "long").add("dot", "long")
    return rows.mapInArrow(run, schema)


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """Per vector and component: the whitened coordinate and what the fit says about it.

    ``deviation`` is the squared distance of the grid vector from the mean,
    times the square of the fit list's length ``n``, as an exact whole number.
    It is computed with 38 digits; one beyond the range of a bigint is an error.
    """
    model = fit_whitening(embeddings, components=COMPONENTS)
    if model is None:
        empty = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], empty.format(embeddings.schema["vec_id"].dataType.simpleString()))
    whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    deviation = (
        whole(model.n**2) * F.col("norm") - whole(2 * model.n) * F.col("dot") + whole(sum(int(s) ** 2 for s in model.sums))
    )
    rows = whiten(embeddings, model, keep=["vec_id"]).withColumn("deviation", deviation.cast("long"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )

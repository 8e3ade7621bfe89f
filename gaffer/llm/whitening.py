"""Whitening of embeddings by a matrix-free Jacobi-Davidson search.

The principal components are eigenvectors of the covariance matrix, which is never
formed: Spark only multiplies it with a few vectors at a time, centring every row
before it is multiplied.  The search keeps a small subspace.  It takes the best
approximations in it (Rayleigh-Ritz), locks those that are exact to double
precision, and for the others solves a correction equation by a few steps of
MINRES, whose products are passes over the rows too.  The driver holds some
vectors as long as an embedding, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import ship_package, table_path

# A residual this small relative to the largest eigenvalue is rounding error.
PRECISION = 2.0 ** -43
# Components with a smaller share of the largest eigenvalue have no variance.
NO_VARIANCE = 2.0 ** -40
# Passes over the rows are what costs time, so inner solutions are rough and the subspace is wide:
# its size at the start, after it was cut back, and at most, in multiples of the components.
INNER_STEPS = 4
START, KEPT, WIDEST = 4, 5, 10
MOST_ROUNDS = 60
# Larger integers are cut to this, so that they fit a long.
LARGEST = 1 << 61


@dataclass
class Fit:
    """Rows, exact sums, and unit components with their eigenvalues, largest first."""
    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    components: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean, whose whole part is taken off exactly."""
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    whole = np.array([s // n for s in sums], dtype=np.int64)
    return (x - whole).astype(np.float64) - np.array([s % n / n for s in sums])


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, shift: int) -> tuple[DataFrame, int]:
    """Blocks ``(ids, x)`` of rows, each component c as ``floor(scale * c) + shift``, and the vectors' length."""
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = rows.where("id is not null and vector is not null").where(fine)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.zeros((len(batch), width))
            for row, v in zip(values, batch["vector"]):
                row[:len(v)] = v.values.to_numpy()
            with np.errstate(over="ignore"):
                x = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64) + shift
            yield pa.RecordBatch.from_arrays([pa.array([batch["id"].to_numpy().tobytes()]), pa.array([x.tobytes()])], ["ids", "x"])

    return staged(rows.mapInArrow(block, "ids binary, x binary"), "vectors"), width


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for x in batch["x"]:
            yield np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(-1, width)


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """Sum of ``part(rows)``, an array of ``size`` numbers, over all blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = None
        for x in _matrices(batches, width):
            mine = part(x).ravel() if mine is None else mine + part(x).ravel()
        if mine is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(mine)], ["at", "value"])

    sums = blocks.select("x").mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size, dtype=np.int64 if kind == "long" else np.float64)
    for at, value in sums.collect():
        out[at] = value
    return out


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions in which ``new`` leaves the span of an orthonormal basis."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left -= basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def corrections(times: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, known: np.ndarray,
                steps: int) -> np.ndarray:
    """Approximate solutions t of (A - value) t = -residual orthogonal to the ``known`` vectors, for all columns at once.

    Each is the vector of the Krylov space with the least residual, which is what
    MINRES finds.  One product with A serves all columns.
    """
    away = lambda v: v - known @ (known.T @ v)
    start = away(-residuals)
    size = np.linalg.norm(start, axis=0)
    basis = [start / np.maximum(size, 1e-300)]
    images = []
    for _ in range(steps):
        image = away(times(basis[-1]) - basis[-1] * values)
        images.append(image)
        for _ in range(2):
            for b in basis:
                image = image - b * (b * image).sum(axis=0)
        basis.append(image / np.maximum(np.linalg.norm(image, axis=0), 1e-300))
    out = np.zeros_like(start)
    for i in range(start.shape[1]):
        found = np.linalg.lstsq(np.stack([x[:, i] for x in images], axis=1), start[:, i], rcond=1e-12)[0]
        out[:, i] = np.stack([b[:, i] for b in basis[:steps]], axis=1) @ found
    return away(out)


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products.

    Raises an error if their residuals do not all reach double precision.
    """
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(width, START * count))))[0]
    images = times(basis)
    locked, levels = np.zeros((width, 0)), np.zeros(0)
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        largest = max([*levels, values[0] if len(values) else 0.0])
        missing = count - len(levels)
        residuals = images - basis * values
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= PRECISION * largest
        done = int(np.argmin(exact[:missing])) if not exact[:missing].all() else missing
        # Lock from the top down, so that no larger one is passed over.
        locked, levels = np.hstack([locked, basis[:, :done]]), np.append(levels, values[:done])
        basis, images, values, residuals = basis[:, done:], images[:, done:], values[done:], residuals[:, done:]
        if len(levels) == count:
            order = np.argsort(-levels, kind="stable")
            return levels[order], locked[:, order]
        wanted = slice(0, count - len(levels))
        new = corrections(times, values[wanted], residuals[:, wanted], np.hstack([locked, basis[:, wanted]]), INNER_STEPS)
        if basis.shape[1] > WIDEST * count:  # keep the best of the subspace
            basis, images = basis[:, :KEPT * count], images[:, :KEPT * count]
        new = orthonormal(new, np.hstack([locked, basis]))
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(len(levels)).standard_normal((width, 1)), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, new]), np.hstack([images, times(new)])
    raise ArithmeticError(f"only {len(levels)} of {count} components reached double precision in {MOST_ROUNDS} rounds")


def fit(blocks: DataFrame, width: int, components: int) -> Fit | None:
    """Mean and leading components with variance of all rows; None without rows."""
    low = (1 << 31) - 1
    parts = total(blocks, width, lambda x: np.concatenate([[len(x)], (x >> 31).sum(axis=0), (x & low).sum(axis=0)]), 2 * width + 1, "long")
    n, sums = int(parts[0]), [(int(h) << 31) + int(l) for h, l in zip(parts[1:width + 1], parts[width + 1:])]
    if not n:
        return None

    def product(vectors: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = _centred(x, n, sums)
            return rows.T @ (rows @ vectors)

        return total(blocks, width, part, vectors.size).reshape(vectors.shape) / n

    trace = float(total(blocks, width, lambda x: (_centred(x, n, sums) ** 2).sum(axis=0), width).sum() / n) if width else 0.0
    if not trace:
        return Fit(n, sums, trace, np.zeros(0), np.zeros((width, 0)))
    values, vectors = leading_eigenvectors(product, width, components)
    real = values > NO_VARIANCE * values[0]
    return Fit(n, sums, trace, values[real], vectors[:, real])


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact ``sum((n * x - sums) ** 2)`` of each row; None where a long can't hold it."""
    most = max((abs(n * int(v) - s) for edge in (x.min(axis=0), x.max(axis=0)) for v, s in zip(edge, sums)), default=0)
    if most ** 2 * x.shape[1] < 1 << 63:
        return ((x * n - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((x.astype(object) * n - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Components c of a vector are first made whole, as ``floor(scale * c) + shift``.
    Returns one row per vector and component: ``vec_id``, ``component`` from 1,
    ``n`` vectors fitted, ``deviation`` (n squared times the squared distance from
    the mean, exact; null if a long can't hold it), ``whitened``, ``explained``
    (share of the variance) and ``identity_error``, the largest difference between
    the covariance of ``whitened`` and the identity.  Vectors that are null or
    hold a null or non-finite component are left out; shorter ones end in zeros;
    repeated rows count as often as they come.  Components without variance are
    not returned, so equal vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    blocks, width = whole_vectors(vectors, key, vector, scale, shift)
    found = fit(blocks, width, components) if width else None
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None or not len(found.values):
        return spark.createDataFrame([], schema)
    k = len(found.values)
    to_white = found.components / np.sqrt(found.values)
    # The mean of whitened is taken off before multiplying, though it is zero but for rounding.
    mean = total(blocks, width, lambda x: (found.centred(x) @ to_white).sum(axis=0), k) / found.n

    def spread(x: np.ndarray) -> np.ndarray:
        white = found.centred(x) @ to_white - mean
        return white.T @ white

    error = float(np.abs(total(blocks, width, spread, k * k).reshape(k, k) / found.n - np.eye(k)).max())
    explained = found.values / found.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch["ids"], _matrices([batch], width)):
                ids, rows = np.frombuffer(ids.as_buffer(), dtype=np.int64), len(x)
                deviation = pa.array(deviations(x, found.n, found.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, found.n)), deviation.take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array((found.centred(x) @ to_white).ravel()), pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error))], schema.replace(",", "").split()[::2])

    return blocks.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all."""
    return whiten(spark.read.parquet(table_path(sf_dir, "embeddings")))

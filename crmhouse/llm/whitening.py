"""Whitening of vectors by principal components, found by spectral divide and conquer.

The covariance is split again and again: the polar factor of the matrix minus a shift has
eigenvalue 1 above the shift and -1 below, so it gives the projectors onto both invariant
subspaces, and the matrix is then treated within each. The polar factor comes from a QR-based
Halley iteration with dynamic weights (QDWH), which takes about six steps for any matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.vectors import finite_vectors, matrix
from crmhouse.session import materialize

SCALE, SHIFT = 64, 1_000_000
TINY = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x, eye = a / np.linalg.norm(a), np.eye(len(a))
    low = TINY  # a lower bound of the smallest singular value of x
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))[0]
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        low = min(low * (weight + b * low**2) / (1 + c * low**2), 1 - TINY)
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x = new
        if moved < 1e-12 * len(a):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below some shift; None if all eigenvalues agree."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    draw = np.random.default_rng(size)
    for step in (0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):
        sign = polar_factor(a - (mean + step * spread) * np.eye(size))
        above = (sign + np.eye(size)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < size or np.linalg.norm(sign @ sign - np.eye(size)) > 1e-10 * size:
            continue  # an eigenvalue lies on the shift
        upper = np.linalg.qr(above @ draw.normal(size=(size, rank)))[0]
        upper = np.linalg.qr(above @ upper)[0]
        both = np.linalg.qr(np.hstack([upper, draw.normal(size=(size, size - rank))]))[0]
        return both[:, :rank], both[:, rank:]
    return None


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale, done, open_ = np.linalg.norm(a), [], [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        flat = np.linalg.norm(inner - np.diag(np.diag(inner))) <= TINY * scale
        halves = None if len(inner) == 1 or flat else _halves(inner)
        if halves is None:
            done.append(basis)
        else:
            open_ += [np.linalg.qr(basis @ half)[0] for half in halves]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def _total(parts: DataFrame, kind: type) -> np.ndarray:
    """Element-wise sum of the arrays ``part``, added up by Spark."""
    rows = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(rows.num_rows, kind)
    total[rows["at"].to_numpy()] = rows["x"].to_numpy()
    return total


def _partial(rows: DataFrame, width: int, element: str, add) -> DataFrame:
    """One array for each task: the sum of ``add`` over its distinct vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(-1, width)
            total = add(x) if total is None else total + add(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["part"])

    return rows.mapInArrow(run, f"part array<{element}>")


def whiten(table: DataFrame, most: int = 16) -> DataFrame:
    """Whitened coordinates of every vector of ``table`` (vec_id, embedding) on up to ``most`` components.

    Components are put on a grid of 1/64 first. Mean and covariance count each distinct vector once,
    so copies have no weight. One row for each vector and component, the strongest first: vec_id,
    component, n (distinct vectors), deviation (sum over dimensions of (n*x - sum)^2, a whole number;
    null beyond 64 bits), whitened, explained (share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity at most). Null, incomplete and non-finite
    vectors and those of another length than the first are left out. Directions without variance
    can't be whitened and give no rows, so a table of equal vectors gives none at all.
    """
    vectors, width = finite_vectors(table)
    schema = vectors.select("vec_id").schema.simpleString()[7:-1].replace(":", " ") + (
        ", component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _grid(matrix(batch, width))], pa.binary())], ["x"])

    distinct = materialize(vectors.select("embedding").mapInArrow(gridded, "x binary").distinct(), "distinct_vectors")
    sums = _total(_partial(distinct, width, "long", lambda x: np.append(x.sum(0), len(x))), np.int64)
    total, n = sums[:-1], int(sums[-1])
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _total(_partial(distinct, width, "double", products), np.float64).reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = eigen_components(covariance)
    kept = np.flatnonzero(values > max(values[0], 0) * width * 1e-13)[:most]
    if not len(kept):
        return vectors.sparkSession.createDataFrame([], schema)
    turn = directions[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(turn.T @ covariance @ turn - np.eye(len(kept))).max())
    explained = values[kept] / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid(matrix(batch, width))
            away = n * x - total
            fits = (away.astype(np.float64) ** 2).sum(1) < 2**63 * 0.999
            again = np.repeat(np.arange(len(x)), len(kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(again)),
                    pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(again), n)),
                    pa.array((away**2).sum(1)[again], mask=~fits[again]),
                    pa.array(((x - mean) @ turn).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(again), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, schema)

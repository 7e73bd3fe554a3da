"""Compression of vectors into short codes: the nearest codebook entry of each part of a vector.

The nearest entry is found by Orchard's search. Every entry keeps a list of the others by
distance. A search walks the list of the best entry so far; on a closer one it jumps to that
one's list. Entries already compared are marked and skipped, and the walk ends at the first
entry more than twice as far from the current one as the vector is: no later one can be nearer.
All arithmetic is on whole numbers, so equal tables give equal codes on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.vectors import finite_vectors, matrix

LARGEST = 1 << 27  # whole-number components whose squared distances surely fit 64 bits


@dataclass
class Codebooks:
    """``entries``: part x entry x component; components are floor(``scale`` * x)."""

    entries: np.ndarray
    scale: int


def whole_parts(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """row x part x component of the vectors in whole numbers."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST / scale:g}")
    return scaled.astype(np.int64).reshape(len(vectors), parts, vectors.shape[1] // parts)


class NearestEntry:
    """Orchard's search in the codebooks of all parts at once."""

    def __init__(self, books: np.ndarray):
        self.parts, self.count, width = books.shape
        self.entries = books.reshape(-1, width)
        gaps = ((books[:, :, None] - books[:, None]) ** 2).sum(-1)
        order = np.argsort(gaps, axis=2, kind="stable")
        self.gaps = np.take_along_axis(gaps, order, 2).reshape(-1, self.count)
        self.order = (order + np.arange(self.parts)[:, None, None] * self.count).reshape(-1, self.count)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For points (row x part x component) the entry's index within its part, and the squared distance."""
        first = np.tile(np.arange(self.parts) * self.count, len(points))
        flat, best = points.reshape(len(first), -1), first.copy()
        least = ((flat - self.entries[best]) ** 2).sum(1)
        place, marked = np.zeros(len(flat), np.int64), np.zeros((len(flat), self.count), bool)
        marked[:, 0] = True
        going = np.arange(len(flat))
        while len(going):
            at = best[going], place[going]
            near = self.gaps[at] <= 4 * least[going]
            going, entry = going[near], self.order[at][near]
            place[going] += 1
            fresh = ~marked[going, entry - first[going]]
            row, entry = going[fresh], entry[fresh]
            marked[row, entry - first[row]] = True
            distance = ((flat[row] - self.entries[entry]) ** 2).sum(1)
            closer = (distance < least[row]) | ((distance == least[row]) & (entry < best[row]))
            row = row[closer]
            best[row], least[row], place[row] = entry[closer], distance[closer], 0
            going = going[place[going] < self.count]
        return (best - first).reshape(-1, self.parts), least.reshape(-1, self.parts)


def _moved(vectors: DataFrame, width: int, books: Codebooks) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    parts, count, inner = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sizes = NearestEntry(books.entries), np.zeros(parts * count, np.int64)
        totals = np.zeros((inner, parts * count), np.int64)
        for batch in batches:
            points = whole_parts(matrix(batch, width), parts, books.scale)
            entry = (nearest(points)[0] + np.arange(parts) * count).ravel()
            sizes += np.bincount(entry, minlength=len(sizes))
            for i in range(inner):  # a batch's sums stay below 2**53, exact as floats
                totals[i] += np.bincount(entry, points[:, :, i].ravel(), len(sizes)).astype(np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sizes[used]), pa.array(totals.T[used].tolist(), pa.list_(pa.int64()))], ["entry", "n", "total"]
        )

    added = vectors.select("embedding").mapInArrow(sums, "entry long, n long, total array<long>").groupBy("entry").agg(
        F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(inner)]
    )
    entries = books.entries.reshape(-1, inner).copy()
    for entry, n, *total in added.collect():  # one row for each codebook entry
        entries[entry] = [t // n for t in total]
    return entries.reshape(books.entries.shape)


def learn_codebooks(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Codebooks of ``parts`` equal parts, learned from every vector of ``table`` (vec_id, embedding).

    They start as the parts of the vectors with the ``entries`` smallest vec_ids (of all, if there
    are fewer). Each round assigns every part to its nearest entry, ties to the lower index, and
    moves the entries to the floored means; unused ones stay. Null, incomplete and non-finite
    vectors and those of another length than the first are left out; ``parts`` must divide the
    length. An empty table gives codebooks without entries. Components beyond 32,768 at the
    default scale raise a ValueError.
    """
    vectors, width = finite_vectors(table)
    if width % parts:
        raise ValueError(f"{parts} parts don't divide vectors of {width} components")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    start = np.array(first.column("embedding").to_pylist(), np.float64).reshape(first.num_rows, width)
    books = Codebooks(whole_parts(start, parts, scale).transpose(1, 0, 2), scale)
    for _ in range(rounds if first.num_rows else 0):
        books = Codebooks(_moved(vectors, width, books), scale)
    return books


def encode_vectors(table: DataFrame, books: Codebooks, *others: str) -> DataFrame:
    """vec_id, ``others``, codes (bytes, one entry index for each part) and error (squared distance).

    One row for each vector that ``learn_codebooks`` would use, repeated rows included.
    """
    parts, count, inner = books.entries.shape
    vectors, width = finite_vectors(table, *others, width=parts * inner)
    schema = vectors.drop("embedding").withColumns({"codes": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestEntry(books.entries)
        for batch in batches:
            codes, distance = nearest(whole_parts(matrix(batch, width), parts, books.scale))
            kept = batch.drop_columns(["embedding"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distance.sum(1))], schema.names
            )

    return vectors.mapInArrow(run, schema)

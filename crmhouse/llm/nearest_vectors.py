"""Nearest vectors by cosine: one-bit codes choose the candidates, exact cosines rank them.

Every vector is scaled to length 1, turned by one random rotation and kept as the signs of its
components, one bit each, with a scalar that says how closely the signs follow it. Signs and
scalar estimate the cosine to any query, with a known error bound. Only vectors whose estimate
plus error reaches the k-th best exact cosine found so far are compared in full.

Index and queries are stored in blocks of a few megabytes, and each task searches pairs of
blocks, so its memory depends on neither table. It returns the k best per query of all it saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmhouse.llm.vectors import finite_vectors, matrix
from crmhouse.session import materialize

INDEX_BYTES, QUERY_BYTES = 4 << 20, 1 << 19  # vectors per block, in 64-bit components
TOGETHER, PAIRS, HELD = 256, 1 << 16, 64
BLOCK = "ids binary, vectors binary, codes binary, closeness binary"


def rotation(width: int) -> np.ndarray:
    """One fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each one's cosine to its own signs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit.astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / np.float32(np.sqrt(vectors.shape[1]))


def _blocks(width: int, size: int):
    """Rows packed into blocks of at most ``size`` bytes of vectors."""
    most = max(1, size // (8 * width))

    def packed(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        ids, vectors = np.concatenate(ids), np.concatenate(vectors)
        codes, closeness = encode(vectors)
        return pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, codes, closeness)], ["ids", "vectors", "codes", "closeness"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            own, rows = batch.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), matrix(batch, width).astype(np.float64)
            while len(own):
                room = most - held
                ids.append(own[:room])
                vectors.append(rows[:room])
                held += len(ids[-1])
                own, rows = own[room:], rows[room:]
                if held == most:
                    yield packed(ids, vectors)
                    ids, vectors, held = [], [], 0
        if held:
            yield packed(ids, vectors)

    return run


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return query[rank < k], ids[rank < k], scores[rank < k]


class Block:
    """One stored block, ready to be searched or to search with."""

    def __init__(self, width: int, ids: pa.Scalar, vectors: pa.Scalar, codes: pa.Scalar | None = None, closeness: pa.Scalar | None = None):
        self.ids = np.frombuffer(ids.as_buffer(), np.int64)
        self.vectors = np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, width)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        if codes is None:
            self.turned = (self.vectors / self.lengths[:, None]).astype(np.float32) @ rotation(width)
        else:
            bits = np.unpackbits(np.frombuffer(codes.as_buffer(), np.uint8).reshape(len(self.ids), -1), axis=1, count=width)
            close = np.frombuffer(closeness.as_buffer(), np.float32)
            self.signs = (2 * bits.astype(np.float32) - 1) / (np.float32(np.sqrt(width)) * close[:, None])
            self.error = np.sqrt(np.maximum(1 - close**2, 0)) / close / np.float32(np.sqrt(max(width - 1, 1)))


def search(index: Block, queries: Block, found: tuple[np.ndarray, ...], k: int, errors: float) -> tuple[np.ndarray, ...]:
    """``found`` (query place, id, cosine) improved by the vectors of ``index``."""

    def exact(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        other = index.ids[rows] != queries.ids[places]
        rows, places = rows[other], places[other]
        scores = np.zeros(len(rows))
        for low in range(0, len(rows), PAIRS):
            r, p = rows[low : low + PAIRS], places[low : low + PAIRS]
            scores[low : low + PAIRS] = np.einsum("ij,ij->i", index.vectors[r], queries.vectors[p]) / (index.lengths[r] * queries.lengths[p])
        return places, index.ids[rows], scores

    first, parts = min(4 * k, len(index.ids)), []
    for low in range(0, len(queries.ids), TOGETHER):
        estimate = queries.turned[low : low + TOGETHER] @ index.signs.T
        count = len(estimate)
        likely = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
        here = (found[0] >= low) & (found[0] < low + count)
        known = [np.concatenate(x) for x in zip(exact(likely.ravel(), np.repeat(np.arange(count), first) + low), [f[here] for f in found], strict=True)]
        places, _, scores = best_of(*known, k)
        full = np.bincount(places - low, minlength=count) == k
        least = np.full(count, np.inf)
        np.minimum.at(least, places - low, scores)
        reached = estimate + errors * index.error >= np.where(full, least, -np.inf)[:, None].astype(np.float32)
        np.put_along_axis(reached, likely, False, axis=1)
        query, row = np.nonzero(reached)
        parts.append(best_of(*[np.concatenate(x) for x in zip(exact(row, query + low), known, strict=True)], k))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, errors: float = 2.5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` vectors with the largest cosine to each query.

    Both tables have vec_id and embedding. A query never finds rows of its own vec_id. Ties go to
    the smaller vec_id, and a query with fewer than ``k`` others gets them all. Left out on both
    sides: rows without vec_id, null and zero vectors, vectors with null or non-finite components,
    and vectors of another length than the first. ``errors`` is how many typical errors an estimate
    may be off before a neighbour is missed. Every query meets every vector, so the work grows
    with queries times vectors.
    """
    nonzero = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
    vectors, width = finite_vectors(vectors.filter(nonzero))
    schema = "query_id long, vec_id long, score double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    queries, _ = finite_vectors(queries.filter(nonzero), width=width)
    queries = queries.repartition(max(1, queries.count() * 8 * width // QUERY_BYTES))  # full blocks, not one for each small partition
    index = materialize(vectors.mapInArrow(_blocks(width, INDEX_BYTES), BLOCK), "vector_index")
    asked = materialize(queries.mapInArrow(_blocks(width, QUERY_BYTES), BLOCK), "vector_queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, tuple[np.ndarray, ...]]] = {}

        def results() -> pa.RecordBatch:
            ids = [i[f[0]] for i, f in best.values()]
            columns = [np.concatenate(x) for x in (ids, [f[1] for _, f in best.values()], [f[2] for _, f in best.values()])]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(width, *(batch.column(c)[i] for c in ("ids", "vectors", "codes", "closeness")))
                query = Block(width, batch.column("query_ids")[i], batch.column("query_vectors")[i])
                key = query.ids.tobytes()
                none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
                best[key] = query.ids, search(block, query, best.get(key, (None, none))[1], k, errors)
                if len(best) == HELD:
                    yield results()
                    best.clear()
        if best:
            yield results()

    # Blocks meet blocks, a few megabytes each: Spark broadcasts the queries if they are few and pairs partitions otherwise.
    pairs = index.crossJoin(asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.mapInArrow(run, schema).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

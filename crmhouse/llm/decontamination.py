"""Benchmark decontamination: latent semantic search for passages, then word-order and answer checks.

The TF-IDF matrix of the benchmark passages is factorised by a randomised SVD whose products are
Spark jobs. Windows of the documents are projected into its space, those near a benchmark passage
are candidates, and a candidate is a leak if most of the passage's words follow in order (longest
common subsequence) and its answer is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.texts import MARK, SPACE, byte_kinds, byte_values, hashed_words, mix, slices, text_bytes
from crmhouse.operators.numbering import number_rows_counted
from crmhouse.session import materialize

KINDS = np.where(byte_kinds(marks=True) == MARK, SPACE, byte_kinds(marks=True)).astype(np.uint8)
VALUES = byte_values(lower=False)
#: Passages that share a latent space, which has a dimension for each, so none blur into others.
BLOCK = 256
#: Blocks searched for in one pass over the documents; it bounds what is broadcast.
AT_ONCE = 8
WINDOW, STEP = 32, 16
LEAST_COSINE = 0.55


class Passages(NamedTuple):
    """What a task needs to search for one block of benchmark passages."""

    ids: pa.Array
    vocabulary: np.ndarray  # sorted word hashes
    weight: np.ndarray  # inverse document frequency of each word, and 0 for other words
    basis: np.ndarray  # latent vector of each word, and 0 for other words
    latent: np.ndarray  # unit latent vector of each passage
    words: list[np.ndarray]  # numbers of each passage's words
    answers: list[np.ndarray]  # words of which half must be found as well
    least: float  # sum of squared weights that a window with a leak has at least; common words add little


def lowered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits of lower-cased texts, and each text's first word."""
    return hashed_words(*text_bytes(pc.utf8_lower(column.cast(pa.large_string()))), KINDS, VALUES)


def numbered(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary; its length for other words."""
    at = np.searchsorted(vocabulary, words)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words, at, len(vocabulary))


def common_subsequence(wanted: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each wanted word."""
    places: dict[int, int] = {}
    for i, word in enumerate(wanted.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(wanted)) - 1
    row = full
    for word in text.tolist():
        if match := places.get(word):
            both = row & match
            row = (row + both | row - both) & full
    return len(wanted) - row.bit_count()


def _document_frequency(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                words, first = lowered_words(part.column("text"))
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                once = np.unique(owner * len(seen) + numbered(words, shared.value)) % len(seen)
                seen[:-1] += np.bincount(once, minlength=len(seen))[:-1]
                seen[-1] += len(part)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(vocabulary) + 1, np.int64)
    found[rows["word"]] = rows["n"]
    return found[:-1], int(found[-1])


def _times_transpose(passages: DataFrame, vocabulary: np.ndarray, weight: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A'(A R) for the TF-IDF matrix A (unit rows) of the passages, summed over Spark's tasks."""
    shared = passages.sparkSession.sparkContext.broadcast((vocabulary, weight, right))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, right = shared.value
        total = np.zeros((len(vocabulary) + 1, right.shape[1]))
        for batch in batches:
            words, first = lowered_words(batch.column("text"))
            words = numbered(words, vocabulary)
            for start, end in zip(first[:-1], first[1:], strict=True):
                own, count = np.unique(words[start:end], return_counts=True)
                row = count * weight[own]
                row = row / max(np.linalg.norm(row), 1e-9)
                total[own] += np.outer(row, row @ right[own])
        at = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], ["word", "sums"])

    added = F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(right.shape[1])]).alias("sums")
    rows = passages.select("text").mapInArrow(multiplied, "word long, sums array<double>").groupBy("word").agg(added).toPandas()
    product = np.zeros_like(right)
    if len(rows):
        product[rows["word"]] = np.stack(rows["sums"].to_numpy())
    return product


def fit_passages(passages: DataFrame, known: np.ndarray, frequency: np.ndarray, total: int) -> Passages:
    """The latent space and checks of one block of benchmark passages (item_id, text and maybe answer).

    ``known`` holds sorted word hashes, those of the block included, ``frequency`` in how many of the
    ``total`` documents each occurs.
    """
    items = passages.toArrow().combine_chunks()
    words, first = lowered_words(items["text"].combine_chunks())
    vocabulary = np.unique(words)
    weight = np.append(np.log((total + 1) / (frequency[np.searchsorted(known, vocabulary)] + 1)) + 0.1, 0)
    basis = np.random.default_rng(5).normal(size=(len(vocabulary) + 1, len(items)))
    for _ in range(2):
        basis = np.linalg.qr(_times_transpose(passages, vocabulary, weight, basis))[0]
    basis[-1] = 0
    own = [numbered(words[a:b], vocabulary) for a, b in zip(first[:-1], first[1:], strict=True)]
    latent = np.stack([(basis[w] * weight[w, None]).sum(0) for w in own])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    answers = [np.unique(w)[np.argsort(-weight[np.unique(w)], kind="stable")][: ceil(len(w) / 4)] for w in own]
    if "answer" in items.column_names:
        said, begin = lowered_words(items["answer"].combine_chunks())
        given = [numbered(said[a:b], vocabulary) for a, b in zip(begin[:-1], begin[1:], strict=True)]
        answers = [np.unique(a) if len(a) else rare for a, rare in zip(given, answers, strict=True)]
    masses = [(weight[w] ** 2).sum() * min(1, (WINDOW - STEP) / len(w)) for w in own]
    return Passages(
        items["item_id"].combine_chunks(), vocabulary, weight, basis.astype(np.float32), latent.astype(np.float32), own, answers, 0.35 * min(masses)
    )


def leaks_in(words: np.ndarray, first: np.ndarray, passages: Passages, least_share: float) -> list[tuple[int, int, float]]:
    """(text, passage, share of its words in order) for the best window of each leaked passage."""
    words = numbered(words, passages.vocabulary)
    mass = np.concatenate([[0], np.cumsum(passages.weight[words] ** 2)])
    steps = np.maximum(1, np.ceil((np.diff(first) - WINDOW) / STEP).astype(np.int64) + 1)
    text = np.repeat(np.arange(len(steps)), steps)
    start = first[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
    end = np.minimum(start + WINDOW, first[text + 1])
    heavy = np.flatnonzero(mass[end] - mass[start] >= passages.least)
    best: dict[tuple[int, int], float] = {}
    for at in range(0, len(heavy), 1024):
        rows = heavy[at : at + 1024]
        place = start[rows, None] + np.arange(WINDOW)
        held = np.where(place < end[rows, None], words[np.minimum(place, len(words) - 1)], len(passages.vocabulary))
        near = np.matmul(passages.weight[held].astype(np.float32)[:, None], passages.basis[held])[:, 0]
        near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
        for i, item in np.argwhere(near @ passages.latent.T >= LEAST_COSINE):
            row, wanted = rows[i], passages.words[item]
            key = (int(text[row]), int(item))
            if best.get(key, 0) == 1:
                continue
            around = words[max(first[text[row]], start[row] - len(wanted)) : min(first[text[row] + 1], end[row] + len(wanted))]
            around = around[around < len(passages.vocabulary)]
            share = common_subsequence(wanted, around) / len(wanted)
            if share >= least_share and 2 * np.isin(passages.answers[item], around).sum() >= len(passages.answers[item]):
                best[key] = max(share, best.get(key, 0))
    return [(*key, share) for key, share in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.6) -> DataFrame:
    """doc_id, item_id and share for every benchmark passage found in a document.

    ``share`` is the part of the passage's words found in their order, ``least_share`` at least;
    case and punctuation don't count. If the benchmark has a column ``answer``, half of its words
    must be near as well; without one, or where it is null, the passage's rarest words stand in.
    The benchmark is searched in blocks of BLOCK passages, AT_ONCE of them in one pass over all texts.
    Null or empty passages and texts match nothing; repeated rows give repeated results. Ids can be of
    any type and null.
    """
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    passages = benchmark.select(columns).filter("text rlike '[\\\\p{L}\\\\p{N}]'")
    passages, count = number_rows_counted(passages, columns, "number", start=0)
    passages = materialize(passages.withColumn("block", F.floor(F.col("number") / BLOCK)).drop("number"), "passages")
    schema = docs.select("doc_id").join(benchmark.select("item_id")).withColumn("share", F.lit(0.0)).schema
    found = docs.sparkSession.createDataFrame([], schema)
    blocks = ceil(count / BLOCK)
    for start in range(0, blocks, AT_ONCE):
        group = range(start, min(start + AT_ONCE, blocks))
        texts = passages.filter(F.col("block").between(group[0], group[-1])).select("text").toArrow()["text"]
        known = np.unique(lowered_words(texts.combine_chunks())[0])
        frequency, total = _document_frequency(docs, known)
        fitted = [fit_passages(passages.filter(F.col("block") == block).drop("block"), known, frequency, total) for block in group]
        shared = docs.sparkSession.sparkContext.broadcast(fitted)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    words, first = lowered_words(part.column("text"))
                    for block in shared.value:
                        leaks = leaks_in(words, first, block, least_share)
                        yield pa.RecordBatch.from_arrays(
                            [
                                part.column("doc_id").take(pa.array([text for text, _, _ in leaks], pa.int64())),
                                block.ids.take(pa.array([item for _, item, _ in leaks], pa.int64())),
                                pa.array([share for _, _, share in leaks], pa.float64()),
                            ],
                            ["doc_id", "item_id", "share"],
                        )

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return found

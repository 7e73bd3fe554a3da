"""Quality classifier: logistic regression over hashed word n-grams, learned by FTRL-proximal steps.

A text is the list of its words and punctuation marks; its features are hashed single tokens,
hashed pairs, and one feature counting four-token runs seen elsewhere in the same text. A score
is the sparse dot product of feature frequencies and weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.texts import byte_kinds, byte_values, grams, hashed_words, mix, number_lists, slices, text_bytes

BITS = 20
REPEATS = 2**BITS
KINDS, VALUES = byte_kinds(marks=True), byte_values(lower=False)
#: Frequencies are scaled so that a feature in every tenth token weighs 1.
SCALE = np.float32(10)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts end to end, the text each belongs to, and tokens per text."""
    words, first = hashed_words(*text_bytes(column), KINDS, VALUES)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def within(size: int) -> tuple[np.ndarray, np.ndarray]:
        runs = grams(words, size)
        whole = owner[: len(runs)] == owner[size - 1 :]
        return runs[whole], owner[: len(runs)][whole]

    pairs, pair_owner = within(2)
    fours, four_owner = within(4)
    _, place, count = np.unique(fours ^ mix(four_owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = four_owner[count[place] > 1]
    bucket = lambda hashes: (hashes >> np.uint64(64 - BITS)).astype(np.int32)
    return (
        np.concatenate([bucket(words), bucket(pairs), np.full(len(again), REPEATS, np.int32)]),
        np.concatenate([owner, pair_owner, again]),
        sizes,
    )


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4,
          alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (the last one is the bias) after FTRL-proximal updates over (features, values) rows."""
    z = np.zeros(REPEATS + 2)
    n = np.zeros(REPEATS + 2)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rest = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0, rest / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            at, values = np.append(at, REPEATS + 1), np.append(values, 1)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]) * values
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None)).astype(np.float32)


def score(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text; an empty text gets the bias alone."""
    buckets, owner, sizes = features(column)
    dot = np.bincount(owner, weights[buckets], len(sizes)) * SCALE / np.maximum(sizes, 1)
    return 1 / (1 + np.exp(-np.clip(dot + weights[-1], -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            buckets, owner, sizes = features(part.column("text"))
            ats, values = [], []
            ends = np.searchsorted(owner[order := np.argsort(owner, kind="stable")], np.arange(len(sizes) + 1))
            for i, n in enumerate(sizes):
                at, count = np.unique(buckets[order[ends[i] : ends[i + 1]]], return_counts=True)
                ats.append(at)
                values.append((count * SCALE / max(n, 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(ats, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["label", "at", "value"],
            )


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> np.ndarray:
    """Weights learned from labelled texts: ``labels`` has doc_id and label (0 or 1).

    If there are more than ``most`` labels, those with the lowest hash of their doc_id are used;
    this bounds what the driver trains on. Null labels and labels without a text are left out.
    Without any label every weight is 0, so every score is 0.5.
    """
    chosen = labels.filter("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
        .select("label", "text")
        .mapInArrow(_examples, "label int, at array<int>, value array<float>")
        .toArrow()
    )
    return train(list(zip(number_lists(rows["at"]), number_lists(rows["value"]), strict=True)), rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every text, one row per input row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score(part.column("text"), shared.value), pa.float64())], ["doc_id", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(scored, docs.select("doc_id", F.lit(0.0).alias("score")).schema)

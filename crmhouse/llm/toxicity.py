"""Toxicity: subword-bag embeddings averaged into a linear softmax, trained jointly in numpy.

A word is the average of the embeddings of its character n-grams, so an unseen misspelling shares
vectors with known words. A text is as toxic as its most toxic word, because one insult in a long
text would vanish in an average over the whole text; training follows the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.texts import mix, number_lists, slices

BITS = 19
SIZES = (3, 5, 7)
LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams (with word borders) of lower-cased texts, word by word.

    Returns the buckets, the number of the word each belongs to (in order), a hash of each word,
    and the number of the first word of each text (and the end). Words are runs of letters.
    """
    lowered = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTER[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    word_of = np.cumsum(np.concatenate([[False], letter[1:] & ~letter[:-1]])) - 1
    first = np.searchsorted(starts, np.cumsum([0, *map(len, lowered)]))
    buckets, words = [], []
    running, inside = codes, np.ones(len(codes), bool)
    for size in range(2, max(SIZES) + 1):
        count = max(0, len(codes) - size + 1)
        running = mix(running[:count] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :])
        if size > 2:
            inside = inside[:count] & letter[size - 2 : size - 2 + count]
        if size in SIZES:
            at = np.flatnonzero(inside)
            buckets.append((running[at] >> np.uint64(64 - BITS)).astype(np.int32))
            words.append(word_of[at + 1])
    powers = mix(codes * np.uint64(0x9E3779B97F4A7C15) + (np.arange(len(codes)) - starts[word_of]).astype(np.uint64)) if len(starts) else codes
    keys = np.add.reduceat(np.where(letter, powers, np.uint64(0)), starts) if len(starts) else np.zeros(0, np.uint64)
    return np.concatenate(buckets), np.concatenate(words), keys, first


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8,
          passes: int = 5, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """The logit each n-gram bucket adds to its word, and the bias, from (buckets, n-grams per word) rows.

    Each step finds the text's most toxic word and moves that word's n-gram embeddings and the
    softmax weights together (Adagrad).
    """
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.1, (2**BITS, width)).astype(np.float32)
    softmax = draw.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias, seen = np.array([1.0, -1.0], np.float32), np.full(2**BITS, 1e-2, np.float32)
    seen_softmax = 1e-1
    for turn in range(passes):
        for i in draw.permutation(len(examples)):
            buckets, sizes = examples[i]
            if not len(sizes):
                continue
            begin = np.cumsum(sizes) - sizes
            logit = np.add.reduceat(vectors[buckets] @ (softmax[:, 1] - softmax[:, 0]), begin) / sizes
            top = int(logit.argmax())
            own = buckets[begin[top] : begin[top] + sizes[top]]
            mean = vectors[own].mean(0)
            odds = np.exp(np.clip(logit[top] + bias[1] - bias[0], -30, 30))
            wrong = odds / (1 + odds) - labels[i]
            pull = wrong * (softmax[:, 1] - softmax[:, 0])
            seen[own] += pull @ pull
            seen_softmax += wrong * wrong * (mean @ mean)
            vectors[own] -= rate * pull / np.sqrt(seen[own])[:, None]
            step = np.float32(rate * 0.1 / np.sqrt(seen_softmax)) * wrong * mean
            softmax[:, 1] -= step
            softmax[:, 0] += step
            bias += np.array([0.01, -0.01], np.float32) * np.float32(wrong)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def score(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability that each text is toxic; one without letters gets a plain text's low score."""
    buckets, words, keys, first = subwords(texts)
    logits = np.bincount(words, weights[buckets], len(keys)) / np.maximum(np.bincount(words, minlength=len(keys)), 1)
    most = np.full(len(texts), -5.0)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        most[some] = np.maximum.reduceat(logits, first[some])
    return 1 / (1 + np.exp(-np.clip(most + bias, -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            ats, sizes = [], []
            for text in part.column("text").to_pylist():
                buckets, words, keys, _ = subwords([text])
                _, once = np.unique(keys, return_index=True)
                kept = np.isin(words, once)
                order = np.argsort(words[kept], kind="stable")
                ats.append(buckets[kept][order])
                sizes.append(np.bincount(words[kept], minlength=len(keys))[np.sort(once)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(ats, pa.list_(pa.int32())), pa.array(sizes, pa.list_(pa.int32()))], ["label", "at", "size"]
            )


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 5000) -> tuple[np.ndarray, float]:
    """N-gram logits and bias learned from labelled texts: ``labels`` has doc_id and label (0 or 1).

    If there are more than ``most`` labels, those with the lowest hash of their doc_id are used;
    this bounds what the driver trains on. Null labels and labels without a text are left out.
    Toxic texts should be the smaller part, as in a corpus: the many clean ones show which words
    are harmless.
    """
    chosen = labels.filter("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
        .select("label", "text")
        .mapInArrow(_examples, "label int, at array<int>, size array<int>")
        .toArrow()
    )
    return train(list(zip(number_lists(rows["at"]), number_lists(rows["size"]), strict=True)), rows["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every text, one row per input row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = score(part.column("text").to_pylist(), *shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, docs.select("doc_id", F.lit(0.0).alias("score")).schema)

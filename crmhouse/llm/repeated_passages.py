"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the last few words of a text, and a cut falls where the hash is lowest
among its neighbours. So cuts depend on nearby words alone, and an insertion moves no cut beyond
its surroundings. A chunk runs from a cut to the first one at least a given number of words on; it
is matched by digest, and matches that overlap or touch are joined to passages. Chunks begin at
every cut, so each word of a passage lies in a whole chunk that another document has too; short
common phrases from several documents don't add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmhouse.llm.texts import byte_kinds, byte_values, hashed_words, mix, slices, text_bytes
from crmhouse.session import materialize

KINDS, VALUES = byte_kinds(marks=False), byte_values(lower=True)
GEAR_WORDS = 4
REACH = 2
#: An odd factor and its inverse modulo 2 ** 64, for digests of any run of words from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def cut_points(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a cut follows each word; ``owner`` numbers the text of each word."""
    rolled = np.zeros(len(words), np.uint64)
    for back in range(min(GEAR_WORDS, len(words))):
        same = owner[back:] == owner[: len(owner) - back]
        rolled[back:] += np.where(same, words[: len(words) - back] << np.uint64(16 * back), np.uint64(0))
    rolled = mix(rolled)
    lowest = np.ones(len(words), bool)
    for step in range(1, min(REACH, len(words) - 1) + 1):
        same = owner[step:] == owner[:-step]
        lowest[step:] &= ~same | (rolled[step:] < rolled[:-step])
        lowest[:-step] &= ~same | (rolled[:-step] < rolled[step:])
    return lowest | np.append(owner[1:] != owner[:-1], True)[: len(words)]


def chunks(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every chunk of ``size`` words or more; ``first`` holds where each text starts."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = np.flatnonzero(cut_points(words, owner)) + 1
    starts = np.append(0, ends[:-1])[: len(ends)]
    # Without a cut for long, as in a word said over and over, there is one every ``size`` words.
    place = np.arange(len(words)) - np.repeat(starts, ends - starts)
    cuts = np.append(np.flatnonzero(place % size == 0), len(words))
    begin = cuts[:-1]
    begin = begin[begin + size <= first[owner[begin] + 1]]
    # The last chunk of a text ends with it.
    whole = first[1:][np.diff(first) >= size]
    last = cuts[np.searchsorted(cuts, whole - size, "right") - 1]
    return np.append(begin, last), np.append(cuts[np.searchsorted(cuts, begin + size)], whole)


def _digests(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each run of words."""
    powers = np.cumprod(np.full(len(words) + 1, FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(words) + 1, INVERSE, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def _chunked(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, first = hashed_words(*text_bytes(part.column("text")), KINDS, VALUES)
                first = first.astype(np.int64)
                begin, end = chunks(words, first, size)
                owner = np.searchsorted(first, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner)),
                        pa.array(_digests(words, begin, end).view(np.int64)),
                        pa.array((begin - first[owner]).astype(np.int32)),
                        pa.array((end - first[owner]).astype(np.int32)),
                    ],
                    ["doc_id", "digest", "start_word", "end_word"],
                )

    return run


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """doc_id, start_word, end_word, n_words, first_doc_id and removed for each repeated passage.

    A passage is a run of words covered by chunks of ``least_words`` words or more that each occur
    in another document too. Cuts near either end of the shared text can differ, so a few words there
    can be left out, and a repeat of little more than ``least_words`` words can be missed; one of 50
    words is found. first_doc_id is the smallest doc_id with one of its chunks; ``removed`` is false
    only in the document that held all of them first. Words are counted from 0, A-Z lower-cased.
    Repeats within one document, repeated rows of one doc_id, null or empty texts and rows without
    doc_id give no passages. A doc_id can be of any type that has an order.
    """
    schema = docs.select("doc_id").schema.add("digest", "long").add("start_word", "integer").add("end_word", "integer")
    cut = docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(_chunked(least_words), schema)
    shared = cut.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # Stored before the join, so that Spark can split a chunk that very many documents share.
    shared = materialize(shared.select("digest", "first"), "shared_chunks")
    found = cut.join(shared, "digest").select("doc_id", "start_word", "end_word", "first").distinct()
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    begins = F.coalesce(F.col("start_word") > F.lag("end_word").over(order), F.lit(True))
    runs = found.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return (
        runs.groupBy("doc_id", "run")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("first").alias("first_doc_id"),
            F.max(F.col("first") != F.col("doc_id")).alias("removed"),
        )
        .withColumn("n_words", F.col("end_word") - F.col("start_word"))
        .select("doc_id", "start_word", "end_word", "n_words", "first_doc_id", "removed")
    )

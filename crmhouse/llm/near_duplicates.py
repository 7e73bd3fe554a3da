"""Near-duplicate documents: fast similarity sketches, banding, and exact verification.

1. Every text becomes a set of hashed word shingles; texts with equal sets form one class.
2. Each class is sketched: in round after round every shingle falls into a hashed bin, later
   rounds into one fixed bin each, and a bin keeps its first value. So every bin gets filled,
   even for short texts, and the share of equal bins estimates the similarity.
3. Classes that agree in a whole band of bins may be similar; chains of these make up groups.
4. Within a group all pairs are compared on their full sets. A large group is cut into blocks,
   and each pair of blocks is one small task, so no task holds a whole group. A task returns
   enough links to connect what is similar, not all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.components import connected_components
from crmhouse.llm.texts import byte_kinds, byte_values, grams, hashed_words, mix, slices, text_bytes
from crmhouse.session import materialize

KINDS, VALUES = byte_kinds(marks=False), byte_values(lower=True)
BANDS, ROWS = 25, 5
BLOCK_CLASSES, BLOCK_SHINGLES = 1000, 2_000_000
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle as a whole."""
    words, first = hashed_words(*text_bytes(column), KINDS, VALUES)
    runs, sets = grams(words, size), []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        else:
            sets.append(grams(words[start:end], end - start) if end > start else np.zeros(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set (all EMPTY for an empty set)."""
    sizes = np.array([len(s) for s in sets], np.int64)
    items, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    kept = np.full(len(sets) * bins, EMPTY)
    for turn in range(2 * bins):
        if not len(items):
            break
        drawn = mix(items + np.array([turn + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        low = drawn & np.uint64(2**32 - 1)
        place = ((low * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(kept, owner * bins + place, (drawn >> np.uint64(32)) + (np.uint64(turn) << np.uint64(32)))
        open_ = (kept.reshape(-1, bins) == EMPTY).any(1)[owner]
        items, owner = items[open_], owner[open_]
    return kept.reshape(-1, bins)


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), size)
                drawn = sketches(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, row])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return run


def similar_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the lowest index of a set that it is linked to directly or through others."""
    sizes = np.array([len(s) for s in sets], np.int64)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(items, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, 4096):
        here = (number >= low) & (number < low + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[here], number[here] - low] = 1
        common += has @ has.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(1)
        if (lower == label).all():
            return label
        label = lower


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if they share at least ``percent`` % of the union of their shingles
    (``shingle`` words, A-Z lower-cased). component_id is the smallest doc_id reachable over
    links; the document with that id is kept. Texts without words (null, empty, white space) have
    no shingles and stand alone. Repeated rows stay repeated and share one result. A row without
    doc_id joins the component of its text, and is never kept. An empty table gives no rows. At
    80 % similarity a pair agrees in no band, and so may be missed, with odds of 5 in 100,000; at
    85 % of 4 in 10 million. Pairs found by way of a group are compared exactly.
    """
    rows = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _sketched(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"
        ),
        "sketches",
    )
    classes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes = materialize(classes, "classes")
    links = materialize(_links(docs, classes, shingle, percent), "links")
    found = connected_components(links)
    labels = classes.join(found, classes["id"] == found["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(labels, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _links(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar classes."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    firsts = materialize(bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "bands")
    near = bands.join(firsts, "band").filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    members = connected_components(near).join(classes.select(F.col("id").alias("node"), "n_shingles", "digest"), "node")
    members = materialize(members, "members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = materialize(members.groupBy("component").agg(blocks.alias("blocks")), "group_sizes")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = members.join(sizes, "component").select("node", "digest", "component", own.alias("own"), other.alias("other"))
    cells = cells.select(
        "node", "digest", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pa.array(group["text"], pa.string()), shingle)
        same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == bytes(d) for s, d in zip(sets, group["digest"], strict=True)]
        ids, sets = group["node"].to_numpy()[same], [s for s, ok in zip(sets, same, strict=True) if ok]
        label = similar_within(sets, percent) if len(sets) > 1 else np.arange(len(sets))
        linked = label != np.arange(len(sets))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return cells.join(texts, "node").select("cell", "node", "digest", "text").groupBy("cell").applyInPandas(compare, "a long, b long")

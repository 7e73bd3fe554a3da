"""Best-fit packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.llm.texts import slices
from crmhouse.llm.tokens import word_ids_of
from crmhouse.session import materialize

OPEN_SEQUENCES = 16_384
PIECES_PER_TASK = 50_000


class OpenSequences:
    """A bounded number of open sequences, found by free space in a bitset.

    A piece goes to the sequence with the least free space that holds it. If none does, a new one
    opens, and if too many are open the fullest closes.
    """

    def __init__(self, size: int, most: int = OPEN_SEQUENCES):
        self.size, self.most, self.free, self.bits, self.open, self.made = size, most, defaultdict(list), 0, 0, 0

    def _take(self, free: int) -> int:
        sequence = self.free[free].pop()
        if not self.free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and its offset there."""
        if fits := self.bits >> length:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            sequence, free = self.made, self.size
            self.made += 1
        if rest := free - length:
            self.free[rest].append(sequence)
            self.bits |= 1 << rest
            self.open += 1
        return sequence, self.size - free


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces.

    A document is its token ids (no special tokens added) and ``end_id``. Only one longer than
    ``size`` is cut, and only its last piece may be shorter. Null counts as an empty text, whose
    only token is ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids_of(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows, starts, lengths, checks = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = words.of_text(text or "") + end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        rows.append(row)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        checks.append(zlib.crc32(piece))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array([start // size for start in starts], pa.int32()),
                        *(pa.array(values, pa.int64()) for values in (starts, lengths, checks)),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    long = F.lit(0).cast("long")
    schema = docs.select("doc_id", F.lit(0).alias("piece"), *(long.alias(c) for c in ("start", "length", "ids_crc32"))).schema
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """The pieces of ``cut_documents`` with the sequence_id and offset where each lies.

    Tasks pack separate shares of about PIECES_PER_TASK pieces, longest first, so each task leaves
    at most a few sequences part-filled. Pieces are ordered in full, so a repeated task packs the
    same way; repeated rows are packed like any others. An empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, tokenizer_file, end_id, size), "pieces")
    tasks = max(1, ceil(pieces.count() / PIECES_PER_TASK))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(size)
        for batch in batches:
            places = [sequences.place(length) for length in batch["length"].tolist()]
            batch["offset"] = pd.Series([offset for _, offset in places], dtype="int64")
            batch["sequence_id"] += pd.Series([sequence for sequence, _ in places], dtype="int64")
            yield batch

    spread = (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 32))
        .withColumn("offset", F.lit(0).cast("long"))
    )
    return spread.mapInPandas(packed, spread.schema)

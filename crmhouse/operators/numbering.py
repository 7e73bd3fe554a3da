"""Gap-free row numbering over a whole table without a single-partition window.

``row_number() over (order by ...)`` with no partition moves the whole table into one task.
Instead the rows are range-partitioned on the full sort key (which ends in a unique
tie-breaker, so even a value shared by a third of the rows is split across partitions),
sorted within partitions and tagged with their partition index and position. The tagged
table is written to the scratch folder so that the partitioning is fixed, the rows per
partition are counted (one small row per partition, collected once) and a running sum of
those counts gives each partition's offset. The final number is ``start + offset + position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse.session import materialize

_TAG = "_crmhouse_rowtag"
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out_col: str,
    start: int = 1,
) -> DataFrame:
    """Add ``out_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order (end it in a unique key) for the result to be
    reproducible; rows equal in every sort column get consecutive numbers in any order.
    The result does not depend on how the input is split.
    """
    return number_rows_counted(df, order_by, out_col, start)[0]


def number_rows_counted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out_col: str,
    start: int = 1,
) -> tuple[DataFrame, int]:
    """``number_rows`` and the number of rows numbered (known from the partition counts)."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn(_TAG, F.monotonically_increasing_id()), "numbering")
    part = F.shiftright(F.col(_TAG), _PART_BITS)
    # One row per partition (bounded by the partition count, never by the data): the running
    # offsets are computed once here and joined as a small local table to every consumer.
    counts = sorted(tuple(r) for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    spark = df.sparkSession
    offsets_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    within = F.col(_TAG) - F.shiftleft(F.shiftright(F.col(_TAG), _PART_BITS), _PART_BITS)
    numbered = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets_df), "_part")
        .withColumn(out_col, (F.lit(start) + F.col("_offset") + within).cast("bigint"))
    )
    return numbered.drop(_TAG, "_part", "_offset"), running


_PLACE = ["_file", "_block"]


def with_places(stored: DataFrame) -> DataFrame:
    """The rows of a stored table with the place they are read from, for ``number_rows_in_place``."""
    return stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))


def number_rows_in_place(df: DataFrame, key: str, out_col: str, start: int = 1) -> DataFrame:
    """``number_rows`` by ``key`` for rows that are stored in its order, without moving them.

    ``df`` has the rows of ``with_places`` or some of them. Each block of a file holds a range of keys
    in order, so a row's number is its position in the block after the rows of all earlier blocks.
    """
    tagged = materialize(df.withColumn(_TAG, F.monotonically_increasing_id()), "numbering")
    blocks = tagged.groupBy(*_PLACE).agg(F.min(_TAG).alias("_first"), F.count(F.lit(1)).alias("_rows"), F.min(key).alias("_least"), F.count_if(F.col(key).isNull()).alias("_nulls"))
    offsets, running = [], start
    # One row per block: its size bounds them, as partitions do in ``number_rows``.
    for b in blocks.orderBy(F.col("_nulls") == 0, "_least").collect():
        offsets.append((b["_file"], b["_block"], running - b["_first"]))
        running += b["_rows"]
    shifts = df.sparkSession.createDataFrame(offsets, "_file string, _block bigint, _shift bigint")
    numbered = tagged.join(F.broadcast(shifts), _PLACE).withColumn(out_col, F.col(_TAG) + F.col("_shift"))
    return numbered.drop(_TAG, "_shift", *_PLACE)

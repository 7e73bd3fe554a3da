"""Merging repeated and re-extracted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose values Spark can replace in place while it merges rows in a hash table.
FIXED_WIDTH = (T.BooleanType, T.IntegralType, T.FractionalType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str,
    versions_col: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` must be equal in full (they are copies), so the
    choice is unique. With ``versions_col`` the number of distinct rows of the key is added,
    exact repeats counted once. Both steps aggregate partially before the shuffle, so a key
    holding a large share of the rows does not land whole in one task. Rows without texts are
    merged in a hash table; texts make Spark sort all rows before the shuffle, so leave out those
    that are not needed, and parse the others first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    source = df.distinct() if versions_col else df
    if not versions_col and all(isinstance(f.dataType, FIXED_WIDTH) for f in df.schema.fields):
        values = [F.max_by(c, order_col).alias(c) for c in cols if c not in (*keys, order_col)]
        merged = source.groupBy(*keys).agg(F.max(order_col).alias(order_col), *values)
        dated = F.col(order_col).isNotNull()
        return merged.select(*[F.when(dated, F.col(c)).alias(c) if c in keys else F.col(c) for c in cols])
    aggs = [F.max_by(F.struct(*cols), F.col(order_col)).alias("_latest")]
    if versions_col:
        aggs.append(F.count(F.lit(1)).alias(versions_col))
    merged = source.groupBy(*keys).agg(*aggs)
    out = [F.col(f"_latest.{c}").alias(c) for c in cols]
    if versions_col:
        out.append(F.col(versions_col))
    return merged.select(*out)


def newest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The rows of ``latest_per_key`` for keys that come a few times each and an ``order_col`` without nulls.

    Rows are moved once, as they are, and stay dealt out by ``key``, so a join on it does not move
    them again. All rows of a key pass through one task.
    """
    newest = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") == 1).drop("_age")


def latest_in_order(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The rows of ``latest_per_key``, in ascending order of ``key`` within and across partitions.

    For keys that come a few times each: rows are moved once and sorted, so no task keeps a table of
    all its keys in memory, and ``number_rows_in_place`` can number the stored rows without moving
    them again. All rows of a key pass through one task.
    """
    latest = newest_rows(df.repartitionByRange(key), key, order_col)
    return latest.select(*[F.when(F.col(order_col).isNotNull(), F.col(c)).alias(c) for c in df.columns])


def distinct_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))

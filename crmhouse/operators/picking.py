"""Random picks of one eligible row of another table, without a cross product.

Picking "the first row of the pool in random order" separately for every row sorts the whole
pool once per row. Here the pool is numbered once (1..n, or 1..n per
eligibility class), every row draws a slot from a keyed hash, and one equi-join on the slot
fetches the pick. The distribution is the same (uniform over the eligible rows, drawn with
replacement) and the work is one join.

Only a table with one row per calendar day is broadcast by force; other joins are Spark's choice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmhouse.functions.draws import draw_slot
from crmhouse.operators.numbering import number_rows, number_rows_counted


def numbered_pool(pool: DataFrame, order_by: Sequence[str | Column], slot_col: str = "_slot") -> tuple[DataFrame, int]:
    """Number a pool 1..n in a total order and return it with its size n."""
    return number_rows_counted(pool, order_by, slot_col)


def pick_numbered(
    left: DataFrame,
    slot: Column,
    pool: DataFrame,
    pool_slot_col: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join each row of ``left`` to the pool row whose number equals ``slot``.

    ``columns`` maps output names to pool columns. Every left row is kept exactly once; a
    null slot (empty pool) gives nulls.
    """
    right = pool.select(F.col(pool_slot_col).alias("_pick_slot"), *[F.col(v).alias(k) for k, v in columns.items()])
    return left.withColumn("_pick_slot", slot).join(right, "_pick_slot", "left").drop("_pick_slot")


def _month_index(d: Column) -> Column:
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def active_pairs(
    days: DataFrame,
    periods: DataFrame,
    day_col: str = "day",
    member_col: str = "member",
    start_col: str = "start_day",
    end_col: str = "end_day",
) -> DataFrame:
    """All (day, member) pairs where the member's period holds the day.

    A period holds a day when ``start <= day`` and ``end`` is null or ``day <= end``; a null
    start holds no day. ``days`` must hold distinct days. Instead of a nested-loop range join,
    periods are cut into the calendar months they overlap (clamped to the span of ``days``)
    and joined to the days on the month, then filtered exactly; the work grows with
    members x months, not members x days.
    """
    bounds = days.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        empty = T.StructType([days.schema[day_col], periods.schema[member_col]])
        return days.sparkSession.createDataFrame([], empty)
    lo, hi = bounds["lo"], bounds["hi"]
    first_month = F.greatest(_month_index(F.col(start_col)), _month_index(F.lit(lo)))
    last_month = F.least(_month_index(F.coalesce(F.col(end_col), F.lit(hi))), _month_index(F.lit(hi)))
    cut = (
        periods.where(F.col(start_col).isNotNull())
        .select(member_col, start_col, end_col, first_month.alias("_m0"), last_month.alias("_m1"))
        .where(F.col("_m0") <= F.col("_m1"))
        .withColumn("_month", F.explode(F.sequence(F.col("_m0"), F.col("_m1"))))
    )
    keyed_days = days.select(F.col(day_col), _month_index(F.col(day_col)).alias("_month"))
    joined = keyed_days.join(cut, "_month").where(
        (F.col(day_col) >= F.col(start_col)) & (F.col(end_col).isNull() | (F.col(day_col) <= F.col(end_col)))
    )
    return joined.select(day_col, member_col)


def _days_between(day: Column, first: dt.date) -> Column:
    return F.datediff(day, F.lit(first))


def duty_blocks(periods: DataFrame, first: dt.date, last: dt.date, member_col: str, start_col: str, end_col: str) -> DataFrame:
    """Each member's period within first..last as whole calendar blocks of 1, 2, 4, 8... days.

    Columns: member_col, _level (block length 2^_level) and _index (block number from ``first``).
    A period takes two blocks of each length at most, and each of its days lies in exactly one.
    """
    days = (last - first).days + 1
    start = F.greatest(_days_between(F.col(start_col), first), F.lit(0))
    end = F.least(F.coalesce(_days_between(F.col(end_col), first) + 1, F.lit(days)), F.lit(days))

    def of_level(level: Column) -> Column:
        low = F.ceil(F.col("_from") / F.pow(F.lit(2), level)).cast("int")
        high = F.floor(F.col("_to") / F.pow(F.lit(2), level)).cast("int")
        block = lambda index: F.struct(level.alias("_level"), index.alias("_index"))
        ends = F.array(F.when(low % 2 == 1, block(low)), F.when(high % 2 == 1, block(high - 1)))
        return F.when(low < high, F.array_compact(ends)).otherwise(F.array())

    levels = F.sequence(F.lit(0), F.lit(days.bit_length()))
    cut = periods.where(F.col(start_col).isNotNull()).select(member_col, start.alias("_from"), end.alias("_to")).where("_from < _to")
    return cut.select(member_col, F.explode(F.flatten(F.transform(levels, of_level))).alias("_block")).select(member_col, "_block.*")


def distinct_days(rows: DataFrame, day_col: str) -> DataFrame:
    """The days that occur in ``day_col``, as ``_day``."""
    return rows.where(F.col(day_col).isNotNull()).select(F.col(day_col).alias("_day")).distinct()


def duty_pool(days: DataFrame, periods: DataFrame, member_col: str, start_col: str, end_col: str) -> tuple[DataFrame, DataFrame]:
    """(pool, per_day): members numbered block by block, and where each day's members lie in it.

    ``days`` has distinct days in ``_day``. ``pool`` has member_col and ``_place``. ``per_day`` has
    ``_day``, ``_eligible`` (members on duty) and ``_runs``: for each block that holds the day, the
    first place, the size, and the members in the day's earlier blocks. Days without staff are absent.
    """
    bounds = days.agg(F.min("_day").alias("first"), F.max("_day").alias("last")).first()
    first, last = bounds["first"] or dt.date(2000, 1, 1), bounds["last"] or dt.date(2000, 1, 1)
    blocks = duty_blocks(periods, first, last, member_col, start_col, end_col)
    pool = number_rows(blocks, ["_level", "_index", member_col], "_place")
    sizes = pool.groupBy("_level", "_index").agg(F.min("_place").alias("start"), F.count("*").alias("size"))
    levels = F.explode(F.sequence(F.lit(0), F.lit((last - first).days.bit_length() + 1))).alias("_level")
    within = days.select("_day", levels).withColumn(
        "_index", F.floor(_days_between(F.col("_day"), first) / F.pow(F.lit(2), F.col("_level"))).cast("int")
    )
    earlier = Window.partitionBy("_day").orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    held = within.join(sizes, ["_level", "_index"]).withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    per_day = held.groupBy("_day").agg(
        F.sum("size").alias("_eligible"), F.sort_array(F.collect_list(F.struct("before", "size", "start"))).alias("_runs")
    )
    return pool.select(member_col, "_place"), per_day


def pick_active(
    left: DataFrame,
    key_col: str,
    day_col: str,
    periods: DataFrame,
    out_col: str,
    seed: int | str,
    salt: str,
    member_col: str = "member",
    start_col: str = "start_day",
    end_col: str = "end_day",
    eligible_col: str | None = None,
    duty: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Give each left row one member drawn uniformly from those active on its day.

    The pool holds a few rows per member, however long their periods (see ``duty_pool``): a slot
    drawn among the day's members gives a place in it, fetched by one join. Every left row is kept
    once; ``out_col`` is null when nobody is active (or the day is null). ``left`` is read twice,
    so cut an expensive plan with ``materialize`` first. With ``eligible_col`` the number of active
    members is added too (0 when nobody is). ``duty`` is the ``duty_pool`` of these days, or of more,
    if there is one already; then ``left`` is read once.
    """
    pool, per_day = duty or duty_pool(distinct_days(left, day_col), periods, member_col, start_col, end_col)
    # One row per day, which the calendar bounds.
    sized = left.join(F.broadcast(per_day), left[day_col] == per_day["_day"], "left").drop("_day")
    sized = sized.withColumn("_slot", draw_slot(seed, salt, key_col, F.col("_eligible")))
    run = F.get(F.filter("_runs", lambda r: F.col("_slot") <= r["before"] + r["size"]), F.lit(0))
    placed = sized.withColumn("_run", F.when(F.col("_slot").isNotNull(), run))
    placed = placed.withColumn("_place", F.col("_run.start") + F.col("_slot") - F.col("_run.before") - 1)
    picked = placed.join(pool.withColumnRenamed(member_col, out_col), "_place", "left")
    if eligible_col:
        picked = picked.withColumn(eligible_col, F.coalesce(F.col("_eligible"), F.lit(0)).cast("bigint"))
    return picked.drop("_place", "_slot", "_run", "_runs", "_eligible")

"""Plan of the daily calendar dimension."""

from __future__ import annotations

import calendar as _pycal
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.temporal import calendar_week, calendar_weekday

CALENDAR_SCHEMA = (
    "created_date date, start_month date, end_month date, year int, month int, day int, "
    "month_report string, month_name string, quarter int, day_of_year int, week int, weekday int"
)
CALENDAR_SORT = ["start_month", "end_month", "year", "month", "day"]


def month_end(d: dt.date) -> dt.date:
    return d.replace(day=_pycal.monthrange(d.year, d.month)[1])


def build_calendar(
    spark: SparkSession,
    as_of: dt.date = config.DEFAULT_AS_OF,
    start: dt.date = config.CALENDAR_START,
    month_labels: Sequence[str] = config.MONTH_LABELS,
    week_start: int = 1,
) -> DataFrame:
    """One row per day from ``start`` to the last day of ``as_of``'s month, both included.

    No rows when that end precedes ``start``. Weeks start on ``week_start`` (1 = Sunday, the
    default) with 1 January in week 1; weekday counts 1 to 7 from that day.
    """
    if len(month_labels) != 12:
        raise ValueError("twelve month labels are required")
    days = (month_end(as_of) - start).days + 1
    d = F.col("created_date")
    labels = F.array(*[F.lit(x) for x in month_labels])
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("created_date")
    ).select(
        d,
        F.trunc(d, "month").alias("start_month"),
        F.last_day(d).alias("end_month"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "yyyy-MM").alias("month_report"),
        F.element_at(labels, F.month(d)).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        calendar_week(d, week_start).alias("week"),
        calendar_weekday(d, week_start).alias("weekday"),
    )

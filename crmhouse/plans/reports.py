"""Reports over the stored warehouse tables.

Every report is a pure function of stored tables. Frames that must list empty groups
(calendar days, months, buckets, flags) come from a dimension table or a literal list of
groups exploded into rows, never from a cross product of data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.temporal import parse_timestamp_text
from crmhouse.functions.text import gender_flag
from crmhouse.operators.picking import active_pairs
from crmhouse.plans.deal import staff_periods
from crmhouse.session import materialize


def _day(c: str) -> Column:
    return F.col(c).cast("date")


def _month_report(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def cycle_days(start: str = "date_create", end: str = "date_close") -> Column:
    """Fractional days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(86_400_000_000.0)


def _count_per_day(df: DataFrame, day: Column, name: str) -> DataFrame:
    return df.where(day.isNotNull()).groupBy(day.alias("created_date")).agg(F.count(F.lit(1)).alias(name))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def active_headcount_per_day(employee: DataFrame, calendar_day: DataFrame) -> DataFrame:
    """Staff on duty, starters and leavers per calendar day (dates only).

    Headcount is a running sum of +1 on each start day and -1 on the day after each end,
    over the calendar's days, so the work grows with staff + days, never staff x days.
    Periods that end before they start are never on duty. Changes before the first
    calendar day are applied on that day.
    """
    first_day = calendar_day.agg(F.min("created_date")).first()[0]
    if first_day is None:
        return calendar_day.select("created_date", *[F.lit(0).cast("bigint").alias(c) for c in ("headcount", "starters", "leavers")])
    start, end = _day("date_start"), _day("date_end")
    valid = employee.where(start.isNotNull() & (end.isNull() | (end >= start)))
    events = valid.select(F.greatest(start, F.lit(first_day)).alias("d"), F.lit(1).alias("delta")).unionByName(
        valid.where(end.isNotNull()).select(F.greatest(F.date_add(end, 1), F.lit(first_day)).alias("d"), F.lit(-1).alias("delta"))
    )
    deltas = events.groupBy(F.col("d").alias("created_date")).agg(F.sum("delta").alias("_delta"))
    starters = _count_per_day(employee, start, "starters")
    leavers = _count_per_day(employee, end, "leavers")
    # One row per calendar day: the running sum runs over a frame bounded by the calendar.
    running = Window.orderBy("created_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar_day.select("created_date")
        .join(deltas, "created_date", "left")
        .join(starters, "created_date", "left")
        .join(leavers, "created_date", "left")
        .select(
            "created_date",
            F.coalesce(F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias("headcount"),
            _zero("starters"),
            _zero("leavers"),
        )
    )


def staff_overlap_by_day(employee: DataFrame, job: DataFrame, calendar_day: DataFrame) -> DataFrame:
    """Employees on duty per calendar day and job title, titles and days without anybody included.

    As in ``active_headcount_per_day``, starts and ends are added up along the days, here within
    each title; the work grows with staff + days x titles. Jobs with equal titles count together.
    """
    bounds = calendar_day.agg(F.min("created_date").alias("first"), F.max("created_date").alias("last")).first()
    titles = job.select(F.col("name").alias("job_title"))
    every_day = F.explode(F.sequence(F.lit(bounds["first"]).cast("date"), F.lit(bounds["last"]).cast("date"))).alias("created_date")
    grid = titles.distinct().select("job_title", every_day)
    start, end = _day("date_start"), _day("date_end")
    on_duty = employee.where(start.isNotNull() & (end.isNull() | (end >= start))).select(
        "job_id", F.greatest(start, F.lit(bounds["first"])).alias("joined"), F.greatest(F.date_add(end, 1), F.lit(bounds["first"])).alias("gone"), end.alias("end")
    )
    changes = on_duty.select("job_id", F.col("joined").alias("created_date"), F.lit(1).alias("n")).unionByName(
        on_duty.where(F.col("end").isNotNull()).select("job_id", F.col("gone").alias("created_date"), F.lit(-1).alias("n"))
    )
    titled = changes.join(job.select(F.col("id").alias("job_id"), F.col("name").alias("job_title")), "job_id")
    per_day = titled.groupBy("job_title", "created_date").agg(F.sum("n").alias("_n"))
    so_far = Window.partitionBy("job_title").orderBy("created_date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(per_day, ["job_title", "created_date"], "left").select(
        "created_date", "job_title", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).cast("bigint").alias("headcount")
    )


def deal_close_curve(deal: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Share of deals still open after some days (Kaplan-Meier), open deals counted as still running.

    Deals are counted per length in days first, so the windows run over one row per length.
    """
    created, closed = _day("date_create"), _day("date_close")
    ended = closed.isNotNull() & (closed <= F.lit(as_of))
    known = deal.where((created <= F.lit(as_of)) & (closed.isNull() | (closed >= created)))
    days = F.datediff(F.when(ended, closed).otherwise(F.lit(as_of)), created)
    lengths = known.groupBy(days.alias("days")).agg(F.count("*").alias("_n"), F.count_if(ended).alias("closed"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("_n").over(longer)).where(F.col("closed") > 0)
    return at_risk.select("days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter).alias("share_open"))


def busiest_day_rosters(deal: DataFrame, employee: DataFrame, n: int = 20) -> DataFrame:
    """Everybody on staff on the ``n`` days with the most new deals, and how many of these each took.

    Days with equally many deals count in order of date.
    """
    taken = materialize(deal.groupBy(_day("date_create").alias("day"), "employee_id").agg(F.count("*").alias("own_deals")), "deals_taken")
    days = taken.groupBy("day").agg(F.sum("own_deals").alias("deals")).orderBy(F.desc("deals"), "day").limit(n)
    days = materialize(days, "busiest_days")
    on_staff = active_pairs(days.select("day"), staff_periods(employee)).withColumnRenamed("member", "employee_id")
    names = employee.select(F.col("id").alias("employee_id"), "last_name")
    return on_staff.join(days, "day").join(names, "employee_id").join(taken, ["day", "employee_id"], "left").select(
        F.col("day").alias("created_date"), "deals", "employee_id", "last_name", _zero("own_deals")
    )


def customers_by_region(region: DataFrame, customers: DataFrame) -> DataFrame:
    counts = customers.groupBy(F.col("region_id")).agg(F.count(F.lit(1)).alias("customers"))
    return region.join(counts, region["id"] == counts["region_id"], "left").select(
        region["id"].alias("region_id"), region["name"].alias("region_name"), _zero("customers")
    )


def customers_with_repeat_leads(lead: DataFrame) -> DataFrame:
    return (
        lead.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.min("date_create").alias("first_lead_at"),
            F.max("date_create").alias("last_lead_at"),
        )
        .where(F.col("leads") >= 2)
    )


def daily_deal_calendar(deal: DataFrame, calendar_day: DataFrame) -> DataFrame:
    created = _count_per_day(deal, _day("date_create"), "deals_created")
    closed = _count_per_day(deal, _day("date_close"), "deals_closed")
    return (
        calendar_day.select("created_date", "weekday")
        .join(created, "created_date", "left")
        .join(closed, "created_date", "left")
        .select("created_date", "weekday", _zero("deals_created"), _zero("deals_closed"))
    )


def closed_deals(deal: DataFrame) -> DataFrame:
    return deal.where(F.col("status_id") == config.DEAL_CLOSED)


def deal_cycle_time_by_month(deal: DataFrame) -> DataFrame:
    cycle = cycle_days()
    return (
        closed_deals(deal)
        .groupBy(_month_report(F.col("date_create")).alias("month_report"))
        .agg(
            F.count(F.lit(1)).alias("closed_deals"),
            F.avg(cycle).alias("avg_days"),
            F.min(cycle).alias("min_days"),
            F.max(cycle).alias("max_days"),
        )
    )


def deals_created_before_lead(deal: DataFrame, lead: DataFrame) -> DataFrame:
    leads = lead.select("lead_id", F.col("date_create").alias("_lead_created"))
    joined = deal.select("lead_id", "date_create").join(leads, "lead_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.col("date_create") < F.col("_lead_created")).alias("before_lead"),
    ).select(
        "deals",
        "before_lead",
        (F.col("before_lead") / F.when(F.col("deals") > 0, F.col("deals"))).cast("double").alias("share"),
    )


def deals_per_month_by_status(deal: DataFrame, calendar_day: DataFrame) -> DataFrame:
    months = calendar_day.groupBy("month_report").agg(F.first("month_name").alias("month_name"))
    frame = months.select(
        "month_report",
        "month_name",
        F.explode(F.array(F.lit(config.DEAL_CLOSED).cast("bigint"), F.lit(config.DEAL_OPEN).cast("bigint"))).alias("status_id"),
    )
    counts = deal.groupBy(_month_report(F.col("date_create")).alias("month_report"), "status_id").agg(
        F.count(F.lit(1)).alias("deals")
    )
    return frame.join(counts, ["month_report", "status_id"], "left").select(
        "month_report", "month_name", "status_id", _zero("deals")
    )


def employee_deal_load(employee: DataFrame, deal: DataFrame) -> DataFrame:
    counts = deal.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.col("status_id") == config.DEAL_OPEN).alias("open_deals"),
        F.count_if(F.col("status_id") == config.DEAL_CLOSED).alias("closed_deals"),
    )
    return employee.join(counts, employee["id"] == counts["employee_id"], "left").select(
        employee["id"].alias("employee_id"), "last_name", _zero("deals"), _zero("open_deals"), _zero("closed_deals")
    )


def employee_tenure(employee: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    start, end = _day("date_start"), _day("date_end")
    return employee.select(
        F.col("id").alias("employee_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        (F.datediff(F.coalesce(end, F.lit(as_of)), start) + 1).cast("int").alias("days_employed"),
    )


def lead_source_funnel(source: DataFrame, lead: DataFrame, deal: DataFrame) -> DataFrame:
    per_source = lead.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("status_id") == config.LEAD_QUALIFIED).alias("qualified_leads"),
    )
    deals_per_lead = deal.groupBy("lead_id").agg(F.count(F.lit(1)).alias("_deals"))
    deal_sources = (
        deals_per_lead.join(lead.select("lead_id", "source_id"), "lead_id")
        .groupBy("source_id")
        .agg(F.sum("_deals").alias("deals"))
    )
    return (
        source.select(F.col("id").alias("source_id"), F.col("name").alias("source_name"))
        .join(per_source, "source_id", "left")
        .join(deal_sources, "source_id", "left")
        .select("source_id", "source_name", _zero("leads"), _zero("qualified_leads"), _zero("deals"))
    )


def monthly_new_customers(customers: DataFrame) -> DataFrame:
    month = _month_report(parse_timestamp_text("date_create"))
    return customers.groupBy(month.alias("month_report")).agg(F.count(F.lit(1)).alias("customers"))


AGE_BUCKETS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365), ("366+", 366, None)]


def open_deal_aging(deal: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    age = F.datediff(F.lit(as_of), _day("date_create"))
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BUCKETS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    counts = (
        deal.where((F.col("status_id") == config.DEAL_OPEN) & (age >= 0))
        .groupBy(bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("open_deals"))
    )
    frame = deal.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(label) for label, _, _ in AGE_BUCKETS])).alias("age_bucket")
    )
    return frame.join(counts, "age_bucket", "left").select("age_bucket", _zero("open_deals"))


def open_deals_on_date(deal: DataFrame, day: dt.date) -> DataFrame:
    d = F.lit(day)
    open_then = (_day("date_create") <= d) & (F.col("date_close").isNull() | (_day("date_close") > d))
    return deal.where(open_then).groupBy("employee_id").agg(F.count(F.lit(1)).alias("open_deals"))


def quarterly_close_rate(deal: DataFrame) -> DataFrame:
    created = F.col("date_create")
    return (
        deal.groupBy(F.year(created).alias("year"), F.quarter(created).alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count_if(F.col("status_id") == config.DEAL_CLOSED).alias("closed_deals"),
        )
        .withColumn("close_rate", (F.col("closed_deals") / F.col("deals")).cast("double"))
    )


def revenue_by_service_month(deal: DataFrame, service_type: DataFrame, price: DataFrame) -> DataFrame:
    # Services and prices are dimensions; the deal side is aggregated per (month, type) first,
    # so the joins that price it see one row per group, not one per deal.
    per_type = closed_deals(deal).groupBy(
        _month_report(F.col("date_close")).alias("month_report"), "type_id"
    ).agg(F.count(F.lit(1)).alias("closed_deals"))
    priced = service_type.select(F.col("id").alias("type_id"), "price_id").join(
        price.select(F.col("id").alias("price_id"), "price"), "price_id"
    )
    return per_type.join(priced, "type_id", "left").select(
        "month_report",
        "type_id",
        "closed_deals",
        (F.col("price").cast("decimal(18,0)") * F.col("closed_deals").cast("decimal(10,0)")).cast("decimal(28,0)").alias("revenue"),
    )


def source_mix_by_month(lead: DataFrame) -> DataFrame:
    return lead.groupBy(_month_report(F.col("date_create")).alias("month_report"), "source_id").agg(
        F.count(F.lit(1)).alias("leads")
    )


def staff_by_gender_flag(employee: DataFrame) -> DataFrame:
    counts = employee.groupBy(gender_flag(F.col("second_name")).alias("flag")).agg(
        F.count(F.lit(1)).alias("employees"), F.count_distinct("first_name").alias("first_names")
    )
    frame = employee.sparkSession.range(1).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("flag"))
    return frame.join(counts, "flag", "left").select(
        F.col("flag").cast("int"), _zero("employees"), _zero("first_names")
    )


def top_employees_by_closed_deals(employee: DataFrame, deal: DataFrame, k: int = 10) -> DataFrame:
    """Employees ranked by closed deals, 1 + the number of employees with strictly more; ties kept.

    Ranks are computed on the distribution of counts (one row per distinct count), so no
    window has to hold every employee in one task.
    """
    counts = closed_deals(deal).groupBy("employee_id").agg(F.count(F.lit(1)).alias("_closed"))
    per_employee = employee.select(F.col("id").alias("employee_id")).join(counts, "employee_id", "left").select(
        "employee_id", F.coalesce(F.col("_closed"), F.lit(0)).cast("bigint").alias("closed_deals")
    )
    histogram = per_employee.groupBy("closed_deals").agg(F.count(F.lit(1)).alias("_with"))
    above = Window.orderBy(F.col("closed_deals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "closed_deals", (F.coalesce(F.sum("_with").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return per_employee.join(F.broadcast(ranks), "closed_deals").select("employee_id", "closed_deals", "rank")


def weekly_deal_counts(deal: DataFrame, calendar_day: DataFrame) -> DataFrame:
    created = _count_per_day(deal, _day("date_create"), "_deals")
    return (
        calendar_day.select("created_date", "year", "week")
        .join(created, "created_date", "left")
        .groupBy("year", "week")
        .agg(
            F.min("created_date").alias("week_start"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.coalesce(F.sum("_deals"), F.lit(0)).cast("bigint").alias("deals"),
        )
    )


def approx_deal_cycle_quantiles(deal: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per creation year: exact count of closed deals and approximate p50, p90, p99 cycle days.

    ``percentile_approx`` returns actual values whose rank is within ``n / accuracy`` of the
    exact rank, merging per-partition sketches instead of sorting the year's deals.
    """
    cycle = cycle_days()
    q = F.percentile_approx(cycle, [0.5, 0.9, 0.99], accuracy)
    return (
        closed_deals(deal)
        .groupBy(F.year("date_create").alias("year"))
        .agg(F.count(F.lit(1)).alias("closed_deals"), q.alias("_q"))
        .select(
            "year",
            "closed_deals",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )

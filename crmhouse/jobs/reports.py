"""Report jobs over the stored warehouse.

Each job makes sure the warehouse for its inputs and parameters is built (reusing a
finished build) and runs one report plan over the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crmhouse import config
from crmhouse.jobs.warehouse import open_warehouse
from crmhouse.plans import inspection, marts, reports
from crmhouse.plans.warehouse import KEYED_TABLES, SORTED_TABLES
from crmhouse.sources.store import WAREHOUSE_TABLES

SEED, AS_OF = config.DEFAULT_SEED, config.DEFAULT_AS_OF


def _wh(spark, extracts_dir, root, seed, as_of):
    return open_warehouse(spark, extracts_dir, root, seed, as_of)


def active_headcount_per_day(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Staff on duty, joiners and leavers for every calendar day."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.active_headcount_per_day(b.table("prod.employee"), b.table("prod.calendar_day"))


def staff_overlap_by_day(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Staff on duty per calendar day and job title."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.staff_overlap_by_day(b.table("prod.employee"), b.table("prod.job"), b.table("prod.calendar_day"))


def deal_close_curve(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """How likely a deal is still open some days after its creation."""
    return reports.deal_close_curve(_wh(spark, extracts_dir, root, seed, as_of).table("sales.deal"), as_of)


def source_key_map(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Which stored row each source record became."""
    return marts.source_key_map(_wh(spark, extracts_dir, root, seed, as_of), KEYED_TABLES)


def busiest_day_rosters(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF, n: int = 20) -> DataFrame:
    """Who was on staff on the days with the most new deals, and how many each took."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.busiest_day_rosters(b.table("sales.deal"), b.table("prod.employee"), n)


def customers_by_region(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Customers per stored region, regions without customers included."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.customers_by_region(b.table("sales.region"), b.table("sales.customers"))


def customers_with_repeat_leads(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Customers with two or more leads and their first and last lead times."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.customers_with_repeat_leads(b.table("sales.lead"))


def daily_deal_calendar(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Deals created and closed on every calendar day."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.daily_deal_calendar(b.table("sales.deal"), b.table("prod.calendar_day"))


def deal_cycle_time_by_month(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Creation-to-close time of closed deals by creation month."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.deal_cycle_time_by_month(b.table("sales.deal"))


def deals_created_before_lead(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """How many stored deals predate the lead drawn for them."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.deals_created_before_lead(b.table("sales.deal"), b.table("sales.lead"))


def deals_per_month_by_status(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Deals created per calendar month, open and closed, labelled from the calendar."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.deals_per_month_by_status(b.table("sales.deal"), b.table("prod.calendar_day"))


def employee_deal_load(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Deals per employee, open and closed, staff without deals included."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.employee_deal_load(b.table("prod.employee"), b.table("sales.deal"))


def employee_tenure(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Days employed per employee, up to as_of for current staff."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.employee_tenure(b.table("prod.employee"), as_of)


def lead_source_funnel(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Leads, qualified leads and deals per lead source."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.lead_source_funnel(b.table("sales.source"), b.table("sales.lead"), b.table("sales.deal"))


def monthly_new_customers(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Customers per month of their recorded creation text (null month when unreadable)."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.monthly_new_customers(b.table("sales.customers"))


def open_deal_aging(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Open deals by age bucket at as_of."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.open_deal_aging(b.table("sales.deal"), as_of)


def open_deals_on_date(
    spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF, day: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Deals open at the end of ``day`` per employee holding them."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.open_deals_on_date(b.table("sales.deal"), day)


def quarterly_close_rate(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Share of stored deals closed, by quarter of creation."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.quarterly_close_rate(b.table("sales.deal"))


def revenue_by_service_month(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Closed-deal revenue per service type and close month."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.revenue_by_service_month(b.table("sales.deal"), b.table("sales.service_type"), b.table("sales.price"))


def source_mix_by_month(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Leads per source and creation month."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.source_mix_by_month(b.table("sales.lead"))


def staff_by_gender_flag(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Employees and distinct drawn first names per gender flag."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.staff_by_gender_flag(b.table("prod.employee"))


def top_employees_by_closed_deals(
    spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF, k: int = 10
) -> DataFrame:
    """Employees ranked by closed deals, ranks up to k, ties kept."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.top_employees_by_closed_deals(b.table("prod.employee"), b.table("sales.deal"), k)


def weekly_deal_counts(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Deals per calendar (year, week), weeks starting on Sunday."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.weekly_deal_counts(b.table("sales.deal"), b.table("prod.calendar_day"))


def approx_deal_cycle_quantiles(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Approximate p50, p90 and p99 cycle days of closed deals per creation year."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    return reports.approx_deal_cycle_quantiles(b.table("sales.deal"))


def _tables(b) -> dict[str, DataFrame]:
    return {t: b.table(t) for t in WAREHOUSE_TABLES}


def warehouse_integrity_check(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Null, key and foreign-key rules re-checked on the stored tables."""
    return inspection.integrity_check(_tables(_wh(spark, extracts_dir, root, seed, as_of)))


def preview_tables(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """First five rows of every stored table in namespaces sales and prod."""
    return inspection.preview_tables(_tables(_wh(spark, extracts_dir, root, seed, as_of)))


def profile_columns(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Declared type and length rule of every stored column against its longest value."""
    return inspection.profile_columns(_tables(_wh(spark, extracts_dir, root, seed, as_of)))


def index_column_lists(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Sort columns of each sorted table, as the load prints them.

    The lists are taken from the stored tables' schemas: the non-key columns in declared
    order, and the calendar's month columns.
    """
    b = _wh(spark, extracts_dir, root, seed, as_of)
    specs = {}
    for table, sort in SORTED_TABLES.items():
        stored = b.table(table).columns
        specs[table] = [c for c in stored if c in sort]
    return inspection.index_column_lists(spark, specs)


def rejected_rows_report(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Every candidate row the build refused, with the rules it broke (the quarantine table)."""
    b = _wh(spark, extracts_dir, root, seed, as_of)
    out = None
    for t in WAREHOUSE_TABLES:
        r = b.rejected(t)
        out = r if out is None else out.unionByName(r)
    return out


def _propensity_features(b, as_of):
    from crmhouse.plans import propensity

    return propensity.deal_features(
        b.table("sales.deal"), b.table("sales.lead"), b.table("sales.service_type"),
        b.table("sales.price"), b.table("prod.employee"), as_of,
    )


def deal_close_propensity(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Score every open stored deal with a learned probability of closing (logistic regression)."""
    from crmhouse.plans import propensity
    from crmhouse.session import materialize

    b = _wh(spark, extracts_dir, root, seed, as_of)
    features = materialize(_propensity_features(b, as_of), "propensity_features")
    model, _ = propensity.fit(features, seed)
    return propensity.score_open_deals(model, features)


def deal_close_propensity_quality(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> float:
    """Held-out area under the ROC curve of the close-propensity model."""
    from crmhouse.plans import propensity

    b = _wh(spark, extracts_dir, root, seed, as_of)
    return propensity.fit(_propensity_features(b, as_of), seed)[1]

"""Jobs over the raw extracts: staging load, profiles, merges and renumbering."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.jobs.warehouse import default_root, ensure_table
from crmhouse.plans import extract_reports, staging_reports
from crmhouse.sources.extracts import read_extract, read_extracts
from crmhouse.sources.store import WarehouseStore
from crmhouse.session import materialize

SEED, AS_OF = config.DEFAULT_SEED, config.DEFAULT_AS_OF


def load_staging(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Copy the nine extracts, unchanged and with their declared schemas, into staging tables.

    Every file is checked against its declaration before anything is written; then each
    staging table is replaced in full. Returns the rows read per extract.
    """
    extracts = read_extracts(spark, extracts_dir)  # raises before any write
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    parts = []
    for name, df in extracts.items():
        staged = store.write(df, store.staging_path(name))
        parts.append(staged.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return functools.reduce(DataFrame.unionByName, parts)


def staging_row_counts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of every extract."""
    return staging_reports.staging_row_counts(read_extracts(spark, extracts_dir))


def duplicate_staging_keys(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Staging keys found in several rows, with copies and distinct versions."""
    return staging_reports.duplicate_staging_keys(read_extracts(spark, extracts_dir))


def contact_marker_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Null markers, real nulls and empty texts per contact column."""
    return staging_reports.contact_marker_report(read_extract(spark, extracts_dir, "crm_contact"))


def invalid_email_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """E-mail rows breaking the address rules or owned by nobody."""
    return staging_reports.invalid_email_report(
        read_extract(spark, extracts_dir, "crm_email"), read_extract(spark, extracts_dir, "crm_employee")
    )


def timestamp_conformance_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """How many timestamp texts parse, are markers, nulls or junk."""
    return staging_reports.timestamp_conformance_report(read_extracts(spark, extracts_dir))


def name_length_violations(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Texts longer than the warehouse length rules allow."""
    return staging_reports.name_length_violations(read_extracts(spark, extracts_dir))


def employee_period_check(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Staff whose employment period is missing, unreadable or inverted."""
    return staging_reports.employee_period_check(read_extract(spark, extracts_dir, "crm_employee"))


def staging_column_profile(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Nulls, distinct values and text lengths of every extract column."""
    return staging_reports.staging_column_profile(read_extracts(spark, extracts_dir))


def dedupe_contacts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Distinct contact rows with copies and conflicting-key flags."""
    return staging_reports.dedupe_contacts(read_extract(spark, extracts_dir, "crm_contact"))


def _upsert_state(spark, store: WarehouseStore, name: str, incoming: DataFrame, key: str) -> None:
    """Merge ``incoming`` into the stored current-state table ``name`` (newer rows win)."""
    path = f"{store.root}/state/{name}"
    state = store.read(path) if store.is_finished(path) else None
    merged = materialize(extract_reports.upsert_latest(state, incoming, key, "extracted_at"), name)
    store.write(merged, path)


def latest_deal_state(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Current row per deal with its version count; the stored current-state table is upserted."""
    deals = read_extract(spark, extracts_dir, "crm_deal")
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    _upsert_state(spark, store, "deal_current", deals.select(*extract_reports.DEAL_STATE_COLUMNS), "deal_id")
    return extract_reports.latest_deal_state(deals)


def latest_lead_state(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Current row per lead with its version count; the stored current-state table is upserted."""
    leads = read_extract(spark, extracts_dir, "crm_lead")
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    _upsert_state(spark, store, "lead_current", leads.select(*extract_reports.LEAD_STATE_COLUMNS), "lead_id")
    return extract_reports.latest_lead_state(leads)


def leads_in_key_order(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Current leads in ascending key order."""
    return extract_reports.leads_in_key_order(read_extract(spark, extracts_dir, "crm_lead"))


def number_deals_by_creation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Current deals numbered 1..n by creation time without gaps."""
    return extract_reports.number_deals_by_creation(read_extract(spark, extracts_dir, "crm_deal"))


def _rewrite_staging(spark, extracts_dir, root, name: str, df: DataFrame) -> DataFrame:
    """Replace the staging table ``name`` with ``df``."""
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    return store.write(df, store.staging_path(name))


def resequence_deal_keys(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Deal keys renumbered 1..n by creation time; the staging table is rewritten with the new keys."""
    out = extract_reports.resequence_deal_keys(read_extract(spark, extracts_dir, "crm_deal"))
    return _rewrite_staging(spark, extracts_dir, root, "crm_deal", out)


def resequence_lead_keys(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Lead keys renumbered 1..n by creation time; the staging table is rewritten with the new keys."""
    out = extract_reports.resequence_lead_keys(read_extract(spark, extracts_dir, "crm_lead"))
    return _rewrite_staging(spark, extracts_dir, root, "crm_lead", out)


def resequence_employee_keys(spark: SparkSession, extracts_dir: str, root: str | None = None) -> DataFrame:
    """Staff keys renumbered 1..n by employment start; the staging table is rewritten with the new keys."""
    out = extract_reports.resequence_employee_keys(read_extract(spark, extracts_dir, "crm_employee"))
    return _rewrite_staging(spark, extracts_dir, root, "crm_employee", out)


def random_deal_sample(spark: SparkSession, extracts_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """An exact-size uniform sample of current deals, reproducible by seed."""
    return extract_reports.random_deal_sample(read_extract(spark, extracts_dir, "crm_deal"), n, seed)


def approx_distinct_deals_by_month(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Estimated distinct deals per creation month (within 5%)."""
    return extract_reports.approx_distinct_deals_by_month(read_extract(spark, extracts_dir, "crm_deal"))


def eligible_staff_per_deal(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Staff on duty on each current deal's creation day (staff as the load accepts them)."""
    employee = ensure_table(spark, extracts_dir, "prod.employee", root, seed, as_of)
    return extract_reports.eligible_staff_per_deal(read_extract(spark, extracts_dir, "crm_deal"), employee)


def deals_without_active_employee(spark: SparkSession, extracts_dir: str, root=None, seed=SEED, as_of=AS_OF) -> DataFrame:
    """Creation days with deals while nobody was on staff."""
    employee = ensure_table(spark, extracts_dir, "prod.employee", root, seed, as_of)
    return extract_reports.deals_without_active_employee(read_extract(spark, extracts_dir, "crm_deal"), employee)


def deal_status_history(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Validity history of each deal's extracted versions: open or closed, from when to when."""
    return extract_reports.deal_status_history(read_extract(spark, extracts_dir, "crm_deal"))


def deals_as_reported(spark: SparkSession, extracts_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each creation month's deal counts as they were known at every month end."""
    return extract_reports.deals_as_reported(read_extract(spark, extracts_dir, "crm_deal"), as_of)

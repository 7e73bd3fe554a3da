import pytest

from crmhouse.jobs import staging
from tests.conftest import data_dir


def test_conformance_columns_add_up(spark):
    for r in staging.timestamp_conformance_report(spark, data_dir("sf0.001")).collect():
        assert r.parsed + r.markers + r.nulls + r.unparseable == r.row_count
        assert r.unparseable >= 0


def test_staging_profile_counts_every_row(spark):
    folder = data_dir("sf0.001")
    profile = {(r.table_name, r.column_name): r for r in staging.staging_column_profile(spark, folder).collect()}
    counts = {r.table_name: r.row_count for r in staging.staging_row_counts(spark, folder).collect()}
    for (table, _), r in profile.items():
        assert r.row_count == counts[table]
        assert r.nulls <= r.row_count


def test_employee_period_check_finds_inverted_periods(spark):
    rows = staging.employee_period_check(spark, data_dir("sf0.001")).collect()
    assert {r.problem for r in rows} <= {"start_missing", "start_unparseable", "end_unparseable", "end_before_start"}
    for r in rows:
        if r.problem == "end_before_start":
            assert r.date_end is not None and r.date_start is not None


def test_resequenced_keys_are_gap_free(spark):
    folder = data_dir("sf0.001")
    for job in (staging.resequence_deal_keys, staging.resequence_lead_keys, staging.resequence_employee_keys):
        ids = sorted(r.new_id for r in job(spark, folder, root=None).select("new_id").collect())
        assert ids == list(range(1, len(ids) + 1))


def test_random_sample_is_exact_and_reproducible(spark):
    folder = data_dir("sf0.001")
    a = {r.deal_id for r in staging.random_deal_sample(spark, folder, n=50, seed=7).collect()}
    b = {r.deal_id for r in staging.random_deal_sample(spark, folder, n=50, seed=7).collect()}
    c = {r.deal_id for r in staging.random_deal_sample(spark, folder, n=50, seed=8).collect()}
    assert len(a) == 50 and a == b and a != c
    everything = staging.random_deal_sample(spark, folder, n=10**9, seed=7).count()
    assert everything == staging.latest_deal_state(spark, folder).count()


def test_approx_distinct_within_five_percent(spark):
    from pyspark.sql import functions as F

    from crmhouse.functions.temporal import parse_timestamp_text
    from crmhouse.sources.extracts import read_extract

    folder = data_dir("sf0.01")
    deals = read_extract(spark, folder, "crm_deal")
    exact = {
        r[0]: r[1]
        for r in deals.groupBy(F.date_format(parse_timestamp_text("date_create"), "yyyy-MM").alias("m"))
        .agg(F.count_distinct("deal_id"))
        .where(F.col("m").isNotNull())
        .collect()
    }
    approx = {r.month_report: r.approx_deals for r in staging.approx_distinct_deals_by_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_leads_come_in_key_order(spark):
    ids = [r.lead_id for r in staging.leads_in_key_order(spark, data_dir("sf0.001")).collect()]
    assert ids == sorted(ids)

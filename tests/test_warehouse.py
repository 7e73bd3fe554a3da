import datetime as dt
import os

from pyspark.sql import functions as F

from crmhouse.jobs import reports
from crmhouse.jobs.warehouse import build_warehouse, open_build
from crmhouse.plans.calendar import build_calendar
from crmhouse.sources.extracts import read_extracts
from crmhouse.sources.store import WAREHOUSE_TABLES
from tests.conftest import data_dir


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_counts_cover_every_candidate(spark, small_build):
    counts = {r.table_name: (r.accepted, r.rejected) for r in small_build.counts().collect()}
    x = read_extracts(spark, small_build.extracts_dir)
    assert sum(counts["sales.region"]) == x["crm_region"].count()
    assert sum(counts["sales.customers"]) == x["crm_contact"].distinct().count()
    assert sum(counts["prod.employee"]) == x["crm_employee"].count()
    assert sum(counts["sales.lead"]) == x["crm_lead"].select("lead_id").distinct().count()
    assert sum(counts["sales.deal"]) == x["crm_deal"].select("deal_id").distinct().count()
    assert counts["sales.price"] == (10, 0) and counts["prod.status"] == (4, 0)


def test_draws_respect_ranges_and_eligibility(small_build):
    cust = small_build.table("sales.customers").agg(F.min("birthday"), F.max("birthday")).first()
    assert cust[0] >= dt.date(1960, 4, 10) and cust[1] <= dt.date(1999, 12, 21)
    prices = [r.price for r in small_build.table("sales.price").collect()]
    assert all(1000 <= p <= 49999 for p in prices)
    emp = small_build.table("prod.employee")
    deal = small_build.table("sales.deal")
    joined = deal.join(emp, deal.employee_id == emp.id)
    on_duty = (F.col("date_create").cast("date") >= emp.date_start.cast("date")) & (
        emp.date_end.isNull() | (deal.date_create.cast("date") <= emp.date_end.cast("date"))
    )
    assert joined.where(~on_duty).count() == 0
    lead = small_build.table("sales.lead")
    assert deal.join(lead, "lead_id").where(lead.status_id != 2).count() == 0
    flags = small_build.table("prod.employee").select(
        "first_name", F.substring("second_name", -1, 1).isin("a", "A", "а", "А").alias("f")
    )
    for r in flags.collect():
        n = int(r.first_name[4:])
        assert (n <= 8) == r.f


def test_same_seed_same_warehouse_and_resume(spark, tmp_root, small_build):
    root = os.path.join(tmp_root, "resume")
    folder = data_dir("sf0.001")
    partial = open_build(spark, folder, root=root)
    partial.run(only={"sales.region", "sales.customers", "prod.email"}, publish=False)
    # Leave a half-written lead table behind: files but no commit marker.
    half = partial.part_path("tables", "sales.lead")
    small_build.table("sales.lead").limit(3).write.mode("overwrite").parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    counts = {r.table_name: (r.accepted, r.rejected) for r in build_warehouse(spark, folder, root=root).collect()}
    assert counts == {r.table_name: (r.accepted, r.rejected) for r in small_build.counts().collect()}
    resumed = open_build(spark, folder, root=root)
    for t in WAREHOUSE_TABLES:
        assert resumed.table(t).exceptAll(small_build.table(t)).count() == 0, t
        assert small_build.table(t).exceptAll(resumed.table(t)).count() == 0, t


def test_calendar_bounds(spark):
    cal = build_calendar(spark, dt.date(2026, 8, 15))
    assert cal.count() == 2435
    assert build_calendar(spark, dt.date(2019, 5, 1)).count() == 0


def test_reports_obey_their_laws(spark, tmp_root, small_build):
    folder, root = data_dir("sf0.001"), os.path.join(tmp_root, "small")
    deal_count = small_build.table("sales.deal").count()
    lead = small_build.table("sales.lead")
    load = reports.employee_deal_load(spark, folder, root=root).collect()
    assert sum(r.deals for r in load) == deal_count
    assert all(r.deals == r.open_deals + r.closed_deals for r in load)
    funnel = reports.lead_source_funnel(spark, folder, root=root).collect()
    assert sum(r.leads for r in funnel) == lead.count()
    assert sum(r.deals for r in funnel) == deal_count
    assert all(r.deals == 0 for r in funnel if r.qualified_leads == 0)
    by_status = reports.deals_per_month_by_status(spark, folder, root=root).collect()
    assert sum(r.deals for r in by_status) == deal_count
    regions = reports.customers_by_region(spark, folder, root=root).collect()
    assert sum(r.customers for r in regions) == small_build.table("sales.customers").count()
    assert len(reports.open_deal_aging(spark, folder, root=root).collect()) == 5
    top = reports.top_employees_by_closed_deals(spark, folder, root=root, k=3).collect()
    for r in top:
        assert r.rank == 1 + sum(1 for o in load if o.closed_deals > r.closed_deals)
    assert reports.warehouse_integrity_check(spark, folder, root=root).where("violations != 0").count() == 0


def test_strict_tables_stop_publication(spark, tmp_root, small_build):
    import pytest

    from crmhouse.plans.warehouse import RejectedRowsError

    root = os.path.join(tmp_root, "strict")
    build = open_build(spark, data_dir("sf0.001"), root=root, strict_tables=["sales.region"])
    with pytest.raises(RejectedRowsError):
        build.ensure()
    assert build.store.published_build() is None


def test_preview_keeps_every_column_in_declared_order(spark, tmp_root, small_build):
    import json

    rows = reports.preview_tables(spark, data_dir("sf0.001"), root=os.path.join(tmp_root, "small")).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == set(WAREHOUSE_TABLES)
    for table, previews in by_table.items():
        assert sorted(p.position for p in previews) == list(range(1, len(previews) + 1)) and len(previews) <= 5
        for p in previews:
            assert list(json.loads(p.row_json)) == small_build.table(table).columns


def test_catalog_follows_the_build_in_use(spark, tmp_root, small_build):
    from crmhouse.jobs.warehouse import ensure_warehouse

    medium = ensure_warehouse(spark, data_dir("sf0.01"), root=os.path.join(tmp_root, "medium"))
    assert spark.table("sales.deal").count() == medium.table("sales.deal").count()
    ensure_warehouse(spark, data_dir("sf0.001"), root=os.path.join(tmp_root, "small"))
    assert spark.table("sales.deal").count() == small_build.table("sales.deal").count()


def test_profile_columns_respect_declared_lengths(spark, tmp_root, small_build):
    rows = reports.profile_columns(spark, data_dir("sf0.001"), root=os.path.join(tmp_root, "small")).collect()
    assert len(rows) == sum(len(small_build.table(t).columns) for t in WAREHOUSE_TABLES)
    for r in rows:
        if r.data_type == "string":
            assert r.declared_length in (10, 50, 100) and (r.max_length or 0) <= r.declared_length
        else:
            assert r.declared_length is None and r.max_length is None
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("sales.price", "price")] == "decimal(18,0)"
    assert types[("sales.deal", "date_close")] == "timestamp_ntz"


def test_options_reach_the_build(spark, tmp_root, small_build):
    from crmhouse.jobs.warehouse import ensure_warehouse

    root = os.path.join(tmp_root, "options")
    build = ensure_warehouse(spark, data_dir("sf0.001"), root=root, week_start=2, null_is_open=False, skip_last=True)
    monday = build.table("prod.calendar_day").where("created_date = date'2024-01-01'").first()
    assert (monday.weekday, monday.week) == (1, 1)
    for table, column, parent in (
        ("sales.customers", "region_id", "sales.region"),
        ("sales.service_type", "price_id", "sales.price"),
        ("prod.employee", "job_id", "prod.job"),
        ("sales.lead", "source_id", "sales.source"),
    ):
        assert build.table(table).agg(F.max(column)).first()[0] < build.table(parent).count(), table
    assert small_build.table("sales.lead").agg(F.max("source_id")).first()[0] == small_build.table("sales.source").count()


def test_null_close_text_counts_as_open_unless_told_otherwise(spark):
    from crmhouse.plans.deal import parse_deals

    deals = spark.createDataFrame([("2024-01-01T00:00:00", None)], "date_create string, date_close string")
    assert parse_deals(deals).first().close_open
    assert not parse_deals(deals, null_is_open=False).first().close_open


def test_finished_build_leaves_no_scratch(spark, tmp_root):
    from crmhouse.session import scratch_root

    scratch = os.path.join(scratch_root(spark).removeprefix("file:"), "crmhouse")
    before = set(os.listdir(scratch)) if os.path.isdir(scratch) else set()
    open_build(spark, data_dir("sf0.001"), root=os.path.join(tmp_root, "tidy")).ensure(only={"sales.region", "sales.customers"})
    assert set(os.listdir(scratch)) <= before

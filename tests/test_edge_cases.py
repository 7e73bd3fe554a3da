"""Edge cases on small rows built by the tests themselves (names and texts are made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crmhouse.jobs.staging import load_staging
from crmhouse.plans import customers as customers_plan
from crmhouse.plans import deal as deal_plan
from crmhouse.plans import dimensions
from crmhouse.sources import fs
from crmhouse.sources.extracts import EXTRACT_SCHEMAS, SchemaMismatchError, declared_schema

TS = "deal_id bigint, date_create string, date_close string, extracted_at timestamp_ntz"


def _employees(spark, rows):
    return spark.createDataFrame(rows, "id bigint, date_start timestamp_ntz, date_end timestamp_ntz")


def _leads(spark, rows):
    return spark.createDataFrame(rows, "lead_id bigint, status_id bigint")


def test_deal_period_edges_compare_dates_not_times(spark):
    at = dt.datetime(2024, 4, 2)
    # On staff 1 March 15:00 to 31 March 09:00; deals at noon on four days.
    staff = _employees(spark, [(1, dt.datetime(2024, 3, 1, 15), dt.datetime(2024, 3, 31, 9))])
    deals = spark.createDataFrame(
        [
            (10, "2024-02-28 12:00:00", "NULL", at),
            (11, "2024-03-01 12:00:00", "NULL", at),
            (12, "2024-03-31 12:00:00", "2024-03-30 12:00:00", at),
            (13, "2024-04-01 12:00:00", None, at),
        ],
        TS,
    )
    built = deal_plan.build_deal(deals, _leads(spark, [(1, 2), (2, 1)]), 3, staff, seed=42)
    table = {r.date_create.day: r for r in built.table.collect()}
    assert sorted(table) == [1, 31]
    assert table[1].status_id == 4 and table[1].date_close is None
    assert table[31].status_id == 3 and table[31].date_close < table[31].date_create
    assert all(r.lead_id == 1 and r.employee_id == 1 for r in table.values())
    assert sorted(r.deal_id for r in table.values()) == [1, 2]
    rejected = {r.source_key: r.reasons for r in built.rejected.collect()}
    assert rejected == {"10": "no_active_employee", "13": "no_active_employee"}


def test_deals_without_a_qualified_lead_or_readable_times_are_rejected(spark):
    at = dt.datetime(2024, 4, 2)
    staff = _employees(spark, [(1, dt.datetime(2020, 1, 1), None)])
    deals = spark.createDataFrame(
        [(1, "2024-03-01 12:00:00", "NULL", at), (2, "soon", "NULL", at), (3, " NULL", "tbd", at), (4, None, "NULL", at)],
        TS,
    )
    built = deal_plan.build_deal(deals, _leads(spark, [(1, 1)]), 3, staff, seed=42)
    assert built.table.count() == 0
    reasons = {r.source_key: r.reasons for r in built.rejected.collect()}
    assert reasons == {
        "1": "no_qualified_lead",
        "2": "bad_time,no_qualified_lead",
        "3": "bad_time,no_qualified_lead",
        "4": "missing,no_qualified_lead",
    }


def test_customers_drop_markers_and_conflicting_keys(spark):
    rows = [
        (1, "2021-01-01", "NULL", "Ivanov", "Petrovna"),
        (2, "2021-01-02", "null ", "Ivanov", "Petrovna"),
        (3, "2021-01-03", " NULL", "Ivanov", "Petrovna"),
        (4, "2021-01-04", "Nullson", "Ivanov", "Petrovna"),
        (5, "2021-01-05", "", "Ivanov", "Petrovich"),
        (6, "2021-01-06", "Anna", "Ivanova", "Petrovna"),
        (6, "2021-01-06", "Anna", "Ivanova", "Petrovna"),
        (7, "2021-01-07", "Olga", "Smirnova", "Petrovna"),
        (7, "2021-01-07", "Olga ", "Smirnova", "Petrovna"),
        (8, None, "Ira", "Orlova", "Petrovna"),
        (9, "2021-01-09", "Ira", "O" * 51, "Petrovna"),
    ]
    contacts = spark.createDataFrame(rows, "src_key bigint, date_create string, first_name string, last_name string, second_name string")
    built = customers_plan.build_customers(contacts, region_count=5, seed=42)
    kept = {r.first_name: r.id for r in built.table.collect()}
    assert kept == {" NULL": 1, "Nullson": 2, "": 3, "Anna": 4}
    reasons = sorted((r.source_key, r.reasons) for r in built.rejected.collect())
    assert reasons == [("1", "missing"), ("2", "missing"), ("7", "conflicting_key"), ("7", "conflicting_key"),
                       ("8", "missing"), ("9", "too_long")]
    assert {r.region_id for r in built.table.collect()} <= {1, 2, 3, 4, 5}


def test_an_empty_parent_rejects_every_child(spark):
    products = spark.createDataFrame([(1, "Audit"), (3, None)], "id bigint, name string")
    built = dimensions.build_service_type(products, price_count=10, seed=42)
    assert [tuple(r) for r in built.table.collect()][0][:2] == (1, "Audit")
    contacts = spark.createDataFrame([(1, "2021-01-01", "Anna", "Ivanova", "Petrovna")],
                                     "src_key bigint, date_create string, first_name string, last_name string, second_name string")
    none = customers_plan.build_customers(contacts, region_count=0, seed=42)
    assert none.table.count() == 0 and [r.reasons for r in none.rejected.collect()] == ["missing"]


def test_schema_mismatch_fails_the_staging_load_before_any_write(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in EXTRACT_SCHEMAS:
        schema = declared_schema(name)
        df = spark.createDataFrame([], schema)
        if name == "crm_deal":
            df = spark.createDataFrame([], "deal_id string, date_create string, date_close string, extracted_at timestamp_ntz")
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="staging-")
    with pytest.raises(SchemaMismatchError):
        load_staging(spark, folder, root=root)
    assert not fs.exists(spark, os.path.join(root, "staging"))


def test_email_rule_accepts_any_at_sign(spark):
    emails = spark.createDataFrame(
        [(1, "a@b"), (2, "@"), (3, "ab"), (4, None), (5, "x" * 49 + "@@")], "email_id bigint, name string"
    )
    built = dimensions.build_email(emails)
    assert sorted(r.name for r in built.table.collect()) == ["@", "a@b"]
    assert sorted((r.source_key, r.reasons) for r in built.rejected.collect()) == [
        ("3", "no_at"), ("4", "missing"), ("5", "too_long")
    ]
    assert built.keys.where(F.col("email_id") == 2).first().id == 2


def test_current_deals_are_merged_without_their_texts(spark):
    at = dt.datetime(2024, 4, 2)
    rows = [(1, "2024-03-01 12:00:00", "NULL", at), (1, "2024-03-01 12:00:00", "tbd", at + dt.timedelta(days=1)), (2, "soon", None, at)]
    latest = deal_plan.current_deal_times(spark.createDataFrame(rows, TS))
    found = {r.deal_id: (r.created_ts, r.close_open, r.bad_create, r.bad_close) for r in latest.collect()}
    assert found == {1: (dt.datetime(2024, 3, 1, 12), False, False, True), 2: (None, True, True, False)}
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()

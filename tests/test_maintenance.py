"""Jobs that change a stored warehouse, and that reports, later loads and the catalog see the changes."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from crmhouse.jobs import  reports
from crmhouse.jobs.warehouse import build_warehouse
from crmhouse.plans.calendar import build_calendar
from crmhouse.sources.store import WAREHOUSE_TABLES, WarehouseStore


@pytest.fixture
def stored(spark, tmp_root, small_build):
    """A warehouse of its own for each test, as built from the smallest extracts."""
    store = WarehouseStore(spark, os.path.join(tmp_root, uuid.uuid4().hex))
    store.publish(small_build.build_id, small_build.folders())
    return store


def _tables(store):
    return {t: sorted(map(repr, store.table(t).collect())) for t in WAREHOUSE_TABLES}


def test_an_update_writes_only_files_that_hold_changed_rows(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    rows = spark.range(100).select("id", F.lit("a").alias("x"), (F.col("id") % 7).alias("y")).repartitionByRange(10, "id")
    store.change({"tables/sales.sample": store.replaced(rows, "sales.sample")})
    (first,) = store.parts("sales.sample")
    for ids, value in (([3, 4], "b"), ([4, 55], "c")):
        changes = spark.createDataFrame([(i, value) for i in ids], "id long, x string")
        store.change({"tables/sales.sample": store.updated("sales.sample", "id", changes)})
    parts = store.parts("sales.sample")
    assert parts[0].folder == first.folder and len(parts[0].replaced) == 2
    assert store.rows(parts[1:]).count() < 30
    want = {i: ("c" if i in (4, 55) else "b" if i == 3 else "a", i % 7) for i in range(100)}
    for table in (store.table("sales.sample"), spark.table("sales.sample")):
        assert {r.id: (r.x, r.y) for r in table.collect()} == want and table.count() == 100


def test_stored_keys_take_little_room(spark, tmp_path):
    keys = spark.range(200_000).select((F.col("id") + 1).alias("deal_id"), (F.col("id") * 3).alias("src_deal_id")).coalesce(1)
    WarehouseStore(spark, str(tmp_path)).write(keys, str(tmp_path / "keys"))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 200_000 * 5

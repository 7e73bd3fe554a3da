"""Several jobs may build the same warehouse at once."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor


from crmhouse.jobs.warehouse import build_region, ensure_table, ensure_warehouse
from crmhouse.operators.picking import duty_blocks
from tests.conftest import data_dir


def test_threads_build_one_warehouse_at_once(spark, tmp_root, small_build):
    root = os.path.join(tmp_root, "at-once")
    jobs = [
        lambda: ensure_warehouse(spark, data_dir(), root=root).table("sales.lead"),
        lambda: ensure_table(spark, data_dir(), "sales.lead", root=root),
        lambda: ensure_table(spark, data_dir(), "sales.lead", root=root),
    ]
    with ThreadPoolExecutor(3) as pool:
        tables = list(pool.map(lambda job: job(), jobs))
    expected = small_build.table("sales.lead")
    for table in tables:
        assert table.count() == expected.count() and table.exceptAll(expected).isEmpty()


def test_a_region_load_needs_only_its_own_extract(spark, tmp_path):
    spark.read.parquet(f"{data_dir()}/crm_region.parquet").write.parquet(f"{tmp_path}/in/crm_region.parquet")
    assert build_region(spark, f"{tmp_path}/in", root=f"{tmp_path}/out").count() > 0


def test_duty_blocks_cover_each_day_once_in_few_rows(spark):
    day = dt.date(2020, 1, 1)
    periods = [(i, day + dt.timedelta(3 * i - 5), None if i % 3 == 0 else day + dt.timedelta(5 * i)) for i in range(12)]
    table = spark.createDataFrame(periods, "member int, start_day date, end_day date")
    for days in (1, 50, 100, 2000):
        last = day + dt.timedelta(days - 1)
        blocks = duty_blocks(table, day, last, "member", "start_day", "end_day").collect()
        covered = [(b.member, n) for b in blocks for n in range(b._index << b._level, (b._index + 1) << b._level)]
        expected = [
            (m, n) for m, s, e in periods for n in range(days)
            if s <= day + dt.timedelta(n) and (e is None or day + dt.timedelta(n) <= e)
        ]
        assert sorted(covered) == sorted(expected)
        assert max((sum(b.member == m for b in blocks) for m in range(12)), default=0) <= 2 * days.bit_length()

import datetime as dt
import random

from pyspark.sql import functions as F

from crmhouse.operators.dedupe import latest_in_order, latest_per_key
from crmhouse.operators.numbering import number_rows, number_rows_in_place, with_places
from crmhouse.operators.picking import active_pairs, pick_active
from crmhouse.session import materialize


def test_number_rows_matches_a_global_sort_with_a_hot_value(spark):
    rnd = random.Random(7)
    # A third of the rows share one leading value, as a bulk migration would.
    rows = [("2022-03-01 09:00:00" if i % 3 == 0 else f"2021-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}", i) for i in range(3000)]
    rows += [(None, 5000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "t string, k bigint").repartition(5)
    got = {r.k: r.n for r in number_rows(df, ["t", "k"], "n").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert got == {k: i + 1 for i, (_, k) in enumerate(ordered)}


def test_number_rows_starts_where_asked_and_ignores_the_split(spark):
    df = spark.range(0, 500).withColumn("g", F.col("id") % 3)
    a = number_rows(df.repartition(9), ["g", "id"], "n", start=8).select("id", "n")
    b = number_rows(df.coalesce(1), ["g", "id"], "n", start=8).select("id", "n")
    assert a.exceptAll(b).count() == 0
    assert a.agg(F.min("n"), F.max("n")).first() == (8, 507)


def test_number_rows_of_an_empty_frame(spark):
    assert number_rows(spark.range(0), ["id"], "n").count() == 0


def test_latest_per_key_keeps_the_newest_and_counts_versions(spark):
    rows = [
        (1, "a", dt.datetime(2024, 1, 1)),
        (1, "a", dt.datetime(2024, 1, 1)),
        (1, "b", dt.datetime(2024, 2, 1)),
        (2, None, dt.datetime(2024, 1, 5)),
        (2, None, dt.datetime(2024, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "k bigint, v string, at timestamp_ntz")
    got = {r.k: (r.v, r.versions) for r in latest_per_key(df, "k", "at", "versions").collect()}
    assert got == {1: ("b", 2), 2: (None, 1)}


def _brute_pairs(days, periods):
    out = set()
    for d in days:
        for m, s, e in periods:
            if s is not None and s <= d and (e is None or d <= e):
                out.add((d, m))
    return out


def test_active_pairs_equal_the_naive_range_join(spark):
    rnd = random.Random(3)
    base = dt.date(2020, 1, 1)
    days = sorted({base + dt.timedelta(days=rnd.randint(0, 900)) for _ in range(300)})
    periods = []
    for m in range(40):
        s = base + dt.timedelta(days=rnd.randint(-100, 900))
        e = None if m % 4 == 0 else s + dt.timedelta(days=rnd.randint(-20, 400))
        periods.append((m, None if m == 7 else s, e))
    ddf = spark.createDataFrame([(d,) for d in days], "day date")
    pdf = spark.createDataFrame(periods, "member bigint, start_day date, end_day date")
    got = {(r.day, r.member) for r in active_pairs(ddf, pdf).collect()}
    assert got == _brute_pairs(days, periods)


def test_pick_active_keeps_every_row_and_picks_only_eligible_staff(spark):
    # Employed 1 March 15:00 to 31 March 09:00: compared by date, on duty 1 to 31 March.
    periods = spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (2, dt.date(2024, 3, 20), None), (3, None, None)],
        "member bigint, start_day date, end_day date",
    )
    days = [dt.date(2024, 2, 28), dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 1), None]
    left = spark.createDataFrame([(i, days[i % 5]) for i in range(200)], "k bigint, d date")
    picked = pick_active(left, "k", "d", periods, "emp", 42, "t.emp", eligible_col="n").collect()
    assert len(picked) == 200
    allowed = {dt.date(2024, 2, 28): set(), dt.date(2024, 3, 1): {1}, dt.date(2024, 3, 31): {1, 2}, dt.date(2024, 4, 1): {2}, None: set()}
    for r in picked:
        assert (r.emp in allowed[r.d]) if allowed[r.d] else r.emp is None
        assert r.n == len(allowed[r.d])
    assert {r.emp for r in picked if r.d == dt.date(2024, 3, 31)} == {1, 2}


def test_close_curve_of_a_hand_worked_example(spark):
    from crmhouse.plans.reports import deal_close_curve

    day = lambda d: dt.datetime(2024, 1, d, 9)
    # Ended after 1, 1 and 3 days; still running after 2 and 9 days; one closes before it starts, one starts later.
    spans = [(1, 2), (5, 6), (1, 4), (8, None), (1, None), (5, 3), (11, None), (1, 20)]
    deals = spark.createDataFrame([(day(a), b and day(b)) for a, b in spans], "date_create timestamp_ntz, date_close timestamp_ntz")
    rows = [tuple(r) for r in deal_close_curve(deals, dt.date(2024, 1, 10)).orderBy("days").collect()]
    assert [r[:3] for r in rows] == [(1, 6, 2), (3, 3, 1)]
    assert [round(r[3], 12) for r in rows] == [round(4 / 6, 12), round(4 / 6 * 2 / 3, 12)]


def test_cycle_quantiles_are_values_of_their_year(spark):
    from crmhouse.plans.reports import approx_deal_cycle_quantiles

    start = dt.datetime(2024, 1, 1)
    deals = spark.createDataFrame(
        [(start, start + dt.timedelta(days=i), 3) for i in range(1, 101)] + [(start, None, 4)],
        "date_create timestamp_ntz, date_close timestamp_ntz, status_id long",
    )
    assert [tuple(r) for r in approx_deal_cycle_quantiles(deals).collect()] == [(2024, 100, 50.0, 90.0, 99.0)]


def test_an_older_row_never_replaces_a_newer_state(spark):
    from crmhouse.plans.extract_reports import upsert_latest

    schema = "id long, x string, at int"
    state, incoming = spark.createDataFrame([(1, "new", 5), (2, "old", 1)], schema), spark.createDataFrame([(1, "late", 3), (2, "newer", 2)], schema)
    assert {r.id: r.x for r in upsert_latest(state, incoming, "id", "at").collect()} == {1: "new", 2: "newer"}


def test_later_versions_leave_earlier_month_ends_alone(spark):
    from crmhouse.plans.extract_reports import deals_as_reported

    # Deal 1 is open in January 2020, closed from March and unreadable from April; deal 2 comes after the last month.
    rows = [(1, "2020-01-05 00:00:00", None, dt.datetime(2019, 12, 30)), (1, "2020-01-05 00:00:00", "2020-03-02 00:00:00", dt.datetime(2020, 3, 3))]
    rows += [rows[1], (1, "soon", None, dt.datetime(2020, 4, 1)), (2, "2020-01-05 00:00:00", None, dt.datetime(2020, 6, 1))]
    deals = spark.createDataFrame(rows, "deal_id long, date_create string, date_close string, extracted_at timestamp_ntz")
    found = sorted(tuple(r) for r in deals_as_reported(deals, dt.date(2020, 5, 31)).collect())
    assert found == [("2020-01", "2020-01", 1, 0), ("2020-01", "2020-02", 1, 0), ("2020-01", "2020-03", 1, 1)]


def test_rows_without_texts_merge_without_a_sort(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 5), (1, dt.datetime(2024, 2, 1), None), (2, dt.datetime(2024, 1, 5), 7)]
    latest = latest_per_key(spark.createDataFrame(rows, "k bigint, at timestamp_ntz, v int"), "k", "at")
    assert sorted(tuple(r) for r in latest.collect()) == [(1, dt.datetime(2024, 2, 1), None), (2, dt.datetime(2024, 1, 5), 7)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_latest_rows_in_order_are_numbered_without_moving_them_again(spark):
    # Made-up rows: every key comes twice or more, key 7 very often.
    rows = [(k, at, k * 100 + at) for k in range(0, 400, 3) for at in (2, 1, 2)] + [(7, at, 700 + at) for at in range(300)]
    rows = spark.createDataFrame(rows, "key bigint, at int, value bigint").repartition(5)
    stored = materialize(latest_in_order(rows, "key", "at"))
    numbered = number_rows_in_place(with_places(stored).where("key % 2 = 1"), "key", "n", start=10)
    newest = {k: k * 100 + 2 for k in range(0, 400, 3)} | {7: 999}
    wanted = [(k, newest[k]) for k in sorted(newest) if k % 2]
    assert [(r.key, r.value, r.n) for r in numbered.orderBy("key").collect()] == [(*w, n) for n, w in enumerate(wanted, 10)]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan

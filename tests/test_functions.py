import datetime as dt

from pyspark.sql import functions as F

from crmhouse.functions.draws import draw_date, draw_hash, draw_slot
from crmhouse.functions.temporal import calendar_week, calendar_weekday, parse_timestamp_text
from crmhouse.functions.text import gender_flag, is_marker, is_missing_or_marker
from crmhouse.plans.deal import status_by_close
from crmhouse.plans.lead import status_by_parity


def test_marker_ignores_case_and_trailing_spaces_only(spark):
    rows = [("NULL",), ("null ",), (" NULL",), ("Nullson",), ("",), (None,), ("Null",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(is_missing_or_marker("s")).collect()]
    assert got == [True, True, False, False, False, True, True]
    assert [r[0] for r in df.select(is_marker("s")).collect()][5] is None


def test_gender_flag_looks_at_the_stored_last_character(spark):
    rows = [("Petrovna",), ("PETROVNA",), ("Petrovich",), ("",), (None,), ("Петровна",), ("ПЕТРОВНА",), ("Petrovna ",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(gender_flag(F.col("s"))).collect()] == [1, 1, 0, 0, 0, 1, 1, 0]


def test_timestamp_text_shapes(spark):
    rows = [
        ("2021-02-28 10:00:00", dt.datetime(2021, 2, 28, 10)),
        ("  2021-02-28 10:00:00  ", dt.datetime(2021, 2, 28, 10)),
        ("2021-02-28T10:00:00.1234567", dt.datetime(2021, 2, 28, 10, 0, 0, 123456)),
        ("2021-02-28T10:00:00.5", dt.datetime(2021, 2, 28, 10, 0, 0, 500000)),
        ("20210228", dt.datetime(2021, 2, 28)),
        ("2021-02-30 10:00:00", None),
        ("2021-02-28 24:00:00", None),
        ("20211340", None),
        ("soon", None),
        ("NULL", None),
        ("", None),
        (None, None),
        ("2021-2-28 10:00:00", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_timestamp_text("s")).collect()]
    assert got == [r[1] for r in rows]


def test_calendar_week_and_weekday_golden_dates(spark):
    golden = [
        (dt.date(2020, 1, 1), 1, 4),
        (dt.date(2020, 1, 4), 1, 7),
        (dt.date(2020, 1, 5), 2, 1),
        (dt.date(2020, 2, 29), 9, 7),
        (dt.date(2020, 12, 31), 53, 5),
        (dt.date(2021, 1, 1), 1, 6),
        (dt.date(2021, 1, 3), 2, 1),
        (dt.date(2028, 12, 31), 54, 1),
    ]
    df = spark.createDataFrame([(d,) for d, _, _ in golden], "d date")
    got = [(r[0], r[1]) for r in df.select(calendar_week(F.col("d")), calendar_weekday(F.col("d"))).collect()]
    assert got == [(w, wd) for _, w, wd in golden]


def test_status_rules(spark):
    keys = spark.createDataFrame([(1,), (2,), (0,), (-3,)], "k bigint")
    assert [r[0] for r in keys.select(status_by_parity(F.col("k"))).collect()] == [2, 1, 1, 1]
    closes = spark.createDataFrame([("NULL",), ("2024-01-01 00:00:00",), (None,)], "c string")
    got = closes.select(status_by_close(is_missing_or_marker("c"))).collect()
    assert [r[0] for r in got] == [4, 3, 4]


def test_keyed_draws_are_reproducible_bounded_and_spread(spark):
    df = spark.range(0, 20000).repartition(7)
    drawn = df.select(
        "id",
        draw_slot(42, "t.slot", F.col("id"), 10).alias("slot"),
        draw_date(42, "t.day", F.col("id"), dt.date(1960, 1, 1), 100, 14600).alias("day"),
        draw_slot(42, "t.slot", F.col("id"), 0).alias("none"),
    )
    again = spark.range(0, 20000).coalesce(1).select("id", draw_slot(42, "t.slot", F.col("id"), 10).alias("slot"))
    assert drawn.select("id", "slot").exceptAll(again).count() == 0
    stats = drawn.agg(F.min("slot"), F.max("slot"), F.min("day"), F.max("day"), F.count("none")).first()
    assert (stats[0], stats[1]) == (1, 10)
    assert dt.date(1960, 4, 10) <= stats[2] and stats[3] <= dt.date(1999, 12, 21)
    assert stats[4] == 0
    counts = [r[1] for r in drawn.groupBy("slot").count().collect()]
    assert min(counts) > 1800 and max(counts) < 2200
    same = (F.pmod(draw_hash(42, "t.other", F.col("id")), F.lit(10)) + 1) == draw_slot(42, "t.slot", F.col("id"), 10)
    assert df.where(same).count() < 2400


def test_week_start_can_move_to_monday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),), (dt.date(2020, 12, 31),)], "d date")
    got = [(r[0], r[1]) for r in df.select(calendar_week(F.col("d"), 2), calendar_weekday(F.col("d"), 2)).collect()]
    # 2021-01-01 is a Friday: with Monday first, Sunday 3 January closes week 1 and Monday 4 opens week 2.
    assert got == [(1, 7), (2, 1), (53, 4)]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmhouse.functions.temporal import utc_date, utc_instant
from crmhouse.streaming import deal_ingest
from crmhouse.streaming.deal_ingest import STATE_SCHEMA, DealIngest


def deals(spark, *rows):
    return spark.createDataFrame([(i, created, None, dt.datetime(2024, 1, day)) for i, created, day in rows], STATE_SCHEMA)


@pytest.mark.parametrize("cut_off_at", ["deal_counts_by_day", "deal_current"])
def test_a_micro_batch_cut_off_and_repeated_gives_the_same_tables(spark, tmp_path, monkeypatch, cut_off_at):
    first = deals(spark, (1, "2024-01-01 10:00:00", 2), (2, "2024-01-01 11:00:00", 2))
    second = deals(spark, (1, "2024-01-03 10:00:00", 5), (2, "2023-01-01 00:00:00", 1), (3, "2024-01-03 12:00:00", 5))
    ingest = DealIngest(spark, str(tmp_path), buckets=4)
    new_folder = deal_ingest.new_batch_folder

    def fails(path, batch_id):
        if path.endswith(cut_off_at):
            raise OSError("the run was stopped")
        return new_folder(path, batch_id)

    for number, batch in enumerate([first, second]):
        monkeypatch.setattr(deal_ingest, "new_batch_folder", fails)
        with pytest.raises(OSError):
            ingest.apply(batch, number)
        monkeypatch.setattr(deal_ingest, "new_batch_folder", new_folder)
        ingest.apply(batch, number)
        ingest.apply(batch, number)
    assert sorted((r.deal_id, r.date_create) for r in ingest.current_state().collect()) == [
        (1, "2024-01-03 10:00:00"), (2, "2024-01-01 11:00:00"), (3, "2024-01-03 12:00:00"),
    ]
    assert sorted(ingest.daily_counts().collect()) == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 3), 2)]


def test_daily_counts_follow_from_bucket_versions_without_matching_deals(spark, tmp_path):
    ingest = DealIngest(spark, str(tmp_path), buckets=4)
    ingest.apply(deals(spark, (1, "2024-01-01 10:00:00", 2), (2, "2024-01-01 11:00:00", 2)), 0)
    old = ingest.current_state()
    new = deals(spark, (1, "2024-01-03 10:00:00", 5), (2, "2024-01-01 11:00:00", 2), (3, "unreadable", 5))
    counts = ingest._new_counts(old, new, 1)
    assert "Join" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(counts.collect()) == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 3), 1)]


def test_event_days_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        clocks = spark.sql("select explode(array(timestamp_ntz'2024-03-01 12:00:00', timestamp_ntz'2024-03-10 02:30:00')) as clock")
        day = utc_date(F.window(utc_instant(F.col("clock")), "1 day")["start"])
        found = clocks.select("clock", day.alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.day for r in found) == [dt.date(2024, 3, 1), dt.date(2024, 3, 10)]

"""Watermarked daily deal counts and contact de-duplication on streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse.functions.temporal import parse_timestamp_text, utc_date, utc_instant
from crmhouse.streaming.sources import extract_stream, run_until_caught_up

CONTACT_COLUMNS = ["src_key", "date_create", "first_name", "last_name", "second_name"]


def deal_counts_with_watermark(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Deals per creation day, counting each deal once, dropping rows that arrive too late.

    Event time is the parsed creation time. Rows whose creation lies more than ``delay``
    behind the latest creation seen are dropped by the watermark, and a day's count is emitted
    once the watermark passes the day, so state stays bounded. Days within ``delay`` of the newest
    creation are therefore not delivered yet. Days don't depend on the session's time zone.
    """
    created = stream.select("deal_id", parse_timestamp_text("date_create").alias("created_ts"))
    return (
        created.where(F.col("created_ts").isNotNull())
        .withColumn("created_ts", utc_instant(F.col("created_ts")))
        .withWatermark("created_ts", delay)
        .dropDuplicatesWithinWatermark(["deal_id"])
        .groupBy(F.window("created_ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("deals"))
        .select(utc_date(F.col("window.start")).alias("created_on"), "deals")
    )


def run_deal_counts_with_watermark(
    spark: SparkSession, arrivals_dir: str, output_dir: str, delay: str = "7 days", max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Append finished days to a Parquet table (exactly once through the file sink's log)."""
    counts = deal_counts_with_watermark(extract_stream(spark, arrivals_dir, "crm_deal", max_files_per_trigger), delay)
    path = f"{output_dir.rstrip('/')}/deal_counts_watermarked"
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", f"{output_dir.rstrip('/')}/_checkpoint_watermarked")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(path)


def dedupe_contact_stream(stream: DataFrame) -> DataFrame:
    """Each distinct contact row once (all five columns equal, nulls equal).

    The rows seen are kept in the streaming state store, which is checkpointed, so a restart
    never delivers a row twice. The state grows with the distinct rows; on a cluster use the
    RocksDB state store provider.
    """
    return stream.select(*CONTACT_COLUMNS).dropDuplicates(CONTACT_COLUMNS)


def run_contact_dedup(
    spark: SparkSession, arrivals_dir: str, output_dir: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Deliver each distinct arriving contact row once into a Parquet table (exactly once)."""
    path = f"{output_dir.rstrip('/')}/contact_distinct"
    deduped = dedupe_contact_stream(extract_stream(spark, arrivals_dir, "crm_contact", max_files_per_trigger))
    query = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", f"{output_dir.rstrip('/')}/_checkpoint_contacts")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(path)

"""Streaming deal ingest: a current-state deal table and running counts per creation day.

Per micro-batch the newest row of every arriving deal is merged into the current-state table,
newer extraction wins, so late and out-of-order arrivals update their deal and older arrivals
never overwrite newer state. The state table is partitioned into hash buckets of deal_id. A
micro-batch writes new versions of the buckets it touches beside the old ones, and readers take
each bucket's newest finished version.

The daily counts table (one row per creation day, so bounded by the calendar) is updated from
the touched buckets: what their old versions count on each day goes, what the new ones count comes.
A micro-batch reads only what earlier ones finished and overwrites nothing, so one that is cut off
at any point and repeated gives the same tables. Old versions stay until someone deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse.functions.temporal import parse_timestamp_text
from crmhouse.operators.dedupe import latest_per_key
from crmhouse.session import materialize
from crmhouse.sources import fs
from crmhouse.streaming.sources import batch_folders, extract_stream, new_batch_folder, run_until_caught_up

STATE_COLUMNS = ["deal_id", "date_create", "date_close", "extracted_at"]
STATE_SCHEMA = "deal_id bigint, date_create string, date_close string, extracted_at timestamp_ntz"
DEFAULT_BUCKETS = 64


class DealIngest:
    """Paths and the micro-batch handler of one deal ingest."""

    def __init__(self, spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.buckets = buckets
        self.state_path = f"{self.output_dir}/deal_current"
        self.counts_path = f"{self.output_dir}/deal_counts_by_day"
        self.checkpoint = f"{self.output_dir}/_checkpoint"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("deal_id"), F.lit(self.buckets)).cast("int")

    def _state(self, below: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Current deals before micro-batch ``below``: of each bucket, the newest version."""
        newest: dict[int, str] = {}
        for version in reversed(batch_folders(self.spark, self.state_path, below).values()):
            for folder in fs.folders(self.spark, version):
                newest.setdefault(int(folder.rsplit("=", 1)[1]), folder)
            if len(newest) == self.buckets:
                break
        paths = [folder for bucket, folder in newest.items() if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*paths)

    def current_state(self) -> DataFrame:
        return self._state()

    def daily_counts(self, below: int | None = None) -> DataFrame:
        versions = [*batch_folders(self.spark, self.counts_path, below).values()]
        if not versions:
            return self.spark.createDataFrame([], "created_on date, deals bigint")
        return self.spark.read.parquet(versions[-1])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in batch_folders(self.spark, self.counts_path):
            return  # finished before a restart
        incoming = latest_per_key(batch.select(*STATE_COLUMNS), "deal_id", "extracted_at").withColumn("bucket", self._bucket())
        incoming = materialize(incoming, "deal_batch")
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]  # at most `buckets` values
        if not touched:
            return
        existing = self._state(batch_id, touched).withColumn("bucket", self._bucket())
        # Dealt out by bucket once: rows of a deal share its bucket, and each deal has two rows at most.
        merged = latest_per_key(existing.unionByName(incoming).repartition("bucket"), ["bucket", "deal_id"], "extracted_at")
        state = new_batch_folder(self.state_path, batch_id)
        merged.write.partitionBy("bucket").parquet(state, compression="zstd")
        counts = self._new_counts(existing, self.spark.read.schema(STATE_SCHEMA).parquet(state), batch_id)
        # The counts go last: a micro-batch is finished only when both are stored.
        counts.coalesce(1).write.parquet(new_batch_folder(self.counts_path, batch_id))

    def _new_counts(self, old: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
        """The counts once ``new`` versions of some buckets take the place of the ``old`` ones."""
        day = parse_timestamp_text("date_create").cast("date").alias("created_on")
        changes = [rows.select(day, F.lit(sign).alias("d")).where(F.col("created_on").isNotNull()) for rows, sign in ((old, -1), (new, 1))]
        base = self.daily_counts(batch_id).select("created_on", F.col("deals").alias("d"))
        return (
            base.unionByName(changes[0])
            .unionByName(changes[1])
            .groupBy("created_on")
            .agg(F.sum("d").cast("bigint").alias("deals"))
            .where(F.col("deals") > 0)
        )


def run_deal_ingest(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = 1,
    buckets: int = DEFAULT_BUCKETS,
) -> DealIngest:
    """Process every deal file that has arrived (available-now trigger), then stop.

    Run it again when more files land: it resumes from its checkpoint.
    """
    ingest = DealIngest(spark, output_dir, buckets)
    stream = extract_stream(spark, arrivals_dir, "crm_deal", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(ingest.apply)
        .option("checkpointLocation", ingest.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return ingest

"""Streaming lead ingest: arriving leads are appended to ``sales.lead`` with continuing keys.

Each source lead is loaded once, from its first arriving row that has a creation time; later rows of
that lead change nothing. Keys continue from the largest stored one in order of extraction time,
then source key. Customer and source are drawn as in the batch lead load.

A micro-batch adds its rows and their source keys to the warehouse in one step, and loads only leads
whose source key is not stored yet. So one that is repeated after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.operators.numbering import number_rows
from crmhouse.plans.changes import append_rows, by_place, top_key
from crmhouse.plans.lead import LEAD_COLUMNS, lead_rows
from crmhouse.sources.store import WarehouseStore
from crmhouse.streaming.sources import extract_stream, run_until_caught_up


class LeadIngest:
    def __init__(self, store: WarehouseStore, seed: int):
        self.store, self.seed = store, seed
        self.checkpoint = f"{store.root}/streams/lead"
        if not store.holds("sales.lead"):
            spark = store.spark
            rows = spark.createDataFrame([], "lead_id bigint, date_create timestamp_ntz, customer_id bigint, status_id bigint, source_id bigint")
            keys = spark.createDataFrame([], "lead_id bigint, src_lead_id bigint")
            store.change({"tables/sales.lead": store.replaced(rows, "sales.lead"), "keys/sales.lead": store.replaced(keys, "sales.lead", "keys")})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        firsts = (
            batch.where(F.col("date_create").isNotNull())
            .groupBy("lead_id")
            .agg(F.min_by(F.struct("date_create", "extracted_at"), "extracted_at").alias("_first"))
            .select("lead_id", "_first.date_create", "_first.extracted_at")
        )
        fresh = firsts.join(store.keys("sales.lead").select(F.col("src_lead_id").alias("lead_id")), "lead_id", "left_anti")
        source = store.table("sales.source")
        drawn = lead_rows(fresh.withColumnRenamed("lead_id", "_src_id"), store.table("sales.customers").count(), source.count(), self.seed)
        numbered = number_rows(drawn, ["extracted_at", "_src_id"], "lead_id", start=top_key(store, "sales.lead", "lead_id") + 1)
        keys = numbered.select("lead_id", F.col("_src_id").alias("src_lead_id"))
        append_rows(store, "sales.lead", by_place(numbered.select(*LEAD_COLUMNS), "source_id", source), keys)


def run_lead_ingest(store: WarehouseStore, arrivals_dir: str, seed: int, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append every lead file that has arrived to the warehouse, then stop; a rerun resumes from the checkpoint.

    The warehouse must hold customers and sources. Returns the stored leads.
    """
    ingest = LeadIngest(store, seed)
    stream = extract_stream(store.spark, arrivals_dir, "crm_lead", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(ingest.apply)
        .option("checkpointLocation", ingest.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return store.table("sales.lead")

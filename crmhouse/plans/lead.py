"""Plan of the lead table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_slot
from crmhouse.operators.dedupe import latest_in_order
from crmhouse.operators.numbering import number_rows_in_place, with_places
from crmhouse.plans.common import Built, accepted_rows, rejected_rows, split_by_rules
from crmhouse.session import materialize

LEAD_COLUMNS = ["lead_id", "date_create", "customer_id", "status_id", "source_id"]


def status_by_parity(key: Column) -> Column:
    """Lead status from the staging key: 2 (qualified) for a positive odd key, else 1."""
    return F.when((key > 0) & (key % 2 == 1), F.lit(config.LEAD_QUALIFIED)).otherwise(
        F.lit(config.LEAD_UNQUALIFIED)
    ).cast("bigint")


def lead_rows(
    current: DataFrame, customer_count: int, source_count: int, seed: int
) -> DataFrame:
    """Draw customer and source and derive status for current, accepted lead rows.

    ``_src_id`` is the staging key; customer_id, status_id and source_id are added.
    """
    key = F.col("_src_id")
    return current.select(
        "*",
        draw_slot(seed, "lead.customer_id", key, customer_count).alias("customer_id"),
        status_by_parity(key).alias("status_id"),
        draw_slot(seed, "lead.source_id", key, source_count).alias("source_id"),
    )


def build_lead(crm_lead: DataFrame, customer_count: int, source_count: int, seed: int, start: int = 1) -> Built:
    """Leads: the latest extract per staging lead_id, keyed ``start``.. by staging lead_id.

    A null date_create is rejected. Status comes from the parity of the staging key;
    customer and source are drawn uniformly per staging key.
    """
    latest = latest_in_order(crm_lead.select("lead_id", "date_create", "extracted_at"), "lead_id", "extracted_at")
    current = materialize(latest.drop("extracted_at"), "lead")
    drawable = customer_count > 0 and source_count > 0
    flagged = split_by_rules(with_places(current), [("missing", F.col("date_create").isNull() | F.lit(not drawable))])
    # Keys first: the links are drawn from the source key, so the rows are still narrow when they are numbered.
    numbered = number_rows_in_place(accepted_rows(flagged).withColumnRenamed("lead_id", "_src_id"), "_src_id", "lead_id", start)
    return Built(
        lead_rows(numbered, customer_count, source_count, seed).select(*LEAD_COLUMNS),
        rejected_rows(flagged, "sales.lead", F.col("lead_id")),
        numbered.select("lead_id", F.col("_src_id").alias("src_lead_id")),
    )

"""Plans of the small dimensions: region, job, source, e-mail, price, status, service type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_offset, draw_slot
from crmhouse.functions.text import text_length
from crmhouse.operators.numbering import number_rows
from crmhouse.plans.common import Built, accepted_rows, rejected_rows, split_by_rules


def build_name_list(rows: DataFrame, table_name: str, max_length: int) -> Built:
    """Copy a list of names, keyed 1..n in code-point order of the name.

    Names must be non-null and at most ``max_length`` code points; they are copied exactly,
    repeats and case or space variants included (equal rows are interchangeable).
    """
    name = F.col("name")
    # A scan and a projection: cheaper to read twice than to write and read back.
    flagged = split_by_rules(
        rows.select("name"),
        [("missing", name.isNull()), ("too_long", text_length(name) > max_length)],
    )
    table = number_rows(accepted_rows(flagged), ["name"], "id").select("id", "name")
    return Built(table, rejected_rows(flagged, table_name, name))


def build_region(crm_region: DataFrame) -> Built:
    return build_name_list(crm_region, "sales.region", config.REGION_NAME_MAX)


def build_job(crm_work_position: DataFrame) -> Built:
    return build_name_list(crm_work_position, "prod.job", config.TEXT_MAX)


def build_source(crm_source: DataFrame) -> Built:
    return build_name_list(crm_source, "sales.source", config.SOURCE_NAME_MAX)


def build_email(crm_email: DataFrame) -> Built:
    """Addresses that are non-null, contain '@' anywhere and fit 50 code points, keyed by email_id.

    ``keys`` maps the new id to the staging ``email_id`` that links an address to its employee.
    """
    name = F.col("name")
    flagged = split_by_rules(
        crm_email.select("email_id", "name"),
        [
            ("missing", name.isNull()),
            ("no_at", ~name.contains("@")),
            ("too_long", text_length(name) > config.TEXT_MAX),
        ],
    )
    numbered = number_rows(accepted_rows(flagged), ["email_id"], "id")
    return Built(
        numbered.select("id", "name"),
        rejected_rows(flagged, "prod.email", F.col("email_id")),
        numbered.select("id", "email_id"),
    )


def build_price(spark: SparkSession, seed: int, count: int = config.PRICE_COUNT) -> Built:
    """``count`` whole prices drawn uniformly from [1000, 50000), ids 1..count."""
    lo, hi = config.PRICE_RANGE
    ids = spark.range(1, count + 1).select(F.col("id").cast("bigint").alias("id"))
    price = draw_offset(seed, "price.price", F.col("id"), lo, hi).cast("decimal(18,0)")
    table = ids.select("id", price.alias("price"))
    rule_lo, rule_hi = config.PRICE_RULE
    flagged = split_by_rules(table, [("out_of_range", ~F.col("price").between(rule_lo, rule_hi))])
    return Built(accepted_rows(flagged), rejected_rows(flagged, "sales.price", F.col("id")))


def build_status(spark: SparkSession, labels: dict[int, str] | None = None) -> Built:
    """The four fixed statuses: 1 and 2 of type Lead, 3 and 4 of type Deal."""
    labels = labels or config.STATUS_LABELS
    rows = [(i, labels[i], config.STATUS_TYPES[i]) for i in sorted(config.STATUS_TYPES)]
    table = spark.createDataFrame(rows, "id bigint, name string, type string")
    empty = spark.createDataFrame([], "table_name string, source_key string, reasons string")
    return Built(table, empty)


def build_service_type(crm_product_type: DataFrame, price_count: int, seed: int) -> Built:
    """Products with a non-null name of at most 50 code points, keyed by staging id, each
    with a price id drawn uniformly from the price list."""
    name = F.col("name")
    flagged = split_by_rules(
        crm_product_type.select("id", "name"),
        [("missing", name.isNull()), ("too_long", text_length(name) > config.TEXT_MAX)],
    )
    accepted = accepted_rows(flagged).withColumnRenamed("id", "_src_id")
    accepted = accepted.withColumn(
        "price_id", draw_slot(seed, "service_type.price_id", F.col("_src_id"), price_count)
    )
    numbered = number_rows(accepted, ["_src_id"], "id")
    return Built(
        numbered.select("id", "name", "price_id"),
        rejected_rows(flagged, "sales.service_type", F.col("id")),
        numbered.select("id", F.col("_src_id").alias("src_id")),
    )

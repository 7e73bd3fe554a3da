"""Plan of the deal table, the largest load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_slot
from crmhouse.functions.temporal import parse_timestamp_text
from crmhouse.functions.text import is_marker, is_missing_or_marker
from crmhouse.operators.dedupe import latest_in_order, latest_per_key
from crmhouse.operators.numbering import number_rows, number_rows_in_place, with_places
from crmhouse.operators.picking import distinct_days, duty_pool, numbered_pool, pick_active, pick_numbered
from crmhouse.plans.common import Built, accepted_rows, rejected_rows, split_by_rules
from crmhouse.session import materialize

DEAL_COLUMNS = ["deal_id", "lead_id", "date_create", "date_close", "type_id", "status_id", "employee_id"]


def parse_deals(deals: DataFrame, null_is_open: bool = True) -> DataFrame:
    """Deal rows with ``created_ts``, ``created_day``, ``close_open`` and ``closed_ts``.

    A marker close text means the deal is open, and so does a null one unless
    ``null_is_open`` is false (then the deal counts as closed without a close time); any
    other close text must parse.
    """
    close_open = is_missing_or_marker("date_close") if null_is_open else is_marker("date_close")
    created = parse_timestamp_text("date_create")
    return deals.select(
        "*",
        created.alias("created_ts"),
        created.cast("date").alias("created_day"),
        close_open.alias("close_open"),
        F.when(~close_open, parse_timestamp_text("date_close")).alias("closed_ts"),
    ).withColumn("close_open", F.coalesce(F.col("close_open"), F.lit(False)))


def current_deals(crm_deal: DataFrame, null_is_open: bool = True) -> DataFrame:
    """The latest row per staging deal_id (greatest extracted_at), parsed."""
    return parse_deals(latest_per_key(crm_deal, "deal_id", "extracted_at"), null_is_open)


def staff_periods(employee: DataFrame) -> DataFrame:
    """Stored staff as (member, start_day, end_day): employment compared by date only."""
    return employee.select(
        F.col("id").alias("member"),
        F.col("date_start").cast("date").alias("start_day"),
        F.col("date_end").cast("date").alias("end_day"),
    )


def status_by_close(close_open: Column) -> Column:
    """Deal status: 4 (open) when there is no close time, else 3 (closed)."""
    return F.when(close_open, F.lit(config.DEAL_OPEN)).otherwise(F.lit(config.DEAL_CLOSED)).cast("bigint")


def current_deal_times(
    crm_deal: DataFrame, null_is_open: bool = True, latest: Callable[[DataFrame, str, str], DataFrame] = latest_in_order
) -> DataFrame:
    """The latest row per staging deal_id: its times, and whether a text could not be read.

    ``latest`` finds it: ``latest_in_order``, which leaves the rows in order of deal_id, or ``newest_rows``.

    Texts are parsed before the rows of a deal are merged, so only short rows are moved.
    Columns: deal_id, created_ts, close_open, closed_ts, bad_create and bad_close.
    """
    rows = parse_deals(crm_deal, null_is_open).select(
        "deal_id",
        "extracted_at",
        "created_ts",
        "close_open",
        "closed_ts",
        (F.col("date_create").isNotNull() & F.col("created_ts").isNull()).alias("bad_create"),
        (~F.col("close_open") & F.col("date_close").isNotNull() & F.col("closed_ts").isNull()).alias("bad_close"),
    )
    return latest(rows, "deal_id", "extracted_at").drop("extracted_at")


def deal_rules(qualified_count: int, service_count: int) -> list[tuple[str, Column]]:
    """Rules for current deals with ``_eligible``, the number of staff on duty on the creation day."""
    created, bad_create = F.col("created_ts").isNotNull(), F.coalesce("bad_create", F.lit(False))
    return [
        ("missing", ~(created | bad_create) | F.lit(service_count == 0)),
        ("bad_time", bad_create | F.col("bad_close")),
        ("no_qualified_lead", F.lit(qualified_count == 0)),
        ("no_active_employee", created & F.col("_eligible").isNull()),
    ]


def link_deals(
    current: DataFrame, lead: DataFrame, service_count: int, employee: DataFrame, seed: int, start: int = 1, in_order: bool = False
) -> Built:
    """Check current deals, key them ``start``.. by staging deal_id and draw their links.

    The lead is uniform over stored leads with status 2, the service over all service ids
    and the employee over the staff on duty on the deal's creation day, each drawn per staging
    deal_id. Whether there is anything to draw from is known before the draw, so deals are checked
    and keyed first, while their rows are short. ``current`` is read several times; with
    ``in_order`` it is a stored table in order of deal_id, which is keyed without sorting it again.
    """
    qualified = lead.where(F.col("status_id") == config.LEAD_QUALIFIED).select("lead_id")
    leads, qualified_count = numbered_pool(qualified, ["lead_id"], "_slot")
    created_day = F.col("created_ts").cast("date")
    staff = staff_periods(employee)
    members, per_day = duty_pool(distinct_days(current.select(created_day.alias("day")), "day"), staff, "member", "start_day", "end_day")
    per_day = materialize(per_day, "staff_per_day")

    on_duty = F.broadcast(per_day.select("_day", "_eligible"))  # one row per day
    sized = (with_places(current) if in_order else current).join(on_duty, created_day == F.col("_day"), "left")
    flagged = split_by_rules(sized, deal_rules(qualified_count, service_count))
    rows = accepted_rows(flagged).select(
        F.col("deal_id").alias("_src_id"),
        F.col("created_ts").alias("date_create"),
        F.col("closed_ts").alias("date_close"),
        status_by_close(F.col("close_open")).alias("status_id"),
        *(["_file", "_block"] if in_order else []),
    )
    keyed = number_rows_in_place(rows, "_src_id", "deal_id", start) if in_order else number_rows(rows, ["_src_id"], "deal_id", start=start)

    key = F.col("_src_id")
    with_lead = pick_numbered(keyed, draw_slot(seed, "deal.lead_id", key, qualified_count), leads, "_slot", {"lead_id": "lead_id"})
    with_type = with_lead.select(
        "*", draw_slot(seed, "deal.type_id", key, service_count).alias("type_id"), F.col("date_create").cast("date").alias("_created_day")
    )
    linked = pick_active(with_type, "_src_id", "_created_day", staff, "employee_id", seed, "deal.employee_id", duty=(members, per_day))
    return Built(
        linked.select(*DEAL_COLUMNS),
        rejected_rows(flagged, "sales.deal", F.col("deal_id")),
        keyed.select("deal_id", key.alias("src_deal_id")),
    )


def build_deal(
    crm_deal: DataFrame, lead: DataFrame, service_count: int, employee: DataFrame, seed: int, null_is_open: bool = True
) -> Built:
    """Deals: latest row per staging deal_id, parsed, with drawn lead, service and employee.

    Rejected: unparseable times (bad_time), a null creation text (missing), no lead with
    status 2 (no_qualified_lead), nobody on staff on the creation day (no_active_employee).
    A close before creation is kept. Accepted deals are keyed 1..n by staging deal_id.
    """
    current = materialize(current_deal_times(crm_deal, null_is_open), "current_deals")
    return link_deals(current, lead, service_count, employee, seed, in_order=True)

"""Reports over current extract rows: merges, renumbering, samples and staff coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_hash
from crmhouse.functions.temporal import parse_timestamp_text
from crmhouse.functions.text import is_missing_or_marker
from crmhouse.operators.dedupe import latest_per_key
from crmhouse.operators.numbering import number_rows
from crmhouse.operators.picking import duty_pool
from crmhouse.plans.deal import current_deals, staff_periods
from crmhouse.session import materialize

DEAL_STATE_COLUMNS = ["deal_id", "date_create", "date_close", "extracted_at"]
LEAD_STATE_COLUMNS = ["lead_id", "uid", "date_create", "extracted_at"]


def latest_deal_state(crm_deal: DataFrame) -> DataFrame:
    """One current row per deal_id with the number of distinct versions."""
    return latest_per_key(crm_deal.select(*DEAL_STATE_COLUMNS), "deal_id", "extracted_at", "versions")


def latest_lead_state(crm_lead: DataFrame) -> DataFrame:
    return latest_per_key(crm_lead.select(*LEAD_STATE_COLUMNS), "lead_id", "extracted_at", "versions")


def upsert_latest(state: DataFrame | None, incoming: DataFrame, key: str, order_col: str) -> DataFrame:
    """Current state after applying ``incoming``: per key the row with the greatest ``order_col``.

    An incoming row older than the stored one never replaces it; repeats change nothing.
    """
    rows = incoming if state is None else state.unionByName(incoming)
    return latest_per_key(rows, key, order_col)


def leads_in_key_order(crm_lead: DataFrame) -> DataFrame:
    current = latest_per_key(crm_lead.select(*LEAD_STATE_COLUMNS), "lead_id", "extracted_at")
    return current.select("lead_id", "uid", "date_create").orderBy("lead_id")


def number_deals_by_creation(crm_deal: DataFrame) -> DataFrame:
    """Current deals with a parseable creation time numbered 1..n by (created_at, deal_id)."""
    current = current_deals(crm_deal).where(F.col("created_ts").isNotNull())
    rows = current.select("deal_id", F.col("created_ts").alias("created_at"))
    return number_rows(rows, ["created_at", "deal_id"], "position")


def resequence_deal_keys(crm_deal: DataFrame) -> DataFrame:
    current = current_deals(crm_deal)
    rows = current.select(
        F.col("deal_id").alias("old_id"), "date_create", "date_close", "extracted_at", "created_ts"
    )
    numbered = number_rows(rows, [F.col("created_ts").asc_nulls_first(), F.col("old_id")], "new_id")
    return numbered.select("old_id", "new_id", "date_create", "date_close", "extracted_at")


def resequence_lead_keys(crm_lead: DataFrame) -> DataFrame:
    current = latest_per_key(crm_lead.select(*LEAD_STATE_COLUMNS), "lead_id", "extracted_at")
    rows = current.select(F.col("lead_id").alias("old_id"), "uid", "date_create", "extracted_at")
    numbered = number_rows(rows, [F.col("date_create").asc_nulls_first(), F.col("old_id")], "new_id")
    return numbered.select("old_id", "new_id", "uid", "date_create", "extracted_at")


class DuplicateKeyError(ValueError):
    """A staging key that must be unique occurs more than once."""


def resequence_employee_keys(crm_employee: DataFrame) -> DataFrame:
    """All staff rows renumbered by parsed start (unreadable first), then old id.

    Fails when a staging id repeats: renumbering could not tell its rows apart.
    """
    repeated = crm_employee.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError("crm_employee.id repeats; staff keys cannot be renumbered")
    start = F.when(~is_missing_or_marker("date_start"), parse_timestamp_text("date_start"))
    rows = crm_employee.select(
        F.col("id").alias("old_id"), "date_start", "date_end", "last_name", "second_name", start.alias("_start")
    )
    numbered = number_rows(rows, [F.col("_start").asc_nulls_first(), F.col("old_id")], "new_id")
    return numbered.select("old_id", "new_id", "date_start", "date_end", "last_name", "second_name")


# Hashes are 60 bits long; deals are counted by the first 16.
_SAMPLE_SHIFT = 44


def random_deal_sample(crm_deal: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, m) of the m current deals, every subset equally likely.

    The keyed hash of (seed, deal_id) is a random permutation of the deals that does not
    depend on partitioning; the n smallest form the sample. Deals are counted by the leading bits
    of the hash, groups below the cut are kept whole, and only the group at the cut is ranked.
    """
    current = latest_per_key(crm_deal.select(*DEAL_STATE_COLUMNS), "deal_id", "extracted_at")
    ranked = materialize(current.withColumn("_rank", draw_hash(seed, "deal.sample", F.col("deal_id"))), "ranked_deals")
    group = F.shiftright("_rank", _SAMPLE_SHIFT)
    taken, cut, rest = 0, -1, 0
    for cut, size in sorted(tuple(row) for row in ranked.groupBy(group.alias("_group")).count().collect()):
        if taken + size > n:
            rest = n - taken
            break
        taken += size
    else:
        cut += 1
    at_cut = ranked.where(group == cut).orderBy("_rank", "deal_id").limit(rest)
    return ranked.where(group < cut).unionByName(at_cut).select(*DEAL_STATE_COLUMNS)


def approx_distinct_deals_by_month(crm_deal: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct deal_id per creation month over every row (HyperLogLog++)."""
    month = F.date_format(parse_timestamp_text("date_create"), "yyyy-MM")
    return (
        crm_deal.select(month.alias("month_report"), "deal_id")
        .where(F.col("month_report").isNotNull())
        .groupBy("month_report")
        .agg(F.approx_count_distinct("deal_id", rsd).alias("approx_deals"))
    )


def _deal_days(crm_deal: DataFrame) -> DataFrame:
    return current_deals(crm_deal).where(F.col("created_ts").isNotNull()).select("deal_id", "created_day")


def _staff_per_day(deal_days: DataFrame, employee: DataFrame) -> DataFrame:
    days = deal_days.select(F.col("created_day").alias("_day")).distinct()
    _, per_day = duty_pool(days, staff_periods(employee), "member", "start_day", "end_day")
    return per_day.select(F.col("_day").alias("created_day"), F.col("_eligible").alias("eligible"))


def eligible_staff_per_deal(crm_deal: DataFrame, employee: DataFrame) -> DataFrame:
    """Per current deal: its creation day and the number of staff on duty that day."""
    deal_days = materialize(_deal_days(crm_deal), "deal_days")
    per_day = _staff_per_day(deal_days, employee)
    # At most one row per distinct creation day.
    return deal_days.join(F.broadcast(per_day), "created_day", "left").select(
        "deal_id", F.col("created_day").alias("created_on"), F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible")
    )


def deals_without_active_employee(crm_deal: DataFrame, employee: DataFrame) -> DataFrame:
    """Creation days with deals but nobody on staff, with the number of such deals."""
    per_day_deals = _deal_days(crm_deal).groupBy("created_day").agg(F.count(F.lit(1)).alias("deals"))
    per_day_deals = materialize(per_day_deals, "deal_day_counts")
    staffed = _staff_per_day(per_day_deals, employee)
    return per_day_deals.join(staffed, "created_day", "left_anti").select(
        F.col("created_day").alias("created_on"), F.col("deals").cast("bigint")
    )


def _sql_parse(column: str) -> str:
    from crmhouse.plans.staging_reports import parse_sql

    return parse_sql(column)


def _sql_marker(column: str) -> str:
    from crmhouse.plans.staging_reports import marker_sql

    return marker_sql(column)


LATEST_DEAL_STATE_SQL = """
SELECT deal_id, date_create, date_close, extracted_at,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_deal x WHERE x.deal_id = l.deal_id)) AS versions
FROM crm_deal l QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) = 1
"""

LATEST_LEAD_STATE_SQL = """
SELECT lead_id, uid, date_create, extracted_at,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_lead x WHERE x.lead_id = l.lead_id)) AS versions
FROM crm_lead l QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY extracted_at DESC) = 1
"""

LEADS_IN_KEY_ORDER_SQL = """
SELECT lead_id, uid, date_create FROM crm_lead
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY extracted_at DESC) = 1 ORDER BY lead_id
"""

NUMBER_DEALS_BY_CREATION_SQL = f"""
WITH cur AS (SELECT deal_id, {_sql_parse('date_create')} AS created_at FROM crm_deal
             QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) = 1)
SELECT deal_id, created_at, row_number() OVER (ORDER BY created_at, deal_id) AS position
FROM cur WHERE created_at IS NOT NULL
"""

RESEQUENCE_DEAL_KEYS_SQL = f"""
WITH cur AS (SELECT *, {_sql_parse('date_create')} AS created_ts FROM crm_deal
             QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) = 1)
SELECT deal_id AS old_id, row_number() OVER (ORDER BY created_ts NULLS FIRST, deal_id) AS new_id,
       date_create, date_close, extracted_at FROM cur
"""

RESEQUENCE_LEAD_KEYS_SQL = """
WITH cur AS (SELECT * FROM crm_lead QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY extracted_at DESC) = 1)
SELECT lead_id AS old_id, row_number() OVER (ORDER BY date_create NULLS FIRST, lead_id) AS new_id,
       uid, date_create, extracted_at FROM cur
"""

RESEQUENCE_EMPLOYEE_KEYS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN NOT (date_start IS NULL OR {_sql_marker('date_start')}) THEN {_sql_parse('date_start')} END AS s
           FROM crm_employee)
SELECT id AS old_id, row_number() OVER (ORDER BY s NULLS FIRST, id) AS new_id, date_start, date_end, last_name, second_name FROM p
"""


def deal_status_history(crm_deal: DataFrame) -> DataFrame:
    """Validity history of every deal's extracted versions (exact repeats counted once).

    One row per distinct (deal_id, extracted_at): the close text then, whether the deal was
    open (close text null or a marker), ``valid_from`` = that extraction time and ``valid_to``
    = the next version's extraction time (null for the current version). The window sorts each
    deal's own versions only; nothing is collected into one row.
    """
    versions = crm_deal.select("deal_id", "date_close", "extracted_at").distinct()
    per_deal = Window.partitionBy("deal_id").orderBy("extracted_at")
    return versions.select(
        "deal_id",
        "date_close",
        is_missing_or_marker("date_close").alias("is_open"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(per_deal).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


DEAL_STATUS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT deal_id, date_close, extracted_at FROM crm_deal)
SELECT deal_id, date_close, (date_close IS NULL OR {_sql_marker('date_close')}) AS is_open,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY deal_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY deal_id ORDER BY extracted_at) IS NULL AS is_current
FROM v
"""


def deals_as_reported(crm_deal: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF, first_month: str = "2020-01-01") -> DataFrame:
    """Deals per month of creation as known at each month end, from ``first_month`` to that of ``as_of``.

    A deal's last version of a month counts until a month brings a newer one. Each such span adds to the
    counts where it begins and takes from them where it ends, so work grows with versions, not with
    deals times months.
    """
    month = lambda c: F.trunc(c, "month")
    last = F.trunc(F.lit(as_of), "month")
    seen = F.greatest(month(F.col("extracted_at").cast("date")), F.lit(first_month).cast("date"))
    known = crm_deal.withColumn("seen", seen).where(F.col("seen") <= last).groupBy("deal_id", "seen").agg(
        F.max(F.struct("extracted_at", "date_create", "date_close")).alias("row")
    )
    close = parse_timestamp_text(F.col("row.date_close"))
    spans = known.select(
        "seen",
        F.lead("seen").over(Window.partitionBy("deal_id").orderBy("seen")).alias("until"),
        month(parse_timestamp_text(F.col("row.date_create")).cast("date")).alias("created"),
        close.isNotNull().cast("int").alias("closed"),
        (close.isNotNull() | is_missing_or_marker(F.col("row.date_close"))).alias("valid"),
    ).where(F.col("valid") & F.col("created").isNotNull())
    edges = spans.select("created", "closed", F.explode(F.array(F.struct(F.col("seen").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("edge"))
    changes = edges.where("edge.at is not null").groupBy("created", F.col("edge.at").alias("at")).agg(
        F.sum("edge.n").alias("n"), F.sum(F.col("edge.n") * F.col("closed")).alias("closed")
    )
    by_month = Window.partitionBy("created").orderBy("at")
    end = F.coalesce(F.add_months(F.lead("at").over(by_month), -1), last)
    counts = changes.select("created", "at", end.alias("end"), F.sum("n").over(by_month).alias("deals"), F.sum("closed").over(by_month).alias("closed_deals"))
    return counts.where("deals > 0").select(
        F.date_format("created", "yyyy-MM").alias("created_month"),
        F.explode(F.sequence("at", "end", F.expr("interval 1 month"))).alias("reported"), "deals", "closed_deals",
    ).select("created_month", F.date_format("reported", "yyyy-MM").alias("reported_month"), "deals", "closed_deals")


DEALS_AS_REPORTED_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS first FROM range(DATE '2020-01-01', DATE '2026-09-02', INTERVAL 1 MONTH) t(m)),
known AS (
  SELECT first, deal_id, arg_max(struct_pack(a := date_create, z := date_close), extracted_at) AS r
  FROM months JOIN crm_deal ON extracted_at < first + INTERVAL 1 MONTH GROUP BY first, deal_id),
judged AS (
  SELECT first, {_sql_parse('r.a')} AS created, {_sql_parse('r.z')} AS closed, r.z IS NULL OR {_sql_marker('r.z')} AS open FROM known)
SELECT strftime(created, '%Y-%m') AS created_month, strftime(first, '%Y-%m') AS reported_month, count(*) AS deals, count(closed) AS closed_deals
FROM judged WHERE created IS NOT NULL AND (open OR closed IS NOT NULL) GROUP BY 1, 2
"""

"""Plan of the customer dimension, built from raw contacts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_date, draw_slot
from crmhouse.functions.text import is_missing_or_marker, text_length
from crmhouse.operators.numbering import number_rows
from crmhouse.plans.common import Built, accepted_rows, rejected_rows, split_by_rules
from crmhouse.session import materialize

CONTACT_COLUMNS = ["src_key", "date_create", "first_name", "last_name", "second_name"]
NAME_COLUMNS = ["first_name", "last_name", "second_name"]
CUSTOMER_COLUMNS = ["id", "date_create", "first_name", "last_name", "second_name", "birthday", "region_id"]


def contact_candidates(crm_contact: DataFrame) -> DataFrame:
    """Distinct contact rows with ``_versions``, the number of distinct rows of their src_key.

    Exact repeats count once. A key that arrives with different values has several versions.
    """
    distinct = crm_contact.select(*CONTACT_COLUMNS).distinct()
    versions = distinct.groupBy("src_key").agg(F.count(F.lit(1)).alias("_versions"))
    return distinct.join(versions, "src_key")


def with_customer_draws(candidates: DataFrame, region_count: int, seed: int) -> DataFrame:
    """Draw birthday and region per src_key (so rejecting one row never shifts another's draws)."""
    base, lo, hi = config.CUSTOMER_BIRTHDAY
    return candidates.select(
        "*",
        draw_date(seed, "customers.birthday", F.col("src_key"), base, lo, hi).alias("birthday"),
        draw_slot(seed, "customers.region_id", F.col("src_key"), region_count).alias("region_id"),
    )


def birthday_rule(as_of: dt.date):
    """Born on or after 1960-01-01 and at least 21 years before ``as_of``."""
    latest = F.add_months(F.lit(as_of), -12 * config.MIN_AGE_YEARS)
    return F.col("birthday").between(F.lit(config.BIRTHDAY_FLOOR), latest)


def flag_contacts(drawn: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Add ``_reasons``: conflicting_key, missing, too_long and out_of_range (birthday rule)."""
    missing = F.col("date_create").isNull() | F.col("region_id").isNull()
    for c in NAME_COLUMNS:
        missing = missing | is_missing_or_marker(c)
    too_long = F.lit(False)
    for c in ["date_create", *NAME_COLUMNS]:
        too_long = too_long | (text_length(c) > config.TEXT_MAX)
    return split_by_rules(
        drawn,
        [
            ("conflicting_key", F.col("_versions") > 1),
            ("missing", missing),
            ("too_long", too_long),
            ("out_of_range", ~birthday_rule(as_of)),
        ],
    )


def flagged_contacts(
    crm_contact: DataFrame, region_count: int, seed: int, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Distinct contacts with draws and broken rules, before keys are assigned."""
    return flag_contacts(with_customer_draws(contact_candidates(crm_contact), region_count, seed), as_of)


def key_customers(accepted: DataFrame, start: int = 1) -> DataFrame:
    """Key accepted contacts ``start..`` by (date_create text, src_key); keeps src_key."""
    rows = accepted.select(*CONTACT_COLUMNS, "birthday", "region_id")
    return number_rows(rows, ["date_create", "src_key"], "id", start=start)


def build_customers(
    crm_contact: DataFrame, region_count: int, seed: int, as_of: dt.date = config.DEFAULT_AS_OF, start: int = 1
) -> Built:
    """Customers from contacts.

    Candidates are distinct contact rows. A src_key with differing rows is rejected whole
    (conflicting_key); a null or marker name or a null date_create is missing; any text over
    50 code points is too_long. Accepted rows are keyed ``start``.. by date_create text then
    src_key; birthday and region are drawn per src_key.
    """
    flagged = materialize(flagged_contacts(crm_contact, region_count, seed, as_of), "contacts")
    customers = key_customers(accepted_rows(flagged), start)
    return Built(
        customers.select(*CUSTOMER_COLUMNS),
        rejected_rows(flagged, "sales.customers", F.col("src_key")),
        customers.select("id", "src_key"),
    )

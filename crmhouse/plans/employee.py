"""Plan of the staff table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_date, draw_offset, draw_slot
from crmhouse.functions.temporal import parse_timestamp_text
from crmhouse.functions.text import gender_flag, is_missing_or_marker, text_length
from crmhouse.operators.numbering import number_rows
from crmhouse.plans.common import Built, accepted_rows, rejected_rows, split_by_rules
from crmhouse.session import materialize

EMPLOYEE_COLUMNS = [
    "id", "date_start", "date_end", "job_id", "email_id", "first_name", "last_name", "second_name", "birthday",
]


def parsed_periods(crm_employee: DataFrame) -> DataFrame:
    """Staff rows with ``start_ts`` and ``end_ts`` parsed and ``end_open`` (null or marker end)."""
    end_open = is_missing_or_marker("date_end")
    return crm_employee.select(
        "*",
        parse_timestamp_text("date_start").alias("start_ts"),
        end_open.alias("end_open"),
        F.when(~end_open, parse_timestamp_text("date_end")).alias("end_ts"),
    )


def employee_rules() -> list[tuple[str, Column]]:
    bad_start = F.col("date_start").isNotNull() & F.col("start_ts").isNull()
    bad_end = ~F.col("end_open") & F.col("end_ts").isNull()
    return [
        ("missing", F.col("date_start").isNull() | F.col("last_name").isNull() | F.col("second_name").isNull()),
        ("bad_time", bad_start | bad_end),
        (
            "too_long",
            (text_length("last_name") > config.TEXT_MAX) | (text_length("second_name") > config.TEXT_MAX),
        ),
        ("no_email", F.col("_email_id").isNull()),
    ]


def pick_first_name(seed: int, key: Column, second_name: Column) -> Column:
    """A first name drawn uniformly from the pool that matches the patronymic's gender flag."""
    pool_1 = F.array(*[F.lit(n) for n in config.FIRST_NAMES_FLAG_1])
    pool_0 = F.array(*[F.lit(n) for n in config.FIRST_NAMES_FLAG_0])
    draw_1 = draw_offset(seed, "employee.first_name", key, 0, len(config.FIRST_NAMES_FLAG_1)) + 1
    draw_0 = draw_offset(seed, "employee.first_name", key, 0, len(config.FIRST_NAMES_FLAG_0)) + 1
    return F.when(gender_flag(second_name) == 1, F.element_at(pool_1, draw_1.cast("int"))).otherwise(
        F.element_at(pool_0, draw_0.cast("int"))
    )


def build_employee(crm_employee: DataFrame, email_keys: DataFrame, job_count: int, seed: int) -> Built:
    """Staff keyed 1..n by staging id, with parsed period, own e-mail and drawn job, first name
    and birthday.

    ``email_keys`` (id, email_id) are the accepted addresses; an employee links to the one
    whose staging email_id equals its staging id.
    """
    links = email_keys.select(F.col("email_id").alias("_link"), F.col("id").alias("_email_id"))
    joined = parsed_periods(crm_employee).join(links, F.col("id") == F.col("_link"), "left").drop("_link")
    flagged = materialize(split_by_rules(joined, employee_rules()), "employee")
    accepted = accepted_rows(flagged).withColumnRenamed("id", "_src_id")
    key = F.col("_src_id")
    base, lo, hi = config.EMPLOYEE_BIRTHDAY
    drawn = accepted.select(
        "_src_id",
        F.col("start_ts").alias("date_start"),
        F.col("end_ts").alias("date_end"),
        draw_slot(seed, "employee.job_id", key, job_count).alias("job_id"),
        F.col("_email_id").alias("email_id"),
        pick_first_name(seed, key, F.col("second_name")).alias("first_name"),
        "last_name",
        "second_name",
        draw_date(seed, "employee.birthday", key, base, lo, hi).alias("birthday"),
    )
    numbered = number_rows(drawn, ["_src_id"], "id")
    return Built(
        numbered.select(*EMPLOYEE_COLUMNS),
        rejected_rows(flagged, "prod.employee", F.col("id")),
        numbered.select("id", F.col("_src_id").alias("src_id")),
    )

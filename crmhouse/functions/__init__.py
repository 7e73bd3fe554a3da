"""Column expressions shared by the plans; all of them stay inside the JVM (no Python UDFs)."""

from crmhouse.functions.draws import draw_date, draw_hash, draw_slot
from crmhouse.functions.rules import reasons_column
from crmhouse.functions.temporal import (
    calendar_week,
    calendar_weekday,
    parse_timestamp_text,
)
from crmhouse.functions.text import gender_flag, is_marker, null_if_marker, text_length

__all__ = [
    "calendar_week",
    "calendar_weekday",
    "draw_date",
    "draw_hash",
    "draw_slot",
    "gender_flag",
    "is_marker",
    "null_if_marker",
    "parse_timestamp_text",
    "reasons_column",
    "text_length",
]

"""Timestamp-text parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a timestamp text once surrounding spaces are removed.
_ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_T_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,7})?$"
_COMPACT_DATE = r"^\d{8}$"


def parse_timestamp_text(c: str | Column) -> Column:
    """Parse a timestamp text into ``timestamp_ntz``, or null when it does not parse.

    Accepted, surrounding spaces ignored: ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-ddTHH:mm:ss`` with up to seven fraction digits (cut to microseconds) and
    ``yyyyMMdd``. The value must name a real date and time. Shapes are checked by regular
    expression first, so the lenient string-to-timestamp cast never sees other forms.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    iso_space = s.rlike(_ISO_SPACE)
    iso_t = s.rlike(_ISO_T_FRACTION)
    compact = s.rlike(_COMPACT_DATE)
    normalised = (
        F.when(iso_space, s)
        .when(iso_t, F.substring(F.regexp_replace(s, "T", " "), 1, 26))
        .when(
            compact,
            F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)),
        )
    )
    return normalised.try_cast("timestamp_ntz")


def calendar_weekday(d: Column, week_start: int = 1) -> Column:
    """Weekday numbered 1..7 from ``week_start`` (1 = Sunday, the default, .. 7 = Saturday)."""
    return (F.pmod(F.dayofweek(d) - F.lit(week_start), F.lit(7)) + F.lit(1)).cast("int")


def calendar_week(d: Column, week_start: int = 1) -> Column:
    """Week of the year where weeks start on ``week_start`` and 1 January is always in week 1.

    ``floor((day_of_year + w - 2) / 7) + 1`` with ``w`` the weekday of 1 January counted from
    the first day of the week; the range is 1 to 54. With Sunday as first day this is not
    the ISO week.
    """
    w = calendar_weekday(F.trunc(d, "year"), week_start)
    return (F.floor((F.dayofyear(d) + w - F.lit(2)) / F.lit(7)) + F.lit(1)).cast("int")


def to_day(c: str | Column) -> Column:
    """Date part of a timestamp."""
    return (F.col(c) if isinstance(c, str) else c).cast("date")


def utc_instant(clock: Column) -> Column:
    """The instant (to the second) at which a clock in UTC shows ``clock``, a time without zone."""
    seconds = F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)
    return F.timestamp_seconds(F.unix_date(clock.cast("date")).cast("long") * 86400 + seconds)


def utc_date(instant: Column) -> Column:
    """The date in UTC at an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))

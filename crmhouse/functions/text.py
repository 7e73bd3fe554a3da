"""Text tests used when cleaning the extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmhouse.config import FLAG_1_SUFFIXES, NULL_MARKER


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker(c: str | Column, marker: str = NULL_MARKER) -> Column:
    """True when the text is the null marker, ignoring case and trailing spaces.

    A leading space (`' NULL'`) or a longer word (`'Nullson'`) is not a marker. A real
    null gives null, so callers combine it with ``isNull`` where both count.
    """
    return F.upper(F.rtrim(_col(c))) == F.lit(marker.upper())


def null_if_marker(c: str | Column, marker: str = NULL_MARKER) -> Column:
    """The text, or null when it is the marker."""
    col = _col(c)
    return F.when(is_marker(col, marker), F.lit(None).cast("string")).otherwise(col)


def is_missing_or_marker(c: str | Column, marker: str = NULL_MARKER) -> Column:
    """True for a real null or a marker text."""
    col = _col(c)
    return col.isNull() | is_marker(col, marker)


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark counts code points, not UTF-16 units)."""
    return F.char_length(_col(c))


def gender_flag(second_name: str | Column, suffixes: tuple[str, ...] = FLAG_1_SUFFIXES) -> Column:
    """1 when the last character of the patronymic, as stored, is one of ``suffixes``; else 0.

    A trailing space is a character of its own, so ``'Petrovna '`` gives 0, as does null.
    """
    last = F.substring(_col(second_name), -1, 1)
    return F.when(last.isin(list(suffixes)), F.lit(1)).otherwise(F.lit(0))

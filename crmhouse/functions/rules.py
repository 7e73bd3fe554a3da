"""Rule reasons: which validation rules a row breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reasons_array(rules: list[tuple[str, Column]]) -> Column:
    """Sorted, de-duplicated array of the names of the rules whose condition is true.

    A condition that evaluates to null counts as not broken.
    """
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def reasons_column(rules: list[tuple[str, Column]]) -> Column:
    """Broken rule names sorted and joined with ',' (empty text when none)."""
    return F.array_join(reasons_array(rules), ",")

"""Reproducible keyed draws.

Random attributes are drawn from a hash of (seed, salt, row key) instead of ``rand()``:
``rand`` depends on how the data is split into partitions, a keyed hash does not, so the
same seed gives the same warehouse on any cluster size and after any task retry. Each
drawn column uses its own salt so that columns are independent.

The hash is the first 15 hex digits of ``md5('seed|salt|key')`` read as a 60-bit
non-negative integer, which any SQL engine with ``md5`` can reproduce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_hash(seed: int | str, salt: str, key: str | Column) -> Column:
    """60-bit non-negative hash of the seed, a salt and a unique non-null row key."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_slot(seed: int | str, salt: str, key: str | Column, n: int | Column) -> Column:
    """A uniform integer in 1..n; null when n is null or not positive."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    n_long = n_col.cast("bigint")
    return F.when(n_long > 0, F.pmod(draw_hash(seed, salt, key), n_long) + F.lit(1))


def draw_offset(seed: int | str, salt: str, key: str | Column, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi)."""
    return F.pmod(draw_hash(seed, salt, key), F.lit(hi - lo)) + F.lit(lo)


def draw_date(seed: int | str, salt: str, key: str | Column, base: dt.date, lo: int, hi: int) -> Column:
    """``base`` plus a uniform number of days in [lo, hi)."""
    return F.date_add(F.lit(base), draw_offset(seed, salt, key, lo, hi).cast("int"))

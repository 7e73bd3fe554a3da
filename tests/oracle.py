"""Compare a Spark result with a DuckDB query over the same extract files."""

from __future__ import annotations

import math

import duckdb

from crmhouse.sources.extracts import EXTRACT_SCHEMAS, extract_path


def duckdb_rows(extracts_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{extract_path(extracts_dir, name)}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows) -> bool:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    return a == b

"""Shared pieces of the table plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse.functions.rules import reasons_array

REJECTED_SCHEMA = "table_name string, source_key string, reasons string"


@dataclass
class Built:
    """A built table: stored rows, rejected candidates and optionally a key map.

    ``rejected`` has columns (table_name, source_key, reasons); ``keys`` maps the new
    warehouse key to the staging key where later loads need it.
    """

    table: DataFrame
    rejected: DataFrame
    keys: DataFrame | None = None


def split_by_rules(candidates: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``_reasons``: the sorted names of the broken rules (empty array when none)."""
    return candidates.withColumn("_reasons", reasons_array(rules))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_reasons") == 0).drop("_reasons")


def rejected_rows(flagged: DataFrame, table_name: str, source_key: Column) -> DataFrame:
    return flagged.where(F.size("_reasons") > 0).select(
        F.lit(table_name).alias("table_name"),
        source_key.cast("string").alias("source_key"),
        F.array_join("_reasons", ",").alias("reasons"),
    )

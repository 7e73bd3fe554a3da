"""The nine raw CRM extracts: declared schemas, checked reads and the staging load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column names and types of every extract, in file order.
EXTRACT_SCHEMAS: dict[str, str] = {
    "crm_region": "name string",
    "crm_work_position": "name string",
    "crm_source": "name string",
    "crm_contact": "src_key bigint, date_create string, first_name string, last_name string, second_name string",
    "crm_employee": "id bigint, date_start string, date_end string, last_name string, second_name string",
    "crm_email": "email_id bigint, name string",
    "crm_product_type": "id bigint, name string",
    "crm_lead": "lead_id bigint, uid string, date_create timestamp_ntz, extracted_at timestamp_ntz",
    "crm_deal": "deal_id bigint, date_create string, date_close string, extracted_at timestamp_ntz",
}

# The staging key of every keyed extract (the three name lists have none).
EXTRACT_KEYS: dict[str, str] = {
    "crm_contact": "src_key",
    "crm_employee": "id",
    "crm_email": "email_id",
    "crm_product_type": "id",
    "crm_lead": "lead_id",
    "crm_deal": "deal_id",
}


class SchemaMismatchError(ValueError):
    """An extract file does not have its declared columns and types."""


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "timestamp_ntz": T.TimestampNTZType()}


def declared_fields(name: str) -> list[tuple[str, str]]:
    """(column, Spark SQL type name) of an extract, in declared order."""
    return [tuple(part.strip().split()) for part in EXTRACT_SCHEMAS[name].split(",")]


def declared_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in declared_fields(name)])


def extract_path(extracts_dir: str, name: str) -> str:
    return f"{extracts_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_extract(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    """Read one extract and fail unless its columns and types equal the declaration.

    Only the Parquet footers are consulted for the check; nothing is scanned.
    """
    df = spark.read.parquet(extract_path(extracts_dir, name))
    want, got = _shape(declared_schema(name)), _shape(df.schema)
    if want != got:
        raise SchemaMismatchError(f"{name}: declared {want}, file has {got}")
    return df


def read_extracts(spark: SparkSession, extracts_dir: str, names=None) -> dict[str, DataFrame]:
    """Read and check several extracts (all nine by default); every check runs before returning."""
    return {n: read_extract(spark, extracts_dir, n) for n in (names or EXTRACT_SCHEMAS)}

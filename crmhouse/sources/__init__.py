"""Extract readers, the staging load and the warehouse table store."""

from crmhouse.sources.extracts import EXTRACT_SCHEMAS, SchemaMismatchError, read_extract, read_extracts
from crmhouse.sources.store import WAREHOUSE_TABLES, WarehouseStore

__all__ = [
    "EXTRACT_SCHEMAS",
    "SchemaMismatchError",
    "WAREHOUSE_TABLES",
    "WarehouseStore",
    "read_extract",
    "read_extracts",
]

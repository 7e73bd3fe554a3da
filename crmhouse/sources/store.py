"""The warehouse table store.

Layout under a warehouse root::

    builds/<kind>/<namespace>.<table>/<id>/    what loads built: rows (tables), refused rows (rejected), source keys (keys)
    changes/<kind>/<namespace>.<table>/        what later jobs appended or wrote anew
    current.json                               which of these folders make up the warehouse now
    derived/<namespace>.<table>                wide tables for reporting
    staging/<extract>                          raw extracts as delivered

Every write makes a new version folder, and readers take only those that Spark's job commit has
marked ``_SUCCESS``. Nothing is overwritten, so a reader keeps the rows it started with. A change
of one or several tables takes effect in one step, when the pointer file is replaced. Reports,
later loads and the session catalog (``sales.*`` and ``prod.*``) all read what it names. Old
versions stay until someone deletes them. Run one change at a time on each warehouse.
"""

from __future__ import annotations

import functools
import json
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmhouse.sources import fs

# The twelve warehouse tables in load order (parents first).
WAREHOUSE_TABLES: tuple[str, ...] = (
    "sales.region",
    "sales.customers",
    "prod.email",
    "prod.job",
    "sales.price",
    "sales.service_type",
    "sales.source",
    "prod.status",
    "prod.employee",
    "sales.lead",
    "sales.deal",
    "prod.calendar_day",
)

# The session catalog is shared by all threads of the process; it names the tables of one warehouse.
_CATALOG = threading.Lock()
_NAMED: list[tuple[str, str] | None] = [None]
# An update that touches more files than this, or more than half of a table's, writes the table anew.
MOST_REPLACED = 1000
# A table in this many parts is written as one again by the next append.
MOST_PARTS = 100


@dataclass(frozen=True)
class Part:
    """One folder of a stored table, without the files in it that a later part replaces."""

    folder: str
    replaced: tuple[str, ...] = field(default=())


class WarehouseStore:
    """The tables of one warehouse: versions as written, and the ones that count now."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- versions ------------------------------------------------------------------------
    def part_path(self, table_id: str, kind: str, table: str) -> str:
        return f"{self.root}/builds/{kind}/{table}/{table_id}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def is_finished(self, path: str) -> bool:
        return bool(fs.finished_children(self.spark, path))

    @staticmethod
    def _version(path: str) -> str:
        return f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _write_version(self, df: DataFrame, path: str) -> str:
        version = self._version(path)
        df.write.parquet(version, compression="zstd")
        return version

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Store ``df`` as the newest version of the table at ``path``, and return the stored rows."""
        return self.spark.read.parquet(self._write_version(df, path))

    def newest(self, path: str) -> str:
        versions = fs.finished_children(self.spark, path)
        if not versions:
            raise FileNotFoundError(f"no finished table under {path}")
        return versions[-1]

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(self.newest(path))

    # -- the warehouse as it stands --------------------------------------------------------
    def _current(self) -> dict:
        text = fs.read_text(self.spark, f"{self.root}/current.json")
        return json.loads(text) if text else {"build": None, "parts": {}}

    def published_build(self) -> str | None:
        return self._current()["build"]

    def publish(self, build_id: str, folders: dict[str, str]) -> None:
        """Make ``folders`` ('kind/table' -> folder) the whole content of the warehouse."""
        self._replace({"build": build_id, "parts": {name: [[folder, []]] for name, folder in folders.items()}})

    def change(self, parts: dict[str, list[Part]]) -> None:
        """Give the named tables ('kind/table') new contents, all in one step."""
        current = self._current()
        current["parts"] |= {name: [[p.folder, list(p.replaced)] for p in new] for name, new in parts.items()}
        current["build"] = current["build"] or "changed"
        self._replace(current)

    def _replace(self, current: dict) -> None:
        fs.replace_text(self.spark, f"{self.root}/current.json", json.dumps(current))
        self.register()

    def holds(self, table: str, kind: str = "tables") -> bool:
        return f"{kind}/{table}" in self._current()["parts"]

    def parts(self, table: str, kind: str = "tables") -> list[Part]:
        found = self._current()["parts"].get(f"{kind}/{table}")
        if found is None:
            raise FileNotFoundError(f"the warehouse under {self.root} holds no {kind} of {table}")
        return [Part(folder, tuple(replaced)) for folder, replaced in found]

    def _with_files(self, part: Part) -> DataFrame:
        """The part's rows with the name of their file in ``_file``."""
        rows = self.spark.read.parquet(part.folder).select("*", F.col("_metadata.file_name").alias("_file"))
        return rows.where(~F.col("_file").isin(*part.replaced)) if part.replaced else rows

    def rows(self, parts: list[Part]) -> DataFrame:
        """The rows of some parts of a table."""
        whole = [p.folder for p in parts if not p.replaced]
        frames = [self.spark.read.parquet(*whole)] if whole else []
        frames += [self._with_files(p).drop("_file") for p in parts if p.replaced]
        return functools.reduce(DataFrame.unionByName, frames)

    def table(self, table: str) -> DataFrame:
        """The rows that a table holds now."""
        return self.rows(self.parts(table))

    def rejected(self, table: str) -> DataFrame:
        """The refused rows of a table's loads, with the rules they broke."""
        return self.rows(self.parts(table, "rejected"))

    def keys(self, table: str) -> DataFrame:
        """(warehouse key, source key) of a table's rows."""
        return self.rows(self.parts(table, "keys"))

    # -- new contents for ``change`` -------------------------------------------------------
    def replaced(self, df: DataFrame, table: str, kind: str = "tables") -> list[Part]:
        """``df`` written as the table's whole new content."""
        return [Part(self._write_version(df, f"{self.root}/changes/{kind}/{table}"))]

    def appended(self, df: DataFrame, table: str, kind: str = "tables") -> list[Part]:
        """The table's present content and ``df``; only ``df`` is written."""
        return self.joined(table, self.replaced(df, table, kind), kind)

    def joined(self, table: str, new: list[Part], kind: str = "tables") -> list[Part]:
        """The table's present parts and ``new`` ones; very many are written as one."""
        parts = self.parts(table, kind) + new
        return parts if len(parts) <= MOST_PARTS else self.replaced(self.rows(parts), table, kind)

    def updated(self, table: str, key: str, changes: DataFrame) -> list[Part]:
        """The table with new values for some rows; only the files that hold such rows are written anew.

        ``changes`` has ``key`` and the changed columns, one row for each changed row. It is read twice.
        """
        columns, values = self.table(table).columns, [c for c in changes.columns if c != key]
        changes = changes.select(F.col(key).alias("_key"), F.lit(True).alias("_changed"), *[F.col(c).alias(f"_new_{c}") for c in values])
        new = [F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in columns]
        return self.rewritten(
            table,
            lambda rows: rows.join(changes, F.col(key) == F.col("_key"), "left_semi"),
            lambda rows: rows.join(changes, F.col(key) == F.col("_key"), "left").select(*new),
        )

    def rewritten(self, table: str, touched: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> list[Part]:
        """The table after ``change``; only the files that hold ``touched`` rows are written anew.

        ``touched`` picks the rows that will differ, and ``change`` gives all rows it gets with their new
        values. Use it rather than ``updated`` where the new values follow from the row and small tables:
        the stored rows then need not be matched with a long list of changes.
        """
        parts = self.parts(table)
        kept, again = [], []
        for part in parts:
            rows = self._with_files(part)
            found = touched(rows).select("_file").distinct()
            files = tuple(r[0] for r in found.limit(MOST_REPLACED + 1).collect())
            total = len(fs.data_files(self.spark, part.folder)) - len(part.replaced)
            if not files:
                kept.append(part)
            elif len(files) > min(MOST_REPLACED, total / 2):
                again.append(rows.drop("_file"))
            else:
                kept.append(Part(part.folder, part.replaced + files))
                again.append(rows.where(F.col("_file").isin(*files)).drop("_file"))
        if not again:
            return parts
        return kept + self.replaced(change(functools.reduce(DataFrame.unionByName, again)), table)

    # -- tables derived from the warehouse ---------------------------------------------------
    def wide(self, table: str, schema: str | StructType) -> DataFrame | None:
        """The newest stored version of a derived table, or None."""
        versions = fs.finished_children(self.spark, f"{self.root}/derived/{table}")
        return self.spark.read.schema(schema).parquet(versions[-1]) if versions else None

    def write_wide(self, df: DataFrame, table: str, schema: str | StructType, folder_by: str | None = None) -> DataFrame:
        """Store a derived table, with a folder for each value of ``folder_by``, and name it in the catalog."""
        path = f"{self.root}/derived/{table}"
        version = self._version(path)
        (df.write.partitionBy(folder_by) if folder_by else df.write).parquet(version)
        with _CATALOG:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
            drop_name(self.spark, table)
            self.spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)
        return self.wide(table, schema).select(*df.columns)

    # -- catalog ---------------------------------------------------------------------------
    def register(self, again: bool = True) -> None:
        """Let the session catalog's ``sales.*`` and ``prod.*`` name this warehouse's tables."""
        named = (self.spark.sparkContext.applicationId, self.root)
        if not again and _NAMED[0] == named:
            return
        with _CATALOG:
            _NAMED[0] = named
            for name, parts in self._current()["parts"].items():
                kind, table = name.split("/")
                if kind != "tables":
                    continue
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
                drop_name(self.spark, table)
                if len(parts) == 1 and not parts[0][1]:
                    self.spark.catalog.createTable(table, path=parts[0][0], source="parquet")
                    continue
                columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(parts[0][0]).columns)
                selects = []
                for folder, replaced in parts:
                    names = ", ".join(f"'{f}'" for f in replaced)
                    selects.append(f"SELECT {columns} FROM parquet.`{folder}`" + (f" WHERE _metadata.file_name NOT IN ({names})" if names else ""))
                self.spark.sql(f"CREATE VIEW {table} AS {' UNION ALL '.join(selects)}")


def drop_name(spark: SparkSession, table: str) -> None:
    """Free a catalog name, whether a table or a view has it; the rows stay where they are."""
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {table}")

"""The twelve-table warehouse build: parents first, every table validated, then published.

Each table is built from the raw extracts and from its *stored, accepted* parents, and is
written (rows, rejected candidates, key map) into the build's own directory, which cuts the
lineage so that later tables read a small, fixed plan. A build is identified by its inputs
(extract files, seed, as_of, labels and code version), so rerunning a build that stopped
part-way skips every finished table and rebuilds only the rest; keyed draws make the rebuilt
tables identical to what an uninterrupted run writes. Readers see the new tables only after all
twelve are finished, when the store's pointer moves.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import logging
import os
import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.plans import calendar as calendar_plan
from crmhouse.plans import customers as customers_plan
from crmhouse.plans import deal as deal_plan
from crmhouse.plans import dimensions
from crmhouse.plans import employee as employee_plan
from crmhouse.plans import lead as lead_plan
from crmhouse.plans.common import Built
from crmhouse.session import scratch_until_stored
from crmhouse.sources import fs
from crmhouse.sources.extracts import extract_path, read_extract
from crmhouse.sources.store import WAREHOUSE_TABLES, WarehouseStore

# Tables stored in a sort order, for selective reads (Parquet min/max skipping): the non-key
# columns in declared order, and the month columns for the calendar.
SORTED_TABLES: dict[str, list[str]] = {
    "sales.customers": ["date_create", "first_name", "last_name", "second_name", "birthday", "region_id"],
    "prod.employee": [
        "date_start", "date_end", "job_id", "email_id", "first_name", "last_name", "second_name", "birthday",
    ],
    "sales.lead": ["date_create", "customer_id", "status_id", "source_id"],
    "sales.deal": ["lead_id", "date_create", "date_close", "type_id", "status_id", "employee_id"],
    "prod.calendar_day": calendar_plan.CALENDAR_SORT,
}

# Tables whose key map (warehouse key -> staging key) is stored with the rows.
KEYED_TABLES = ("sales.customers", "prod.email", "sales.service_type", "prod.employee", "sales.lead", "sales.deal")


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the source that loads tables, so a changed load never reuses tables of an old one."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder in ("functions", "operators", "plans", "sources", "."):
        for name in sorted(os.listdir(os.path.join(root, folder))):
            if name.endswith(".py"):
                with open(os.path.join(root, folder, name), "rb") as fh:
                    digest.update(name.encode() + fh.read())
    return digest.hexdigest()


# The extract and the stored tables that each table is built from.
SOURCES: dict[str, str] = {
    "sales.region": "crm_region",
    "sales.customers": "crm_contact",
    "prod.email": "crm_email",
    "prod.job": "crm_work_position",
    "sales.service_type": "crm_product_type",
    "sales.source": "crm_source",
    "prod.employee": "crm_employee",
    "sales.lead": "crm_lead",
    "sales.deal": "crm_deal",
}
PARENTS: dict[str, tuple[str, ...]] = {
    "sales.customers": ("sales.region",),
    "sales.service_type": ("sales.price",),
    "prod.employee": ("prod.email", "prod.job"),
    "sales.lead": ("sales.customers", "sales.source"),
    "sales.deal": ("sales.lead", "sales.service_type", "prod.employee"),
}
# What tells when a row of a growing extract came: later loads take the rows from some point on.
ARRIVAL: dict[str, str] = {"crm_contact": "date_create", "crm_lead": "extracted_at", "crm_deal": "extracted_at"}


def with_parents(table: str) -> set[str]:
    """The table and all tables that its load needs."""
    return {table}.union(*(with_parents(parent) for parent in PARENTS.get(table, ())))


# Builds known to be finished in this process: (root, build_id).
_FINISHED: set[tuple[str, str]] = set()
log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """A table that must load whole has rejected rows; nothing was published."""


class WarehouseBuild:
    """One reproducible build of the warehouse from a folder of extracts.

    ``strict_tables`` names tables that must load whole: if any of them has a rejected row,
    the build stops before publishing, so no stored table is replaced. ``week_start`` is the first
    day of the calendar's weeks (1 = Sunday); ``null_is_open`` says whether a deal without a close
    text is open; ``skip_last`` never draws the last region, price, job, customer or source,
    unless it is the only one. ``before`` cuts growing extracts short: the build then takes only
    rows whose ``ARRIVAL`` column is below the extract's value. Builds share every table whose
    inputs and parameters agree.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts_dir: str,
        store: WarehouseStore,
        seed: int = config.DEFAULT_SEED,
        as_of: dt.date = config.DEFAULT_AS_OF,
        month_labels=config.MONTH_LABELS,
        status_labels=None,
        strict_tables: Iterable[str] = (),
        week_start: int = 1,
        null_is_open: bool = True,
        skip_last: bool = False,
        before: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.extracts_dir = extracts_dir
        self.store = store
        self.seed = seed
        self.as_of = as_of
        self.month_labels = tuple(month_labels)
        self.status_labels = dict(status_labels or config.STATUS_LABELS)
        self.strict_tables = tuple(strict_tables)
        self.week_start, self.null_is_open, self.skip_last = week_start, null_is_open, skip_last
        self.before = dict(before or {})
        self.table_ids: dict[str, str] = {}
        for qualified in WAREHOUSE_TABLES:  # parents first
            self.table_ids[qualified] = self._table_id(qualified)
        self.build_id = hashlib.sha1(repr(self.table_ids).encode()).hexdigest()[:20]

    def extract(self, name: str) -> DataFrame:
        """An extract, schema-checked; only the tables that need it read it."""
        rows = read_extract(self.spark, self.extracts_dir, name)
        return rows.where(F.col(ARRIVAL[name]) < F.lit(self.before[name])) if name in self.before else rows

    def _table_id(self, qualified: str) -> str:
        """Names the table's content: its extract's files, its parents' content, all parameters and the code."""
        digest = hashlib.sha1(code_version().encode())
        if name := SOURCES.get(qualified):
            digest.update(fs.file_fingerprint(self.spark, extract_path(self.extracts_dir, name)).encode())
            digest.update(repr(self.before.get(name)).encode())
        params = (self.seed, self.as_of.isoformat(), self.month_labels, sorted(self.status_labels.items()))
        digest.update(repr((*params, self.week_start, self.null_is_open, self.skip_last)).encode())
        digest.update(repr([self.table_ids[parent] for parent in PARENTS.get(qualified, ())]).encode())
        return digest.hexdigest()[:20]

    # -- stored parts of this build ---------------------------------------------------------
    def part_path(self, kind: str, qualified: str) -> str:
        return self.store.part_path(self.table_ids[qualified], kind, qualified)

    def table(self, qualified: str) -> DataFrame:
        """The rows as this build stored them, whatever later jobs changed."""
        return self.store.read(self.part_path("tables", qualified))

    def keys(self, qualified: str) -> DataFrame:
        return self.store.read(self.part_path("keys", qualified))

    def rejected(self, qualified: str) -> DataFrame:
        return self.store.read(self.part_path("rejected", qualified))

    def _kinds(self, qualified: str) -> list[str]:
        return ["tables", "rejected"] + (["keys"] if qualified in KEYED_TABLES else [])

    def folders(self, tables: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, str]:
        """'kind/table' -> folder of everything this build stored for ``tables``."""
        return {f"{k}/{t}": self.store.newest(self.part_path(k, t)) for t in WAREHOUSE_TABLES if t in tables for k in self._kinds(t)}

    def is_finished(self, qualified: str) -> bool:
        return all(self.store.is_finished(self.part_path(kind, qualified)) for kind in self._kinds(qualified))

    def _count(self, qualified: str) -> int:
        return self.table(qualified).count()

    def _drawable(self, qualified: str) -> int:
        """How many rows of a parent table the loads draw from."""
        count = self._count(qualified)
        return count - 1 if self.skip_last and count > 1 else count

    def _save(self, qualified: str, built: Built) -> None:
        table = built.table
        sort = SORTED_TABLES.get(qualified)
        if sort:
            table = table.repartitionByRange(*sort).sortWithinPartitions(*sort)
        self.store.write(built.rejected, self.part_path("rejected", qualified))
        if qualified in KEYED_TABLES:
            self.store.write(built.keys, self.part_path("keys", qualified))
        # The rows go last: a table counts as finished only when all its parts are.
        self.store.write(table, self.part_path("tables", qualified))

    # -- the twelve steps ---------------------------------------------------------------------
    def _steps(self) -> dict[str, Callable[[], Built]]:
        x, seed = self.extract, self.seed
        return {
            "sales.region": lambda: dimensions.build_region(x("crm_region")),
            "sales.customers": lambda: customers_plan.build_customers(
                x("crm_contact"), self._drawable("sales.region"), seed, self.as_of
            ),
            "prod.email": lambda: dimensions.build_email(x("crm_email")),
            "prod.job": lambda: dimensions.build_job(x("crm_work_position")),
            "sales.price": lambda: dimensions.build_price(self.spark, seed),
            "sales.service_type": lambda: dimensions.build_service_type(
                x("crm_product_type"), self._drawable("sales.price"), seed
            ),
            "sales.source": lambda: dimensions.build_source(x("crm_source")),
            "prod.status": lambda: dimensions.build_status(self.spark, self.status_labels),
            "prod.employee": lambda: employee_plan.build_employee(
                x("crm_employee"), self.keys("prod.email"), self._drawable("prod.job"), seed
            ),
            "sales.lead": lambda: lead_plan.build_lead(
                x("crm_lead"), self._drawable("sales.customers"), self._drawable("sales.source"), seed
            ),
            "sales.deal": lambda: deal_plan.build_deal(
                x("crm_deal"),
                self.table("sales.lead"),
                self._count("sales.service_type"),
                self.table("prod.employee"),
                seed,
                self.null_is_open,
            ),
            "prod.calendar_day": lambda: Built(
                calendar_plan.build_calendar(self.spark, self.as_of, month_labels=self.month_labels, week_start=self.week_start),
                self.spark.createDataFrame([], "table_name string, source_key string, reasons string"),
            ),
        }

    def run(self, only: Iterable[str] | None = None, publish: bool = True, anew: bool = False) -> DataFrame:
        """``ensure``, then one row per finished table: table_name, accepted, rejected."""
        self.ensure(only, publish, anew)
        return self.counts()

    def ensure(self, only: Iterable[str] | None = None, publish: bool = True, anew: bool = False) -> None:
        """Build every unfinished table (or only those in ``only``); publish when all are done.

        A warehouse that holds this build already keeps what later jobs changed in it, unless it is
        to be replaced ``anew``.
        """
        wanted = set(only) if only is not None else set(WAREHOUSE_TABLES)
        key = (self.store.root, self.build_id)
        if key not in _FINISHED:
            steps = self._steps()
            for qualified in WAREHOUSE_TABLES:
                if qualified in wanted and not self.is_finished(qualified):
                    started = time.monotonic()
                    with scratch_until_stored(self.spark):
                        self._save(qualified, steps[qualified]())
                    log.info("built %s in %.1fs", qualified, time.monotonic() - started)
            if all(self.is_finished(t) for t in WAREHOUSE_TABLES):
                _FINISHED.add(key)
        if publish and key in _FINISHED:
            self._check_strict()
            if anew or self.store.published_build() != self.build_id:
                self.store.publish(self.build_id, self.folders())

    def _check_strict(self) -> None:
        refused = [t for t in self.strict_tables if self.rejected(t).limit(1).count()]
        if refused:
            raise RejectedRowsError(f"rejected rows in {', '.join(refused)}; nothing was published")

    def counts(self) -> DataFrame:
        """Accepted and rejected rows per finished table, in load order."""
        parts = []
        for pos, qualified in enumerate(WAREHOUSE_TABLES):
            if not self.is_finished(qualified):
                continue
            for kind, df in (("accepted", self.table(qualified)), ("rejected", self.rejected(qualified))):
                parts.append(
                    df.agg(F.count(F.lit(1)).alias("n")).select(
                        F.lit(pos).alias("_pos"), F.lit(qualified).alias("table_name"), F.lit(kind).alias("kind"), "n"
                    )
                )
        if not parts:
            return self.spark.createDataFrame([], "table_name string, accepted bigint, rejected bigint")
        long = functools.reduce(DataFrame.unionByName, parts)
        wide = long.groupBy("_pos", "table_name").agg(
            F.sum(F.when(F.col("kind") == "accepted", F.col("n"))).cast("bigint").alias("accepted"),
            F.sum(F.when(F.col("kind") == "rejected", F.col("n"))).cast("bigint").alias("rejected"),
        )
        return wide.orderBy("_pos").drop("_pos")

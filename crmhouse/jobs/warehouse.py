"""Warehouse load jobs: the full build, its resume, and each table's own load."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from crmhouse import config
from crmhouse.plans.warehouse import WarehouseBuild, with_parents
from crmhouse.sources.store import WarehouseStore


def default_root(spark: SparkSession, extracts_dir: str) -> str:
    """A warehouse root under the session's warehouse folder, one per extracts folder."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(extracts_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/crmhouse/{tag}"


def open_build(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    **params,
) -> WarehouseBuild:
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    return WarehouseBuild(spark, extracts_dir, store, seed=seed, as_of=as_of, **params)


def ensure_warehouse(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    **params,
) -> WarehouseBuild:
    """The finished, published build for these inputs, building what is missing.

    The session catalog then names the tables of its warehouse.
    """
    build = open_build(spark, extracts_dir, root, seed, as_of, **params)
    build.ensure()
    build.store.register(again=False)
    return build


def open_warehouse(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> WarehouseStore:
    """The stored warehouse as it stands, with all that later loads and changes did to it.

    With ``root``, whatever warehouse is stored there; if there is none, or without ``root``, the
    one built from the extracts, which is built first if needed.
    """
    store = WarehouseStore(spark, root or default_root(spark, extracts_dir))
    if root is None or store.published_build() is None:
        open_build(spark, extracts_dir, root, seed, as_of).ensure()
    return store


def warehouse_to_change(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None,
    job: str,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    only: set[str] | None = None,
    before: dict[str, object] | None = None,
) -> WarehouseStore:
    """The warehouse stored at ``root``, or a freshly loaded one if there is none.

    Without ``root`` the job starts a warehouse of its own from the extracts on every run, so the
    one that reports on these extracts read stays as it was built. The fresh load takes the tables
    ``only`` (all by default) and cuts growing extracts short as ``before`` says.
    """
    store = WarehouseStore(spark, root or f"{default_root(spark, extracts_dir)}/{job}")
    if root is None or store.published_build() is None:
        build = open_build(spark, extracts_dir, root, seed, as_of, before=before)
        build.ensure(only=only, publish=False)
        store.publish(build.build_id, build.folders(only) if only else build.folders())
    return store


def ensure_table(
    spark: SparkSession,
    extracts_dir: str,
    table: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    **params,
) -> DataFrame:
    """The stored rows of one table, building it and the tables it needs if they are missing."""
    build = open_build(spark, extracts_dir, root, seed, as_of, **params)
    build.ensure(only=with_parents(table))
    return build.table(table)


def build_warehouse(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    **params,
) -> DataFrame:
    """Build all twelve tables, parents first, and report accepted and rejected rows per table.

    All tables of an earlier warehouse at ``root`` are replaced, with whatever later jobs changed in
    them. ``params`` are the options of ``WarehouseBuild``, such as ``week_start`` or ``strict_tables``.
    """
    return open_build(spark, extracts_dir, root, seed, as_of, **params).run(anew=True)


def resume_warehouse_build(
    spark: SparkSession,
    extracts_dir: str,
    root: str | None = None,
    seed: int = config.DEFAULT_SEED,
    as_of: dt.date = config.DEFAULT_AS_OF,
    **params,
) -> DataFrame:
    """Finish a build that stopped part-way: finished tables are kept, the rest rebuilt.

    Unfinished parts (no commit marker) are ignored; the result equals one uninterrupted run, and running it again after success changes nothing.
    """
    return open_build(spark, extracts_dir, root, seed, as_of, **params).run()


def _stored(qualified, spark, extracts_dir, root, seed, as_of) -> DataFrame:
    """Load ``qualified`` (with its parents) into the warehouse and return its stored rows."""
    return ensure_table(spark, extracts_dir, qualified, root, seed, as_of)


def build_region(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Region names copied with gap-free keys in code-point order of the name."""
    return _stored("sales.region", spark, extracts_dir, root, seed, as_of)


def build_customers(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Customers from contacts with complete names, keyed by creation text, with drawn birthday and region."""
    return _stored("sales.customers", spark, extracts_dir, root, seed, as_of)


def build_email(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Staff addresses passing the at-sign rule, keyed by staging email_id."""
    return _stored("prod.email", spark, extracts_dir, root, seed, as_of)


def build_job(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Job titles keyed in code-point order of the title."""
    return _stored("prod.job", spark, extracts_dir, root, seed, as_of)


def build_price(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Ten drawn whole prices from 1000 to 49999."""
    return _stored("sales.price", spark, extracts_dir, root, seed, as_of)


def build_service_type(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Product types as services keyed by staging id, each with a drawn price id."""
    return _stored("sales.service_type", spark, extracts_dir, root, seed, as_of)


def build_source(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Lead sources keyed in code-point order of the name."""
    return _stored("sales.source", spark, extracts_dir, root, seed, as_of)


def build_status(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """The four fixed lead and deal statuses."""
    return _stored("prod.status", spark, extracts_dir, root, seed, as_of)


def build_employee(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Staff with parsed periods, own e-mail, drawn job, same-gender first name and birthday."""
    return _stored("prod.employee", spark, extracts_dir, root, seed, as_of)


def build_lead(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Latest lead extracts with parity status and drawn customer and source."""
    return _stored("sales.lead", spark, extracts_dir, root, seed, as_of)


def build_deal(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """Latest deal extracts with parsed times, status, and drawn qualified lead, service and on-duty employee."""
    return _stored("sales.deal", spark, extracts_dir, root, seed, as_of)


def build_calendar(spark, extracts_dir, root=None, seed=config.DEFAULT_SEED, as_of=config.DEFAULT_AS_OF):
    """The daily calendar from 2020-01-01 to the end of as_of's month."""
    return _stored("prod.calendar_day", spark, extracts_dir, root, seed, as_of)

"""Session-level helpers: the shared scratch folder and lineage cuts.

Intermediate results are cut from their lineage by writing them as Parquet into the shared
folder the cluster names in ``spark.checkpoint.dir``. A written table survives the loss of
executors (unlike cached blocks) and lets later stages read it back with exact statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crmhouse.sources import fs

# Scratch tables written since the innermost ``scratch_until_stored`` block began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written_scratch", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the scratch folder."""
    return f"{scratch_root(spark)}/crmhouse/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into the shared scratch folder and read it back, cutting its lineage.

    The rows are written as Parquet under ``spark.checkpoint.dir``: compressed, readable with
    column pruning, and with exact sizes for the optimizer's join choices. A lost executor
    never forces the upstream plan to run again, and every later reader sees the same rows.
    """
    path = new_scratch_path(df.sparkSession, label)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_until_stored(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes in this block when it ends.

    Results that build on them must be stored, not just planned, inside the block.
    """
    written: list[str] = []
    outer = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(outer)
        for path in written:
            fs.delete_folder(spark, path)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate result."""
    row = df.first()
    return None if row is None else row[0]

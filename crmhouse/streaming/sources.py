"""Streaming reads of arriving extract files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crmhouse.sources import fs
from crmhouse.sources.extracts import declared_schema


def extract_stream(
    spark: SparkSession, arrivals_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of extract ``name`` from Parquet files landing in ``arrivals_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arrivals_dir)


def run_until_caught_up(query) -> None:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_batch_folder(path: str, batch_id: int) -> str:
    """A folder for what a micro-batch writes; a repeated attempt gets another one."""
    return f"{path}/batch={batch_id}-{uuid.uuid4().hex[:8]}"


def batch_folders(spark: SparkSession, path: str, below: int | None = None) -> dict[int, str]:
    """The finished folder of every micro-batch (before ``below``), oldest first."""
    found = {int(f.rsplit("batch=", 1)[1].split("-")[0]): f for f in fs.finished_children(spark, path)}
    return {batch: found[batch] for batch in sorted(found) if below is None or batch < below}

"""Rows whose vectors can be computed with, and their matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, *others: str, width: int | None = None) -> tuple[DataFrame, int]:
    """(vec_id, embedding, ``others``) of the rows whose vector is complete, and the vectors' length.

    Left out are null and empty vectors, vectors that hold a null, NaN or infinity, and vectors of
    another length than ``width``, by default that of the smallest vec_id (0 if no row is left).
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.select("vec_id", "embedding", *others).filter((F.size("embedding") > 0) & ~unfit)
    if width is None:
        first = F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding").alias("n")))
        width = kept.agg(first["n"]).first()[0] or 0
    return kept.filter(F.size("embedding") == width), width


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of an Arrow batch, one in each row."""
    return batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

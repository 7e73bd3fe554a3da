"""Job entry points: ``job(spark, extracts_dir, **params) -> DataFrame``.

Every job reads the raw extracts under ``extracts_dir`` (one ``<name>.parquet`` per extract).
Jobs over the stored warehouse build it first, or reuse the finished build for the same
inputs and parameters, under ``root`` (by default a folder of the session's
``spark.sql.warehouse.dir``).
"""

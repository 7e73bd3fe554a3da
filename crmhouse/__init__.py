"""crmhouse: a Spark-native load of raw CRM extracts into a validated sales warehouse.

The package is organised by layer:

* ``functions``  column expressions (marker tests, timestamp-text parsing, keyed draws,
  calendar attributes, rule reasons);
* ``operators``  reusable DataFrame operators (gap-free numbering, latest-row merge,
  random picks from eligible pools, interval matching, quality checks, sampling);
* ``sources``    declared extract schemas, staging load and the warehouse table store;
* ``plans``      one pure DataFrame plan per warehouse table and per report;
* ``jobs``       entry points taking ``(spark, extracts_dir, ...)`` that read the extracts,
  build or reuse the stored warehouse and return a result DataFrame;
* ``streaming``  Structured Streaming ingest jobs over arriving extract files.
"""

__version__ = "0.1.0"

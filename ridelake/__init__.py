"""Keyed, versioned ride and trip tables on plain Parquet, built on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions: time parsing, labels, fee and distance bands.
* ``sources``   - readers and writers: CSV, JSON, Parquet tables, file-backed message topics.
* ``operators`` - reusable DataFrame operators: ride ETL, message decoding, version
  resolution and the keyed table (merge-on-read and copy-on-write).
* ``plans``     - the jobs and reports, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingest of order messages into a keyed table.
"""

__version__ = "0.1.0"

"""Preconfigured entry points for the jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input datasets as ``<name>.parquet``. Plans that write output create a new
namespace under ``spark.checkpoint.dir`` and return the stored data. If a plan accepts a ``home``
directory and one is given, it writes there instead and resumes from its last run.

Timestamps and durations are keyword arguments, with defaults for data ending in early March 2024.

Most plans have an accompanying ``.sql`` file with the equivalent DuckDB query.
"""

"""Predefined queries over a data directory containing the input tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a new scratch
directory, so the data directory is never modified. The ``sql`` directory contains plain SQL equivalents of the
exact (non-approximate) queries.
"""

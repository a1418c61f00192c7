"""Batch jobs, with one package per business area.

In each package, the job modules take and return DataFrames or write to a `Store`. `queries`
exposes `(spark, data_dir)` functions that run those jobs on a data directory. `duckdb_sql` provides
an independent SQL reference implementation, and the tests compare the two.
"""

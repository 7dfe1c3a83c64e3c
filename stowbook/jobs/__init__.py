"""Runnable jobs. Each takes a SparkSession and a table directory, and returns a DataFrame.

Jobs that write share three path parameters:

``source``
    The input tables: a plain directory of ``<name>.parquet`` tables, or the output of another job.
``output``
    The commit destination. If it is the source, the catalog is updated in place and only changed
    rows are written. Otherwise changed tables are written in full, and unchanged tables are
    referenced at their existing location. Defaults to a new scratch directory.
``requests``
    The directory of call logs and uploads, if they are stored separately from the source.

``sql/`` holds reference queries (DuckDB dialect) for most jobs. Tests compare job output to them.
"""

"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns its result.

``data_dir`` contains one ``<table>.parquet`` per table in :mod:`homeworth.schema`. Jobs write their output to
the session's scratch directory. A ``*_SQL`` constant next to a query is the equivalent DuckDB SQL, which the
tests use as a reference implementation.
"""

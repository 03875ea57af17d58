"""Entry points for all analyses and jobs, called as ``(spark, data_dir)`` on Parquet tables.

Functions that write data use a new temporary database in the shared scratch directory, so existing
tables are never modified. Each ``*_sql`` module holds the equivalent DuckDB SQL for its companion
module, which the tests use as the reference for the Spark results.
"""

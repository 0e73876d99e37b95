"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one Parquet dataset per input table. Queries that publish tables write to
their own scratch directory and return the stored data. Each ``*_sql`` module holds DuckDB reference
queries for the matching module, which the tests use to verify the results independently.
"""

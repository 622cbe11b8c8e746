"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each ``x_sql`` module contains the DuckDB reference SQL for the queries in module ``x``; the tests compare the results.
"""

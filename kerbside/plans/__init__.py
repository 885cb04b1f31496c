"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the library's functions to the Parquet tables in ``data_dir`` and format dates as
``yyyy-MM-dd`` strings. Queries that write files take an ``output`` directory, which defaults to a
new one under the shared checkpoint directory.

A ``..._SQL`` constant next to a query is an independent reference implementation in DuckDB SQL,
over views named after the tables. The tests compare the two results.
"""

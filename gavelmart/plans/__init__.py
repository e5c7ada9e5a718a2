"""Batch jobs and reports, with one package per business domain.

In each package, the topic modules define functions over DataFrames and directories. `queries` runs
them against a directory of tables, and `sql` holds equivalent DuckDB queries that the tests use as
a reference.
"""

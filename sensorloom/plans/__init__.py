"""Pipelines for the three use cases, built from the generic operators.

Each subpackage contains DataFrame transformations and job entry points, a ``queries`` module that
runs them on a directory of Parquet tables, and a ``sql`` module with equivalent DuckDB queries.
"""

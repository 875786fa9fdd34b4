"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorloom.sources.schemas import TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the query result."""
    assert_same_rows(actual_df.toArrow(), run_sql(data_dir, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted(actual).columns, _sorted(expected).columns
    ):
        _assert_same_values(
            name, actual_col.combine_chunks(), expected_col.combine_chunks()
        )


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    sort_keys |= {
        field.name: pc.round(table[field.name], 7)
        for field in scalar_fields
        if pa.types.is_floating(field.type)
    }
    for field in table.schema:
        if pa.types.is_list(field.type) and pa.types.is_floating(field.type.value_type):
            float_lists = table[field.name].to_pylist()
            sort_keys[field.name] = pa.array(
                [(np.round(values or [], 7) + 0.0).tobytes() for values in float_lists],
                pa.binary(),
            )
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(actual.type):
        non_null_arrays = [
            values.drop_null().to_numpy() for values in (actual, expected)
        ]
        np.testing.assert_allclose(
            *non_null_arrays, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=name
        )
    elif not actual.equals(expected):
        mismatch_idx = pc.index(pc.not_equal(actual, expected), True).as_py()
        raise AssertionError(
            f"{name}: {actual[mismatch_idx]} is not {expected[mismatch_idx]} in row {mismatch_idx}"
        )


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to plain tuples, sorted deterministically by their ``repr``."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return run_sql(data_dir, query).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()

"""Row filters that go beyond a simple predicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.values import any_of, as_column


def drop_header_rows(df: DataFrame, marker_col: str) -> DataFrame:
    """Drop repeated headers from concatenated files: rows where ``marker_col`` equals its own column name."""
    return df.filter(~as_column(marker_col).eqNullSafe(marker_col))


def filter_trailing_days(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Keep rows from the last ``days`` days, relative to the latest date in the data."""
    cutoff = df.agg(F.date_sub(F.max(date_col), days)).scalar()
    return df.filter(F.col(date_col) > cutoff)


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns, listing the null columns in ``missing``."""
    null_checks = {name: as_column(name).isNull() for name in columns}
    missing = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in null_checks.items()))
    )
    return df.filter(any_of(null_checks.values())).withColumn("missing", missing)

"""Helpers for selecting, renaming and casting columns, and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.values import as_column, quoted, read_as


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    if missing := [name for name in columns if name not in existing]:
        raise ValueError(f"The input lacks the columns {missing}")


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any are missing."""
    require_columns(df, columns)
    return df.select(*map(quoted, columns))


def select_renamed(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of source names to target names."""
    return select_features(df, list(renames)).toDF(*renames.values())


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as the given types; malformed values become null."""
    require_columns(df, types)
    return df.withColumns(
        {name: read_as(name, data_type) for name, data_type in types.items()}
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``, which is more lenient than :func:`parse_columns`; invalid values become null."""
    require_columns(df, types)
    return df.withColumns(
        {name: as_column(name).try_cast(data_type) for name, data_type in types.items()}
    )


def round_columns(df: DataFrame, columns: Iterable[str], decimals: int) -> DataFrame:
    """Round the given columns, with ties rounded away from zero."""
    return df.withColumns(
        {name: F.round(as_column(name), decimals) for name in columns}
    )


def find_non_null_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that contain no nulls, using a single scan."""
    if not candidates:
        return []
    total, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in candidates)
    ).first()
    return [name for name, count in zip(candidates, non_null_counts) if count == total]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it. Wrapping the
    expressions in a generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )

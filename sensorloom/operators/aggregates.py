"""Grouped aggregations. Each uses map-side partial aggregation before the shuffle, so hot keys are cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    extra_aggs: Sequence[Column],
    last: bool,
) -> DataFrame:
    sort_keys = []
    for i, name in enumerate(order_cols):
        null_rank = F.col(name).isNotNull() if last else F.col(name).isNull()
        sort_keys += [null_rank.alias(f"_null_rank_{i}"), F.col(name)]
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    agg_fn = F.max if last else F.min
    agg_df = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*sort_keys, *other_cols)).alias("_row"), *extra_aggs
    )
    original_cols = [
        F.col(name) if name in key_cols else F.col("_row")[name].alias(name)
        for name in df.columns
    ]
    return agg_df.select(*original_cols, *agg_df.columns[len(key_cols) + 1 :])


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by ``order_cols``, preferring non-nulls, plus ``extra_aggs`` over all its rows."""
    return _select_row_per_key(df, key_cols, order_cols, extra_aggs, last=False)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by ``order_cols``, preferring non-nulls, plus ``extra_aggs`` over all its rows."""
    return _select_row_per_key(df, key_cols, order_cols, extra_aggs, last=True)


def compute_value_frequencies(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count each distinct value, including null, and compute its ``share`` of all rows."""
    counts_df = df.groupBy(column).agg(F.count("*").alias(count_col))
    return counts_df.withColumn(
        "share", F.col(count_col) / counts_df.agg(F.sum(count_col)).scalar()
    )


def summarize_measures(
    df: DataFrame, group_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and ``measure`` with its non-null count, null count, minimum, maximum and mean."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("readings"),
            (F.count("*") - F.count(name)).alias("null_readings"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean_value"),
        )
        for name in measure_cols
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*group_cols, F.inline("summaries"))
    )


def pivot_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: Column,
    pivot_values: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` per group into one column for each of ``pivot_values``, filling missing sums with 0."""
    pivoted_df = (
        df.withColumn("_heading", pivot_col)
        .groupBy(*group_cols)
        .pivot("_heading", list(pivot_values))
        .sum(value_col)
    )
    return pivoted_df.fillna(0, list(pivot_values))

"""Single-pass column profiling. Each profile has one row per input column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from sensorloom.functions.values import (
    SIGNED_INTEGER_PATTERN,
    as_column,
    quoted,
    read_date,
    read_number,
)

CELL_COL = "cell"


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into ``position`` (column index) and ``cell`` (value), keeping the rest."""
    id_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.select(
        *id_cols,
        F.posexplode(F.array(*map(quoted, columns))).alias("position", CELL_COL),
    )


def aggregate_per_column(
    unpivoted_df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate unpivoted values by ``position``. Every ``column_name`` gets a row, with nulls if it has no data."""
    indexed_names = F.posexplode(F.lit(list(columns))).alias("position", "column_name")
    columns_df = unpivoted_df.sparkSession.range(1, numPartitions=1).select(
        indexed_names
    )
    return columns_df.join(
        unpivoted_df.groupBy("position").agg(*aggs), "position", "left"
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) that fits every value of each string column."""
    value, mask = F.col(CELL_COL), F.col("kinds")
    # `double_bits` includes `int_bits`, so a mix of integers and doubles is inferred as double.
    int_bits = 0b0001
    double_bits = 0b0011
    date_bits = 0b0100
    string_bits = 0b1000
    type_bits = (
        F.when(value.isNull(), 0)
        .when(value.rlike(SIGNED_INTEGER_PATTERN), int_bits)
        .when(read_number(value).isNotNull(), double_bits)
        .when(read_date(value).isNotNull(), date_bits)
        .otherwise(string_bits)
    )
    aggs = F.bit_or(type_bits).alias("kinds"), F.bool_or(value.isNull()).alias(
        "has_nulls"
    )
    profile_df = aggregate_per_column(
        unpivot_columns(df, df.columns), df.columns, *aggs
    )
    dtype = (
        F.when(mask == int_bits, "bigint")
        .when(mask == double_bits, "double")
        .when(mask == date_bits, "date")
    )
    types_df = profile_df.select(
        "column_name",
        "position",
        dtype.otherwise("string").alias("inferred_type"),
        "has_nulls",
    )
    return types_df.fillna({"has_nulls": False})


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema for a DataFrame of string columns using :func:`infer_types`."""
    columns = sorted(infer_types(df).collect(), key=lambda column: column.position)
    return StructType(
        [
            StructField(name, DataType.fromDDL(dtype), has_nulls)
            for name, _, dtype, has_nulls in columns
        ]
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact ``total_rows``, ``null_rows`` and ``distinct_values`` per column. Null counts as one value."""
    strings_df = df.select(
        *(as_column(name).cast("string").alias(name) for name in columns)
    )
    counts_df = aggregate_per_column(
        unpivot_columns(strings_df, columns).groupBy("position", CELL_COL).count(),
        columns,
        F.sum("count").alias("total_rows"),
        F.sum(F.when(F.col(CELL_COL).isNull(), F.col("count"))).alias("null_rows"),
        F.count("*").alias("distinct_values"),
    )
    return counts_df.drop("position").fillna(0)


def _summarize_columns(
    df: DataFrame, columns: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Compute the same metrics for columns of any type in one aggregation, then explode to one row per column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                func(as_column(name)).alias(metric)
                for metric, func in agg_funcs.items()
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _count_nulls(column: Column) -> Column:
    return F.count("*") - F.count(column)


def null_counts(df: DataFrame) -> DataFrame:
    """Return the non-null count (``filled_rows``) and null count (``null_rows``) of every column."""
    return _summarize_columns(
        df, df.columns, filled_rows=F.count, null_rows=_count_nulls
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 15
) -> DataFrame:
    """Return exact ``null_rows`` and a ``distinct_estimate`` of the non-null values, without shuffling them.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact up to that many distinct
    values; above that, the standard error is 0.6% at the default size. Duplicates and row order do
    not affect the estimate.
    """

    def estimate_distinct(column: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, sketch_bits))

    return _summarize_columns(
        df, columns, null_rows=_count_nulls, distinct_estimate=estimate_distinct
    )

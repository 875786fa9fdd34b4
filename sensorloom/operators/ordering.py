"""Row numbering and running aggregates that avoid moving a whole table or key into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.values import ColumnOrName, as_column
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import materialize

RANGE_BLOCK_COL = "_range_block"

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID above them.
_ROW_BITS = 33
_BLOCK_BITS = 15
_BLOCK_COL = "_scan_block"
_IS_ROW_COL = "_scan_is_row"


class NumberedRows(NamedTuple):
    """A DataFrame with global row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> NumberedRows:
    """Assign consecutive zero-based row numbers. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, sorted and materialized once. Only the partition sizes are collected
    to the driver, to convert indices within a partition into global row numbers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    start = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return NumberedRows(
        indexed_df.withColumn(
            output_col, start + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
        ),
        offsets[-1],
    )


def counter_block(counter: ColumnOrName) -> Column:
    """Bucket an increasing integer into blocks of 32,768 values for :func:`with_preceding_aggregates`.

    Best suited to counters with mostly small increments. For other orderings, see :func:`with_range_block`.
    """
    return F.shiftright(as_column(counter).cast("bigint"), _BLOCK_BITS)


def with_range_block(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``RANGE_BLOCK_COL``, a block ID for :func:`with_preceding_aggregates`.

    Works for any ordering, however sparse its values. Rows are split into evenly sized range
    partitions and materialized, so each key has at most one block per partition.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *key, *order_by
    )
    return materialize(
        partitioned_df.withColumn(RANGE_BLOCK_COL, F.spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block_id: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows; its first row gets 0 and null respectively.

    ``block_id`` splits a key's rows into blocks and must be non-decreasing in ``order_by``. Each block is
    aggregated to one row, those rows are accumulated per key, and each block is then initialized with
    the aggregate of the preceding blocks. This spreads a skewed key across many tasks.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    blocks_df = df.withColumns(
        {_BLOCK_COL: block_id, _IS_ROW_COL: F.lit(True), **sums, **maxima}
    )

    def build_running_aggs(
        partition_cols: Sequence[str], sort_cols: Sequence[ColumnOrName]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: func(name).over(window) for name, func in agg_funcs.items()}

    block_prefix_df = (
        blocks_df.groupBy(*key, _BLOCK_COL)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {**build_running_aggs(key, [_BLOCK_COL]), _IS_ROW_COL: F.lit(False)}
        )
    )
    return (
        blocks_df.unionByName(block_prefix_df, allowMissingColumns=True)
        .withColumns(build_running_aggs([*key, _BLOCK_COL], [_IS_ROW_COL, *order_by]))
        .filter(_IS_ROW_COL)
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in sums})
        .drop(_BLOCK_COL, _IS_ROW_COL)
    )


def number_within(
    df: DataFrame, key: Sequence[str], counter: str, output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers per key, ordered by an integer that is unique within the key."""
    blocks_df = with_range_block(df, key, [counter])
    return with_preceding_aggregates(
        blocks_df, key, [counter], F.col(RANGE_BLOCK_COL), sums={output_col: F.lit(1)}
    ).drop(RANGE_BLOCK_COL)


def take_first_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def sort_for_output(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows for writing. Ties are broken by input partition, so a hot key can span many files."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )

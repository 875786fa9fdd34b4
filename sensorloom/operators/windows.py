"""Sliding windows over sequences of any length.

A sequence consists of the rows for one key, with consecutive zero-based positions. It is split into
fixed-size blocks, and each block gets a copy of the rows immediately before it. This overlap puts
every window within a single block, so a long sequence can be distributed across many tasks.

:func:`build_sliding_windows` returns windows as array columns. :class:`WindowTensors` passes them to a
model as NumPy arrays on the executors, which avoids storing or shuffling each row once per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorloom.functions.values import ColumnOrName, as_column, floor_divide
from sensorloom.session import get_shuffle_partitions

_BLOCK_COL = "_window_block"
_IS_WINDOW_END_COL = "_ends_window"
_VALUES_COL = "_window_values"
_SHUFFLE_KEY_COL = "_window_lot"
_NUM_SHUFFLE_KEYS = 1 << 30
# Maximum number of parts read from the same cached blocks.
_PARTS_PER_SCAN = 32
# Each task shuffles windows within a buffer of this many consecutive rows.
_SHUFFLE_BUFFER_ROWS = 1 << 17
_MIN_BLOCK_ROWS = 1024
_NUMBERS_PER_ROW = 1024
# A batch of windows should fit in the CPU cache but be large enough to amortize call overhead.
_STACK_CELLS, _MIN_STACK_WINDOWS = 1 << 16, 32
# Windows with few features are cheap to process, so they need larger batches to amortize that overhead.
_FEW_FEATURES, _MIN_NARROW_WINDOWS = 4, 128

# A tensor of shape (window, step, feature), and the last row of each window.
WindowBatch = tuple[np.ndarray, pa.RecordBatch]


def rows_in_window(position_col: str, length: int) -> Column:
    """Return the size of the window ending at each row, which is below ``length`` at the start of a sequence."""
    return F.least(F.col(position_col) + 1, F.lit(length)).cast("int")


def _partition_with_overlap(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    length: int,
    block_rows: int | None,
    partitions: int | None,
) -> DataFrame:
    if length < 1:
        raise ValueError("A window needs at least one row")
    block_rows = block_rows or max(_MIN_BLOCK_ROWS, 2 * length)
    primary_block = floor_divide(position_col, block_rows)
    target_blocks = F.sequence(
        primary_block, floor_divide(F.col(position_col) + (length - 1), block_rows)
    )
    # An explicit partition count stops AQE from coalescing partitions that are small only until
    # their windows are built.
    num_partitions = partitions or get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn(_BLOCK_COL, F.explode(target_blocks))
        .repartition(num_partitions, *key, _BLOCK_COL)
        .withColumn(_IS_WINDOW_END_COL, F.col(_BLOCK_COL) == primary_block)
    )


def build_sliding_windows(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    length: int,
    *,
    keep: Sequence[ColumnOrName] = (),
    collect: Mapping[str, ColumnOrName] | None = None,
    first: Mapping[str, ColumnOrName] | None = None,
    partial: bool = False,
    stride: int = 1,
    block_rows: int | None = None,
) -> DataFrame:
    """Return one row per window of ``length`` consecutive rows.

    Each block is collected into arrays once, and windows are sliced from those arrays. A sliding window
    frame would collect all ``length`` values again for every row.

    Args:
        key: Columns that identify a sequence; empty for a single sequence.
        keep: Columns to pass through from each window's last row.
        collect: Output array columns with one value per row in the window, oldest first.
        first: Output columns with a value from the window's first row.
        partial: Also return the shorter windows at the start of a sequence.
        stride: Number of rows between the starts of consecutive windows.
        block_rows: Number of rows per block; affects performance only.
    """
    collect, first = dict(collect or {}), dict(first or {})
    should_emit = F.col(_IS_WINDOW_END_COL) & (
        F.pmod(F.col(position_col) - (length - 1), F.lit(stride)) == 0
    )
    if not partial:
        should_emit &= F.col(position_col) >= length - 1
    last_row = F.struct(*keep, rows_in_window(position_col, length).alias("_size"))
    fields = {"_last": F.when(should_emit, last_row), **collect, **first}
    entry = F.struct(
        F.col(position_col).alias("_at"),
        *(as_column(expr).alias(name) for name, expr in fields.items()),
    )
    window_ends_df = (
        _partition_with_overlap(df, key, position_col, length, block_rows, None)
        .groupBy(*key, _BLOCK_COL)
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(*(F.col("_entries")[name].alias(name) for name in fields))
        .select(F.posexplode("_last").alias("_end", "_last"), *collect, *first)
        .filter(F.col("_last").isNotNull())
    )
    size = F.col("_last._size")
    start = F.col("_end") + 1 - size
    return window_ends_df.select(
        "_last.*",
        *(F.get(name, start).alias(name) for name in first),
        *(F.slice(name, start + 1, size).alias(name) for name in collect),
    ).drop("_size")


def left_pad_window(window: ColumnOrName, length: int, pad_value: Column) -> Column:
    """Left-pad a window array to ``length`` elements with ``pad_value``."""
    window = as_column(window)
    return F.concat(F.array_repeat(pad_value, length - F.size(window)), window)


@dataclass(frozen=True)
class WindowTensors:
    """Sliding windows, left-padded with zeros, that are built lazily in the tasks that consume them."""

    blocks: DataFrame
    length: int

    @classmethod
    def over(
        cls,
        df: DataFrame,
        key: Sequence[str],
        position_col: str,
        values: ColumnOrName,
        length: int,
        *,
        keep: Sequence[ColumnOrName] = (),
        ending_at: Column | None = None,
        block_rows: int | None = None,
        partitions: int | None = None,
    ) -> WindowTensors:
        """Partition and sort sequences into the overlapping blocks that windows are built from.

        Args:
            values: Each row's features as an array of doubles or floats; nulls become NaN.
            keep: Columns to pass through from each window's last row.
            ending_at: Predicate for the rows that end a window (default: all). Other rows still serve as history.
        """
        should_emit = (
            F.col(_IS_WINDOW_END_COL)
            if ending_at is None
            else F.col(_IS_WINDOW_END_COL) & ending_at.eqNullSafe(True)
        )
        blocks_df = (
            _partition_with_overlap(
                df, key, position_col, length, block_rows, partitions
            )
            # Sort by a hash first to interleave sequences, so training data is not ordered by label.
            .withColumn(
                _SHUFFLE_KEY_COL,
                F.pmod(F.xxhash64(*key, _BLOCK_COL), F.lit(_NUM_SHUFFLE_KEYS)).cast(
                    "int"
                ),
            )
            .sortWithinPartitions(_SHUFFLE_KEY_COL, *key, _BLOCK_COL, position_col)
            .select(
                as_column(values).alias(_VALUES_COL),
                F.when(should_emit, rows_in_window(position_col, length))
                .otherwise(0)
                .alias(_IS_WINDOW_END_COL),
                _SHUFFLE_KEY_COL,
                *keep,
            )
        )
        return cls(blocks_df, length)

    @contextmanager
    def cached(self) -> Iterator[WindowTensors]:
        """Persist the blocks for multiple passes and unpersist them on exit. Lost blocks are recomputed."""
        self.blocks.persist()
        try:
            yield self
        finally:
            self.blocks.unpersist()

    def count(self) -> int:
        """Return the number of windows."""
        return self.blocks.filter(F.col(_IS_WINDOW_END_COL) > 0).count()

    def part(self, index: int, num_parts: int, count: int = 1) -> WindowTensors:
        """Return ``count`` of the ``num_parts`` pseudorandom parts, starting at ``index``.

        Parts consist of whole blocks, so every window belongs to exactly one part.
        """
        in_part = F.col(_SHUFFLE_KEY_COL).between(
            index * _NUM_SHUFFLE_KEYS // num_parts,
            (index + count) * _NUM_SHUFFLE_KEYS // num_parts - 1,
        )
        return WindowTensors(self.blocks.filter(in_part), self.length)

    def parts(
        self, num_parts: int, indices: range | None = None
    ) -> Iterator[WindowTensors]:
        """Yield each :meth:`part` in order. Consume each one before advancing the iterator.

        Reading any part requires a full scan of the blocks that have spilled to disk. Consecutive parts are
        therefore cached in recursively smaller groups, so I/O does not grow quadratically with the window count.
        """
        indices = range(num_parts) if indices is None else indices
        if len(indices) <= _PARTS_PER_SCAN:
            yield from (self.part(index, num_parts) for index in indices)
            return
        group_size = max(_PARTS_PER_SCAN, -(-len(indices) // _PARTS_PER_SCAN))
        for group in (
            indices[start : start + group_size]
            for start in range(0, len(indices), group_size)
        ):
            with self.part(group.start, num_parts, len(group)).cached() as cached_group:
                yield from cached_group.parts(num_parts, group)

    def map(
        self,
        func: Callable[[np.ndarray], Sequence[np.ndarray]],
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Apply ``func`` to batches of windows and return one row per window.

        Each row has the pass-through columns and, in ``output_cols``, its row of each matrix ``func`` returns.
        """
        length = self.length
        passthrough_fields = self.blocks.schema.fields[3:]
        schema = StructType(
            [
                *passthrough_fields,
                *(StructField(name, ArrayType(DoubleType())) for name in output_cols),
            ]
        )
        columns = schema.names

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tensor, end_rows in _iter_window_batches(batches, length, None, None):
                yield pa.RecordBatch.from_arrays(
                    [*end_rows.columns, *map(_to_list_array, func(tensor))], columns
                )

        return self.blocks.mapInArrow(map_partition, schema)

    def shares(
        self,
        func: Callable[[Iterator[WindowBatch]], np.ndarray],
        *,
        batch_size: int | None = None,
        seed: Sequence[int] | None = None,
    ) -> DataFrame:
        """Reduce each partition's windows to a partial result vector using ``func``.

        Vectors are returned in chunks, with the values in ``numbers`` and the start offset in ``place``.
        If ``seed`` is given, the windows are shuffled before being passed to ``func``.
        """
        length = self.length

        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = np.asarray(
                func(_iter_window_batches(batches, length, batch_size, seed)),
                dtype=np.float64,
            )
            offsets = np.arange(0, len(vector), _NUMBERS_PER_ROW)
            chunks = pa.ListArray.from_arrays(
                np.append(offsets, len(vector)).astype(np.int32), vector
            )
            yield pa.record_batch({"place": offsets, "numbers": chunks})

        return self.blocks.mapInArrow(
            reduce_partition, "place bigint, numbers array<double>"
        )

    def total(
        self,
        func: Callable[[Iterator[WindowBatch]], np.ndarray],
        size: int,
        *,
        batch_size: int | None = None,
        seed: Sequence[int] | None = None,
    ) -> np.ndarray:
        """Sum the length-``size`` vectors from :meth:`shares` on the executors, to scale to any number of tasks."""

        def sum_chunks(chunks: pa.Table) -> pa.Table:
            values = (
                chunks["numbers"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(chunks), -1)
            )
            return pa.table(
                {
                    "place": chunks["place"][:1],
                    "numbers": _to_list_array(values.sum(axis=0, keepdims=True)),
                }
            )

        partials_df = self.shares(func, batch_size=batch_size, seed=seed)
        return collect_sum(
            partials_df.groupBy("place").applyInArrow(sum_chunks, partials_df.schema),
            size,
        )


def collect_sum(partials_df: DataFrame, size: int) -> np.ndarray:
    """Collect a small number of partial results from :meth:`WindowTensors.shares` and sum them on the driver."""
    total = np.zeros(size)
    chunks = partials_df.toArrow()
    for offset, chunk in zip(chunks["place"].to_pylist(), chunks["numbers"]):
        total[offset : offset + len(chunk)] += chunk.values.to_numpy()
    return total


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``size`` rows, then the remainder, regardless of the session's Arrow batch size."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            combined = pa.concat_batches(buffer)
            yield combined.slice(0, size)
            buffer = [combined.slice(size)]
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_window_batches(
    batches: Iterable[pa.RecordBatch],
    length: int,
    batch_size: int | None,
    seed: Sequence[int] | None,
) -> Iterator[WindowBatch]:
    """Yield batches of windows from a partition's sorted rows, carrying history across Arrow batch boundaries."""
    rng = None if seed is None else np.random.default_rng(seed)
    history = None
    for batch in _rebatch(batches, _SHUFFLE_BUFFER_ROWS) if rng else batches:
        if not batch.num_rows:
            continue
        values = (
            batch[_VALUES_COL]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        num_features = values.shape[1]
        if history is None:
            history = np.zeros((length - 1, num_features), values.dtype)
        values = np.concatenate([history, values])
        history = values[batch.num_rows :]
        windows = sliding_window_view(values.ravel(), length * num_features)[
            ::num_features
        ]

        window_sizes = batch[_IS_WINDOW_END_COL].to_numpy()
        end_indices = np.flatnonzero(window_sizes)
        if rng:
            rng.shuffle(end_indices)
        passthrough = batch.drop_columns(
            [_VALUES_COL, _IS_WINDOW_END_COL, _SHUFFLE_KEY_COL]
        )
        min_windows = (
            _MIN_NARROW_WINDOWS if num_features <= _FEW_FEATURES else _MIN_STACK_WINDOWS
        )
        windows_per_batch = batch_size or max(
            min_windows, _STACK_CELLS // (length * num_features)
        )
        for start in range(0, len(end_indices), windows_per_batch):
            batch_indices = end_indices[start : start + windows_per_batch]
            tensor = windows[batch_indices].reshape(-1, length, num_features)
            if window_sizes[batch_indices].min() < length:
                tensor[
                    np.arange(length) < length - window_sizes[batch_indices, None]
                ] = 0.0
            yield tensor, passthrough.take(batch_indices)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype=np.float64).ravel()
    )

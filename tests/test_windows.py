"""Tests comparing sliding windows with list slices. Small blocks make most windows span a block boundary."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.operators.windows import (
    WindowTensors,
    rows_in_window,
    build_sliding_windows,
)
from sensorloom.plans.demand.history import build_forecast_examples
from tests.building import create_df, settings
from tests.comparing import to_sorted_tuples

WINDOW_LENGTH = 5
SEQUENCES = {
    f"{size} rows": [float(size * 100 + i) for i in range(size)]
    for size in (1, 4, 5, 6, 37)
}


@pytest.fixture
def rows(spark):
    data = [
        (key, i, value)
        for key, values in SEQUENCES.items()
        for i, value in enumerate(values)
    ]
    return create_df(spark, "key string, at bigint, value double", data[::-1])


def all_windows():
    for key, values in SEQUENCES.items():
        for end in range(len(values)):
            yield key, end, values[max(0, end + 1 - WINDOW_LENGTH) : end + 1]


@pytest.mark.parametrize("block_rows", [2, 7, None])
@pytest.mark.parametrize(("partial", "stride"), [(False, 1), (True, 1), (False, 3)])
def test_windows_are_independent_of_block_size(rows, block_rows, partial, stride):
    windows_df = build_sliding_windows(
        rows,
        ["key"],
        "at",
        WINDOW_LENGTH,
        keep=["key", "at", rows_in_window("at", WINDOW_LENGTH).alias("size")],
        collect={"values": "value"},
        first={"oldest": "value"},
        partial=partial,
        stride=stride,
        block_rows=block_rows,
    )
    assert to_sorted_tuples(windows_df) == to_sorted_tuples(
        (key, end, len(window), window[0], window)
        for key, end, window in all_windows()
        if (partial or len(window) == WINDOW_LENGTH)
        and (end + 1 - WINDOW_LENGTH) % stride == 0
    )


def test_windows_preserve_null_positions(spark):
    df = create_df(spark, "at int, value int", [(0, 1), (1, None), (2, 3)])
    assert to_sorted_tuples(
        build_sliding_windows(df, [], "at", 2, collect={"values": "value"})
    ) == [([1, None],), ([None, 3],)]


@pytest.mark.parametrize(
    ("block_rows", "batch_rows"), [(2, "3"), (7, "10000"), (None, "4")]
)
def test_tensors_match_zero_padded_windows(spark, rows, block_rows, batch_rows):
    def sum_features(batches):
        return sum((windows.sum(axis=(0, 1)) for windows, _ in batches), np.zeros(2))

    options = {"keep": ["key", "at"], "block_rows": block_rows, "partitions": 2}
    tensors = WindowTensors.over(
        rows, ["key"], "at", F.array("value", -F.col("value")), WINDOW_LENGTH, **options
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = to_sorted_tuples(
            tensors.map(lambda windows: [windows[:, :, 0]], ["values"])
        )
        feature_sums = tensors.total(sum_features, 2, seed=1)
    assert actual == to_sorted_tuples(
        (key, end, [0.0] * (WINDOW_LENGTH - len(window)) + window)
        for key, end, window in all_windows()
    )
    expected_sum = sum(sum(window) for _, _, window in all_windows())
    assert feature_sums.tolist() == [expected_sum, -expected_sum]


def test_forecast_examples_respect_widths_shift_and_input_columns(spark):
    hours = [datetime(2018, 3, 11) + timedelta(hours=i) for i in range(6)]
    schema = (
        "zip string, start_time timestamp_ntz, step bigint, trips bigint, temp double"
    )
    series_df = create_df(
        spark, schema, [("z", hour, i, i * 10, i / 2) for i, hour in enumerate(hours)]
    )
    examples_df = build_forecast_examples(
        series_df,
        input_width=2,
        shift=3,
        label_width=2,
        input_columns=["trips", "temp"],
    )
    assert to_sorted_tuples(examples_df) == [
        ("z", hours[1], hours[0], [(0, 0.0), (10, 0.5)], [30, 40]),
        ("z", hours[2], hours[1], [(10, 0.5), (20, 1.0)], [40, 50]),
    ]
    with pytest.raises(ValueError, match="at least one hour"):
        build_forecast_examples(series_df, input_width=2, shift=1, label_width=4)

"""Parse raw hourly demand history and build a dense time series per zip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import add_hours, floor_hour
from sensorloom.functions.values import read_as
from sensorloom.models.forecaster import HORIZON, INPUT_HOURS
from sensorloom.operators.aggregates import pivot_sums
from sensorloom.operators.columns import parse_columns, with_columns_evaluated_once
from sensorloom.operators.filters import drop_header_rows
from sensorloom.operators.ordering import take_first_rows
from sensorloom.operators.series import STEP_COL, fill_missing_hours
from sensorloom.operators.splits import split_sequentially
from sensorloom.operators.windows import build_sliding_windows
from sensorloom.sources.csv_files import read_csv_by_name

DEMAND_COLUMNS = {"start_time": "timestamp_ntz", "zip": "string", "trips": "bigint"}
ZIP_HOUR_KEY = ["zip", "start_time"]


def read_demand_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all demand CSV files under a folder as strings, omitting their index column."""
    return read_csv_by_name(spark, folder, list(DEMAND_COLUMNS))


def parse_demand(raw_df: DataFrame) -> DataFrame:
    """Drop header rows and parse ``start_time``, ``zip`` and ``trips``; malformed values become null."""
    return parse_columns(
        drop_header_rows(raw_df, "start_time").select(*DEMAND_COLUMNS), DEMAND_COLUMNS
    )


def clean_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and parse raw rows, dropping those with missing or malformed values.

    Only exact duplicates are removed; a later, distinct row for the same hour is kept.
    """
    parsed = F.struct(
        *(
            read_as(name, data_type).alias(name)
            for name, data_type in DEMAND_COLUMNS.items()
        )
    )
    return (
        with_columns_evaluated_once(raw_df.distinct(), typed=parsed)
        .select("typed.*")
        .dropna()
    )


def compute_hourly_totals(raw_df: DataFrame) -> DataFrame:
    """Sum trips per zip and hour. Hours without data are omitted."""
    by_hour = clean_counts(raw_df).withColumn("start_time", floor_hour("start_time"))
    return by_hour.groupBy(*ZIP_HOUR_KEY).agg(F.sum("trips").alias("trips"))


def build_dense_series(totals: DataFrame) -> DataFrame:
    """Fill the gaps between each zip's first and last hour with 0 trips."""
    return fill_missing_hours(totals, ["zip"], "start_time").fillna({"trips": 0})


def split_by_time(series: DataFrame) -> DataFrame:
    """Split rows chronologically across all zips into 70% training, 20% validation and 10% test."""
    return split_sequentially(series, ["start_time", "zip"])


def get_earliest_rows(raw_df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows in time order, with their ``position``."""
    timestamped = parse_demand(raw_df).dropna(subset="start_time")
    sort_order = [F.col(name).asc_nulls_last() for name in DEMAND_COLUMNS]
    return take_first_rows(timestamped, sort_order, count, "position").select(
        "position", *DEMAND_COLUMNS
    )


def compute_daily_profiles(raw_df: DataFrame) -> DataFrame:
    """Pivot each zip's total trips by hour of day into the columns ``h00`` to ``h23``."""
    hour_columns = [f"h{hour:02d}" for hour in range(24)]
    pivot_key = F.get(F.lit(hour_columns), F.hour("start_time"))
    return pivot_sums(clean_counts(raw_df), ["zip"], pivot_key, hour_columns, "trips")


def build_forecast_examples(
    series: DataFrame,
    input_width: int = INPUT_HOURS,
    shift: int = HORIZON,
    label_width: int = HORIZON,
    input_columns: Sequence[str] = ("trips",),
    label_column: str = "trips",
) -> DataFrame:
    """Build sliding-window training examples from each zip's dense series, with a stride of one hour.

    ``inputs`` covers ``input_width`` hours from ``first_hour`` to ``origin``; with several input columns
    it holds structs. ``labels`` covers the ``label_width`` hours that end ``shift`` hours after ``origin``.
    """
    window_size = input_width + shift
    if input_width < 1 or shift < 0 or not 1 <= label_width <= window_size:
        raise ValueError(
            "The inputs and the labels must each cover at least one hour of the window"
        )
    inputs = F.struct(*input_columns) if len(input_columns) > 1 else input_columns[0]
    window_columns = {"inputs": inputs, "labels": label_column}
    return build_sliding_windows(
        series,
        ["zip"],
        STEP_COL,
        window_size,
        keep=ZIP_HOUR_KEY,
        collect=window_columns,
    ).select(
        "zip",
        add_hours("start_time", -shift).alias("origin"),
        add_hours("start_time", 1 - window_size).alias("first_hour"),
        F.slice("inputs", 1, input_width).alias("inputs"),
        F.slice("labels", -label_width, label_width).alias("labels"),
    )

"""Time-to-failure labels for devices that report regularly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.joins import join_dimension


def find_failed_devices(
    df: DataFrame, device_col: str, date_col: str, is_failure: Column
) -> DataFrame:
    """Return one row per device that ever failed, with its latest report date as ``end_date``."""
    devices_df = df.groupBy(device_col).agg(
        F.max(date_col).alias("end_date"), F.bool_or(is_failure).alias("_failed")
    )
    return devices_df.filter("_failed").drop("_failed")


def remaining_life(
    df: DataFrame, device_col: str, date_col: str, is_failure: Column
) -> DataFrame:
    """Return all reports for devices that ever failed, with ``end_date`` and the days remaining as ``useful_life``.

    Uses an aggregation and a join instead of a window function, which avoids sorting each device's
    reports and moving them into a single task.
    """
    cohort_df = join_dimension(
        df,
        find_failed_devices(df, device_col, date_col, is_failure),
        device_col,
        "inner",
    )
    return cohort_df.withColumn("useful_life", F.datediff("end_date", date_col))

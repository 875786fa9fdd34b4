"""Parsing, labelling and profiling of daily drive reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.values import read_number
from sensorloom.operators.columns import parse_columns
from sensorloom.operators.joins import join_dimension
from sensorloom.operators.lifetimes import remaining_life
from sensorloom.operators.profiling import (
    CELL_COL,
    unpivot_columns,
    aggregate_per_column,
)
from sensorloom.sources.csv_files import read_csv_by_name

DRIVE_DAY_KEY = ["serial_number", "date"]
ID_COLUMNS = ("date", "serial_number", "model")


def is_failure() -> Column:
    """Return a predicate matching parsed reports that record a drive failure."""
    return F.col("failure") == 1


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all report CSV files under ``path`` as string columns. SMART columns may vary between files."""
    return read_csv_by_name(spark, path, [*ID_COLUMNS, "failure"])


def get_measure_columns(raw_df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in the raw reports, in schema order."""
    return [name for name in raw_df.columns if name not in ID_COLUMNS]


def parse_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse the given string columns as doubles, raising an error if any column is missing."""
    return parse_columns(df, dict.fromkeys(measures, "double"))


def parse_reports(
    raw_df: DataFrame, measures: Sequence[str] = ("failure",)
) -> DataFrame:
    """Parse ``date`` and ``measures``, dropping rows without a valid date, including header rows."""
    return parse_measures(
        parse_columns(raw_df, {"date": "date"}).dropna(subset="date"), measures
    )


def label_reports(reports_df: DataFrame) -> DataFrame:
    """Return all reports for failed drives, with ``end_date`` and ``useful_life`` (remaining life in days)."""
    return remaining_life(reports_df, "serial_number", "date", is_failure())


def summarize_fleet(reports_df: DataFrame) -> DataFrame:
    """Return one row with the date range and exact counts of reports, drives, failed drives and models."""
    # Pre-aggregate by drive so the three distinct counts do not expand every report into three rows.
    drive_stats_df = reports_df.groupBy("serial_number", "model").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("reports"),
        F.bool_or(is_failure()).alias("failed"),
    )
    return drive_stats_df.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        F.count_distinct("serial_number").alias("drives"),
        F.count_distinct(F.when(F.col("failed"), F.col("serial_number"))).alias(
            "failed_drives"
        ),
        F.count_distinct("model").alias("models"),
    )


def count_failures(reports_df: DataFrame) -> DataFrame:
    """Count failures per failed drive, to detect repeated failures or reports after a failure."""
    failure_date = F.when(is_failure(), F.col("date"))
    drive_stats_df = reports_df.groupBy("serial_number").agg(
        F.count("*").alias("reports"),
        F.sum("failure").alias("failures"),
        F.count_distinct(failure_date).alias("failure_days"),
        F.min(failure_date).alias("first_failure"),
        F.max("date").alias("end_date"),
    )
    return drive_stats_df.filter(F.col("failure_days") > 0)


def profile_measures(raw_df: DataFrame) -> DataFrame:
    """Compute the missing count, unparseable count and value range of each measure.

    A measure is ``usable`` if it has a numeric value in every report of every failed drive.
    """
    reports_df = parse_reports(raw_df, measures=())
    measures = get_measure_columns(raw_df)
    failed_drives_df = (
        reports_df.filter(read_number("failure") == 1)
        .select("serial_number", F.lit(True).alias("failed"))
        .distinct()
    )
    unpivoted_df = unpivot_columns(
        join_dimension(reports_df, failed_drives_df, "serial_number").select(
            *measures, "failed"
        ),
        measures,
    )
    parsed_value = F.col("number")
    profile_df = aggregate_per_column(
        unpivoted_df.withColumn("number", read_number(CELL_COL)),
        measures,
        F.count("*").alias("reports"),
        (F.count("*") - F.count(CELL_COL)).alias("missing"),
        (F.count(CELL_COL) - F.count(parsed_value)).alias("unreadable"),
        F.count_if(parsed_value.isNull() & F.col("failed")).alias("failed_drive_nulls"),
        F.min(parsed_value).alias("min_value"),
        F.max(parsed_value).alias("max_value"),
    )
    count_columns = ["reports", "missing", "unreadable", "failed_drive_nulls"]
    is_usable = (F.col("failed_drive_nulls") == 0).alias("usable")
    return profile_df.fillna(0, count_columns).select(
        "column_name", *count_columns, is_usable, "min_value", "max_value"
    )

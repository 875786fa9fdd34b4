"""Entry points that run the demand jobs on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.series import STEP_COL
from sensorloom.operators.splits import TEST
from sensorloom.plans.demand import etl, history, monitoring
from sensorloom.plans.demand.features import (
    FeatureEncoding,
    FeatureLookups,
    add_features,
    explode_zip_members,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.scratch import new_scratch_path
from sensorloom.sources.tables import load_table
from sensorloom.sources.versions import publish_version
from sensorloom.streaming.feeds import Feed


def _load_raw_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips_hourly")


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_dense_series(
        history.compute_hourly_totals(_load_raw_demand(spark, data_dir))
    )


def _create_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.of_table(spark, data_dir, "stream_records")


def _load_history_context(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLookups, FeatureEncoding]:
    demand = history.parse_demand(load_table(spark, data_dir, "trips_hourly"))
    context = run_concurrently(
        spark,
        lambda: FeatureLookups.from_tables(spark, data_dir),
        lambda: FeatureEncoding.fit(demand),
    )
    return demand, *context


def demand_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per hour and zip, and add landmark counts, weather and the zip index."""
    return etl.build_demand_table(
        spark, data_dir, new_scratch_path(spark, "demand-table")
    )


def demand_first_rows(
    spark: SparkSession, data_dir: str, count: int = 901
) -> DataFrame:
    """Return the earliest ``count`` hourly demand rows."""
    return history.get_earliest_rows(_load_raw_demand(spark, data_dir), count)


def demand_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense hourly series of trips for each zip."""
    return _load_series(spark, data_dir).drop(STEP_COL)


def demand_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each zip's total trips by hour of day."""
    return history.compute_daily_profiles(_load_raw_demand(spark, data_dir))


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dense series chronologically into training, validation and test sets."""
    return history.split_by_time(
        _load_series(spark, data_dir).drop(STEP_COL, "is_filled")
    )


def demand_forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples with 720 hours as inputs and the next 24 hours as labels."""
    return history.build_forecast_examples(_load_series(spark, data_dir))


def zip_lookup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip lookup with multi-zip entries exploded into one row per member."""
    demand = history.parse_demand(_load_raw_demand(spark, data_dir))
    return explode_zip_members(
        etl.build_zip_lookup(demand, new_scratch_path(spark, "zip-lookup"))
    )


def demand_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 75-element feature vector for each complete hourly row."""
    names_path = f"{new_scratch_path(spark, 'matrix')}/feature_names.json"
    return etl.build_model_matrix(
        add_features(*_load_history_context(spark, data_dir)), names_path
    )

"""Station, landmark and incident queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.aggregates import compute_value_frequencies
from sensorloom.operators.filters import find_rows_with_nulls
from sensorloom.operators.nearest import COORDINATE_COLUMNS
from sensorloom.operators.profiling import distinct_counts
from sensorloom.operators.splits import DEFAULT_SEED, sample_rows
from sensorloom.plans.places.crimes import clean_incidents
from sensorloom.plans.places.geocoding import (
    ADDRESS_LEVELS,
    geocode,
    build_geocoding_batches,
)
from sensorloom.plans.places.landmarks import build_landmark_counts
from sensorloom.plans.places.stations import load_geocoded_stations, find_name_conflicts
from sensorloom.sources.scratch import new_scratch_path
from sensorloom.sources.tables import load_table


def station_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station with its ZIP code and administrative areas."""
    return load_geocoded_stations(spark, data_dir)


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station IDs that appear under multiple names."""
    return find_name_conflicts(load_table(spark, data_dir, "station_lists"))


def station_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station, null and distinct value counts for each address level."""
    profile = distinct_counts(station_geocode(spark, data_dir), ADDRESS_LEVELS)
    return profile.toDF("level", "stations", "null_stations", "distinct_values")


def station_address_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with incomplete addresses and their missing levels, for manual correction."""
    incomplete = find_rows_with_nulls(station_geocode(spark, data_dir), ADDRESS_LEVELS)
    return incomplete.select("id", "name", *COORDINATE_COLUMNS, "point_id", "missing")


def station_sample(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of geocoded stations for spot checks."""
    return sample_rows(
        station_geocode(spark, data_dir).select("id", "name", "city", "zip_code"),
        ["id"],
        count,
        seed,
    )


def landmark_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landmarks per ZIP code."""
    return build_landmark_counts(
        spark, data_dir, new_scratch_path(spark, "landmark-counts")
    )


def crime_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned incidents with their ZIP code and administrative areas."""
    incidents = clean_incidents(load_table(spark, data_dir, "crimes")).select(
        "id", "primary_type", "year", *COORDINATE_COLUMNS
    )
    return geocode(incidents, load_table(spark, data_dir, "address_points")).drop(
        *COORDINATE_COLUMNS
    )


def crime_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of cleaned incidents by type."""
    return compute_value_frequencies(
        clean_incidents(load_table(spark, data_dir, "crimes")),
        "primary_type",
        "incidents",
    )


def crime_coordinate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates of incidents with no null columns, batched for a geocoding service."""
    return build_geocoding_batches(
        load_table(spark, data_dir, "crimes").dropna(), "incidents"
    )

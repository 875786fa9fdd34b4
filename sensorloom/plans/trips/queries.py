"""Entry points for the trip jobs, which run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.profiling import estimate_distinct_counts
from sensorloom.plans.places.landmarks import compute_landmarks_per_zip
from sensorloom.plans.places.stations import load_geocoded_stations
from sensorloom.plans.trips.enrichment import audit_joins, enrich_trips
from sensorloom.plans.trips.files import deduplicate_trips, summarize_header_layouts
from sensorloom.plans.trips.live_counts import count_trips_live, publish_closed_hours
from sensorloom.session import run_concurrently
from sensorloom.sources.scratch import materialize, new_scratch_path
from sensorloom.sources.tables import load_table
from sensorloom.streaming.feeds import Feed

_ID_AND_NAME_COLUMNS = (
    "trip_id",
    "bikeid",
    "from_station_id",
    "from_station_name",
    "to_station_id",
    "to_station_name",
)


def trip_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct header layouts across the trip files."""
    return summarize_header_layouts(load_table(spark, data_dir, "trips"))


def trip_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, keeping the first record of each."""
    return deduplicate_trips(load_table(spark, data_dir, "trips"))


def trip_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the ID and name columns, as a cheap profile of a very large table."""
    return estimate_distinct_counts(
        load_table(spark, data_dir, "trips"), _ID_AND_NAME_COLUMNS
    )


def trip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with its stations, zip codes, landmarks and weather."""
    stations, landmarks = run_concurrently(
        spark,
        lambda: load_geocoded_stations(spark, data_dir),
        lambda: materialize(compute_landmarks_per_zip(spark, data_dir)),
    )
    trips, weather = (
        load_table(spark, data_dir, name) for name in ("trips", "weather_hourly")
    )
    return enrich_trips(trips, stations, landmarks, weather)


def trip_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source file, how many trips reach the demand table and why the rest are dropped."""
    trips, station_lists, weather = (
        load_table(spark, data_dir, name)
        for name in ("trips", "station_lists", "weather_hourly")
    )
    return audit_joins(
        trips, station_lists, load_geocoded_stations(spark, data_dir), weather
    )


def trip_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole trip table and return the trip counts per hour and zip."""
    return count_trips_live(
        spark,
        Feed.of_table(spark, data_dir, "trips"),
        data_dir,
        new_scratch_path(spark, "counts"),
    )


def trip_stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole trip table and return each station's counts for closed hourly windows."""
    return publish_closed_hours(
        spark,
        Feed.of_table(spark, data_dir, "trips"),
        new_scratch_path(spark, "closed-hours"),
    )

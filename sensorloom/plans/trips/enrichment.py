"""Enrich trips with station, landmark and weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import floor_hour
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.schemas import WEATHER_VALUES

_JOIN_OUTCOMES = ("no_start", "no_station", "no_zip", "no_weather", "kept")


def enrich_trips(
    trips: DataFrame, stations: DataFrame, landmarks: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each trip to the canonical name and zip of both stations, and to the landmarks and weather at departure."""
    df = trips.withColumn("start_hour", floor_hour("start_time"))
    for prefix in ("from", "to"):
        station_dim = stations.select("id", "name", "zip_code").toDF(
            f"{prefix}_station_id", f"{prefix}_name", f"{prefix}_zip"
        )
        df = join_dimension(df, station_dim, f"{prefix}_station_id")
    df = join_dimension(
        join_dimension(df, landmarks, {"from_zip": "zip_code"}),
        weather,
        {"start_hour": "time"},
    )
    station_cols = [
        f"{prefix}_{field}"
        for prefix in ("from", "to")
        for field in ("station_id", "name", "zip")
    ]
    return df.select(
        "trip_id", "start_hour", *station_cols, "landmarks", *WEATHER_VALUES
    ).fillna({"landmarks": 0})


def count_by_hour_and_zip(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count ``trips`` per departure hour (``start_time``) and ``zip``, excluding trips that lack either."""
    departures = trips.select(
        floor_hour("start_time").alias("start_time"), "from_station_id"
    ).dropna()
    station_zips = stations.select("id", F.col("zip_code").alias("zip")).dropna()
    joined_df = join_dimension(
        departures, station_zips, {"from_station_id": "id"}, "inner"
    )
    return joined_df.groupBy("start_time", "zip").agg(F.count("*").alias("trips"))


def audit_joins(
    trips: DataFrame, station_lists: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count, per source file, the trips that reach the demand table and those dropped at each step.

    ``raw_join_rows`` is the row count of a join with the station lists before deduplication. It is summed
    from each station's listing count, so the join fan-out is never materialized.
    """
    listing_counts = station_lists.groupBy("id").agg(F.count("*").alias("listings"))
    station_dim = listing_counts.join(
        stations.select("id", F.col("zip_code").isNotNull().alias("has_zip")),
        "id",
        "left",
    )
    weather_hours = weather.select("time", F.lit(True).alias("has_weather"))

    joined_df = join_dimension(
        trips.withColumn("time", floor_hour("start_time")), weather_hours, "time"
    )
    trip_counts = joined_df.groupBy(
        "source_file",
        "from_station_id",
        F.col("time").isNotNull().alias("has_start"),
        "has_weather",
    ).count()
    outcome = (
        F.when(~F.col("has_start"), "no_start")
        .when(F.col("has_zip").isNull(), "no_station")
        .when(~F.col("has_zip"), "no_zip")
        .when(F.col("has_weather").isNull(), "no_weather")
        .otherwise("kept")
    )
    count = F.col("count")
    return (
        join_dimension(trip_counts, station_dim, {"from_station_id": "id"})
        .groupBy("source_file")
        .agg(
            F.sum(count).alias("trip_rows"),
            *(
                F.sum(F.when(outcome == name, count)).alias(name)
                for name in _JOIN_OUTCOMES
            ),
            F.sum(count * F.col("listings")).alias("raw_join_rows"),
        )
        .fillna(0)
    )

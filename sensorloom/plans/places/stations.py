"""Build one row per station from periodic snapshots, handling renames and relocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import cast_columns, round_columns
from sensorloom.operators.joins import apply_overrides
from sensorloom.operators.nearest import COORDINATE_COLUMNS
from sensorloom.plans.places.fixes import STATION_OVERRIDES, STATION_ZIP_OVERRIDES
from sensorloom.plans.places.geocoding import geocode
from sensorloom.sources.csv_files import read_csv_by_name, write_csv
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import blanks_to_null, load_table

STATION_LIST_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
}


def read_station_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read station lists from CSV, matching columns by name. File names must sort chronologically."""
    raw_df = read_csv_by_name(spark, path, list(STATION_LIST_COLUMNS), provenance=True)
    return blanks_to_null(
        cast_columns(
            raw_df.select(*STATION_LIST_COLUMNS, "source_file", "line_no"),
            STATION_LIST_COLUMNS,
        )
    )


def clean_listings(station_lists: DataFrame) -> DataFrame:
    """Drop listings with a missing ID, name or coordinate, and round coordinates to six decimals to remove noise."""
    return round_columns(
        station_lists.dropna(subset=list(STATION_LIST_COLUMNS)), COORDINATE_COLUMNS, 6
    )


def deduplicate_stations(
    station_lists: DataFrame, fixes: DataFrame | None = None
) -> DataFrame:
    """Resolve each station ID to one name and position, then apply manual overrides.

    An ID with multiple names and multiple positions is treated as relocated and uses its latest listing.
    Other IDs keep their first position and most frequent name, with ties going to the name that sorts last.
    """
    listing = F.struct("source_file", "line_no", "name", *COORDINATE_COLUMNS)
    per_name = (
        clean_listings(station_lists)
        .groupBy("id", "name")
        .agg(
            F.count("*").alias("listings"),
            F.min(listing).alias("first"),
            F.max(listing).alias("last"),
            F.min(F.struct(*COORDINATE_COLUMNS)).alias("least_position"),
            F.max(F.struct(*COORDINATE_COLUMNS)).alias("greatest_position"),
        )
    )
    per_id = per_name.groupBy("id").agg(
        F.max(F.struct("listings", "name"))["name"].alias("usual_name"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (
            (F.count("*") > 1) & (F.min("least_position") != F.max("greatest_position"))
        ).alias("relocated"),
    )
    canonical = F.when(F.col("relocated"), F.col("last")).otherwise(
        F.col("first").withField("name", F.col("usual_name"))
    )
    stations = per_id.select(
        "id",
        *(canonical[name].alias(name) for name in ("name", *COORDINATE_COLUMNS)),
        F.col("relocated").cast("int").alias("is_relocated"),
    )
    return apply_overrides(stations, fixes, "id")


def find_name_conflicts(station_lists: DataFrame) -> DataFrame:
    """Find IDs listed under multiple names and classify each as renamed or relocated."""
    listings = clean_listings(station_lists)
    names = listings.groupBy("id").agg(
        F.sort_array(F.collect_set("name")).alias("names")
    )
    counts = listings.groupBy("id").agg(
        F.count_distinct(*COORDINATE_COLUMNS).alias("positions"),
        F.count("*").alias("listings"),
    )
    conflicts = names.filter(F.size("names") > 1).join(counts, "id")
    return conflicts.withColumn(
        "kind", F.when(F.col("positions") > 1, "relocated").otherwise("renamed")
    )


def check_one_name_per_id(stations: DataFrame) -> None:
    """Raise ``ValueError`` if an ID has multiple names, which would duplicate its trips in a join."""
    conflict = (
        stations.groupBy("id")
        .agg((F.min("name") != F.max("name")).alias("doubled"))
        .filter("doubled")
        .first()
    )
    if conflict:
        raise ValueError(f"Station {conflict.id} is left with several names")


def geocode_stations(
    stations: DataFrame,
    address_points: DataFrame,
    zip_overrides: DataFrame | None = None,
) -> DataFrame:
    """Reverse geocode each station, then apply manual ZIP code overrides."""
    return apply_overrides(geocode(stations, address_points), zip_overrides, "id")


def load_geocoded_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and geocode the stations in ``data_dir``, materializing them so joins have size statistics."""
    station_lists, address_points = (
        load_table(spark, data_dir, name)
        for name in ("station_lists", "address_points")
    )
    stations = materialize(
        deduplicate_stations(
            station_lists, STATION_OVERRIDES.for_tables(spark, data_dir)
        )
    )
    return materialize(
        geocode_stations(
            stations, address_points, STATION_ZIP_OVERRIDES.for_tables(spark, data_dir)
        )
    )


def build_station_master(
    spark: SparkSession, lists: str, output: str, fixes: str | None = None
) -> DataFrame:
    """Merge a directory of station lists into one deduplicated CSV table, ordered by ID."""
    stations = materialize(
        deduplicate_stations(
            read_station_lists(spark, lists), STATION_OVERRIDES.load(spark, fixes)
        )
    )
    check_one_name_per_id(stations)
    write_csv(stations.orderBy("id"), output)
    return stations

"""Pipeline from raw CSV files to the hourly demand table. Each stage reads the output of earlier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.demand.etl import DEMAND_TABLE_COLUMNS, compute_demand_table
from sensorloom.plans.demand.features import FeatureLookups
from sensorloom.plans.places.fixes import LANDMARK_ZIP_OVERRIDES, STATION_ZIP_OVERRIDES
from sensorloom.plans.places.landmarks import count_landmarks, read_landmark_files
from sensorloom.plans.places.stations import (
    STATION_LIST_COLUMNS,
    build_station_master,
    geocode_stations,
)
from sensorloom.plans.places.weather import read_weather_exports
from sensorloom.plans.trips.files import conform_trip_files
from sensorloom.session import run_concurrently
from sensorloom.sources.csv_files import (
    export_csv,
    read_exported_csv,
    read_typed_csv,
    write_csv,
)
from sensorloom.sources.schemas import TABLES, to_ddl
from sensorloom.sources.tables import blanks_to_null
from sensorloom.sources.versions import publish_version, version_path


def build_demand_table_from_files(
    spark: SparkSession,
    trip_files: str,
    station_files: str,
    landmark_files: str,
    weather_files: str,
    address_points: str,
    output: str,
    station_fixes: str | None = None,
    station_zip_fixes: str | None = None,
    landmark_zip_fixes: str | None = None,
) -> DataFrame:
    """Union trip files, reconcile and geocode stations and landmarks, load weather, and count trips per hour and zip.

    ``address_points`` is a Parquet table, and each ``*_fixes`` argument is a folder of CSV files. All stages write
    CSV to one new version of ``output``, so reruns add no duplicates and an interrupted run leaves the previous
    version intact.
    """
    addresses = blanks_to_null(
        spark.read.schema(to_ddl(TABLES["address_points"])).parquet(address_points)
    )

    def run_stages(folder: str) -> None:
        def export_geocoded_stations() -> DataFrame:
            build_station_master(
                spark, station_files, f"{folder}/station_master", station_fixes
            )
            master = read_typed_csv(
                spark, f"{folder}/station_master", STATION_LIST_COLUMNS
            )
            geocoded = geocode_stations(
                master, addresses, STATION_ZIP_OVERRIDES.load(spark, station_zip_fixes)
            )
            return export_csv(geocoded, f"{folder}/stations")

        def export_landmark_counts() -> DataFrame:
            raw_landmarks = read_landmark_files(spark, landmark_files)
            overrides = LANDMARK_ZIP_OVERRIDES.load(spark, landmark_zip_fixes)
            return export_csv(
                count_landmarks(raw_landmarks, addresses, overrides),
                f"{folder}/landmark_counts",
            )

        trips, stations, landmarks, weather = run_concurrently(
            spark,
            lambda: conform_trip_files(spark, trip_files, f"{folder}/trips"),
            export_geocoded_stations,
            export_landmark_counts,
            lambda: export_csv(
                read_weather_exports(spark, weather_files), f"{folder}/weather"
            ),
        )
        write_csv(
            compute_demand_table(trips, stations, FeatureLookups(landmarks, weather)),
            f"{folder}/demand",
        )

    version = publish_version(spark, output, run_stages)
    return read_exported_csv(
        spark, f"{version_path(spark, output, version)}/demand", DEMAND_TABLE_COLUMNS
    )

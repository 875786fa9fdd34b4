"""Batch jobs that build the demand tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import union_by_name
from sensorloom.operators.encoding import build_category_index, one_hot_encode
from sensorloom.operators.joins import join_dimension
from sensorloom.plans.demand.features import (
    FEATURE_COLUMNS,
    MEASURE_COLUMNS,
    TIME_FEATURES,
    FeatureEncoding,
    MatrixLayout,
    FeatureLookups,
    add_features,
)
from sensorloom.plans.demand.history import read_demand_files, parse_demand
from sensorloom.plans.places.landmarks import read_landmark_counts
from sensorloom.plans.places.stations import load_geocoded_stations
from sensorloom.plans.places.weather import read_weather_exports
from sensorloom.plans.trips.enrichment import count_by_hour_and_zip
from sensorloom.session import run_concurrently
from sensorloom.sources import storage
from sensorloom.sources.catalog import append_to_table
from sensorloom.sources.csv_files import export_csv, write_csv
from sensorloom.sources.schemas import WEATHER_VALUES
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import load_table
from sensorloom.sources.versions import publish_version

DEMAND_TABLE_COLUMNS = {
    name: data_type
    for name, data_type in FEATURE_COLUMNS.items()
    if name not in TIME_FEATURES
}


def compute_demand_table(
    trips: DataFrame, stations: DataFrame, lookups: FeatureLookups
) -> DataFrame:
    """Count trips per hour and departure zip, and add landmark counts, weather and the zip index.

    Hours without a weather record are dropped.
    """
    # Aggregate before the enrichment joins, and materialize so that trips are scanned only once.
    counts = count_by_hour_and_zip(trips, stations)
    counts = materialize(
        join_dimension(counts, lookups.weather, {"start_time": "time"}, "left_semi")
    )
    zip_lookup = build_category_index(counts, "zip", "zip_index").rows
    return join_dimension(
        lookups.attach(counts).fillna({"landmarks": 0}), zip_lookup, "zip"
    ).select(*DEMAND_TABLE_COLUMNS)


def build_demand_table(
    spark: SparkSession, data_dir: str, output: str, zip_columns: int = 0
) -> DataFrame:
    """Count raw trips per hour and zip, add landmark counts, weather and the zip index, and write CSV.

    For tools that need one-hot encoding, the ``zip_columns`` busiest zips also get an ``is_<zip>`` column.
    """
    stations, lookups = run_concurrently(
        spark,
        lambda: load_geocoded_stations(spark, data_dir),
        lambda: FeatureLookups.from_tables(spark, data_dir),
    )
    demand = compute_demand_table(
        load_table(spark, data_dir, "trips"), stations, lookups
    )
    if zip_columns:
        demand = one_hot_encode(
            demand, "zip", MatrixLayout.fit(demand, zip_columns).zips
        )
    write_csv(demand, output)
    return demand


def load_demand_catalog(
    spark: SparkSession,
    data_dir: str,
    static_files: str,
    streamed_files: str,
    static_table: str,
    streamed_table: str,
) -> DataFrame:
    """Enrich two folders of hourly demand CSV files and append each, in time order, to its own catalog table.

    Returns the union of both tables, with a ``folder`` column identifying the source.
    """
    lookups = FeatureLookups.from_tables(spark, data_dir)

    def load_folder(source_name: str, path: str, table: str) -> DataFrame:
        demand = materialize(parse_demand(read_demand_files(spark, path)))
        enriched = lookups.attach(demand).fillna(0, list(MEASURE_COLUMNS))
        indexed = join_dimension(
            enriched, build_category_index(demand, "zip", "zip_index").rows, "zip"
        )
        append_to_table(indexed, table, order=["start_time", "zip"])
        return spark.table(table).select(F.lit(source_name).alias("folder"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: load_folder("static", static_files, static_table),
            lambda: load_folder("streamed", streamed_files, streamed_table),
        )
    )


def build_demand_features(
    spark: SparkSession,
    demand_files: str,
    weather_files: str,
    landmark_files: str,
    table: str,
    codings: str,
) -> DataFrame:
    """Build features from demand history CSV files and append them, in time order, to a catalog table.

    The zip lookup and the time origin are published under ``codings`` for the streaming jobs.
    """
    demand, landmarks, weather = run_concurrently(
        spark,
        lambda: materialize(parse_demand(read_demand_files(spark, demand_files))),
        lambda: read_landmark_counts(spark, landmark_files),
        lambda: read_weather_exports(spark, weather_files),
    )
    encoding = FeatureEncoding.fit(demand)
    publish_version(spark, codings, encoding.save)
    append_to_table(
        add_features(demand, FeatureLookups(landmarks, weather), encoding),
        table,
        order=["start_time", "zip"],
    )
    return spark.table(table)


def build_zip_lookup(demand: DataFrame, output: str) -> DataFrame:
    """Write each zip with its one-hot index and the one-hot vector length as CSV."""
    zip_lookup, vector_length = build_category_index(demand, "zip", "zip_index")
    return export_csv(
        zip_lookup.withColumn("code_length", F.lit(vector_length)), output
    )


def build_model_matrix(features: DataFrame, names_path: str) -> DataFrame:
    """Build a fixed-width ``features`` vector per complete row and write the feature names to ``names_path``."""
    complete_rows = features.fillna({"landmarks": 0}).dropna(
        subset=["start_time", "trips", *WEATHER_VALUES]
    )
    layout = MatrixLayout.fit(complete_rows)
    matrix = complete_rows.select(
        "start_time", "zip", layout.vector(complete_rows).alias("features")
    )
    storage.write_json(features.sparkSession, names_path, layout.names)
    return matrix

"""Landmark counts per ZIP code, used as a feature by all demand jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.joins import apply_overrides
from sensorloom.operators.nearest import COORDINATE_COLUMNS
from sensorloom.plans.places.fixes import LANDMARK_ZIP_OVERRIDES
from sensorloom.plans.places.geocoding import geocode
from sensorloom.sources.csv_files import export_csv, read_typed_csv
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import blanks_to_null, load_table

COUNT_COLUMNS = {"zip_code": "string", "landmarks": "bigint"}
_LANDMARK_COLUMNS = {
    "landmark_id": "bigint",
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
}


def count_landmarks(
    landmarks: DataFrame,
    address_points: DataFrame,
    zip_overrides: DataFrame | None = None,
) -> DataFrame:
    """Return the ``landmarks`` count for each ``zip_code`` with at least one landmark."""
    geocoded = apply_overrides(
        geocode(landmarks.select("landmark_id", *COORDINATE_COLUMNS), address_points),
        zip_overrides,
        "landmark_id",
    )
    return (
        geocoded.dropna(subset="zip_code")
        .groupBy("zip_code")
        .agg(F.count("*").alias("landmarks"))
    )


def compute_landmarks_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landmarks per ZIP code from the Parquet tables in ``data_dir``, applying manual overrides."""
    landmarks, address_points = (
        load_table(spark, data_dir, name) for name in ("landmarks", "address_points")
    )
    return count_landmarks(
        landmarks, address_points, LANDMARK_ZIP_OVERRIDES.for_tables(spark, data_dir)
    )


def make_landmark_counts_loader(
    spark: SparkSession, data_dir: str
) -> Callable[[], DataFrame]:
    """Return a loader that materializes the counts on first call. The cached result outlives the calling batch."""
    return cache(
        partial(
            copy_context().run,
            lambda: materialize(compute_landmarks_per_zip(spark, data_dir)),
        )
    )


def read_landmark_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landmark IDs and coordinates from a CSV directory, matching columns by name."""
    return blanks_to_null(read_typed_csv(spark, path, _LANDMARK_COLUMNS))


def build_landmark_counts(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Count landmarks per ZIP code and write the counts as CSV for the demand jobs."""
    return export_csv(compute_landmarks_per_zip(spark, data_dir), output)


def read_landmark_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read landmark counts from CSV, keeping ZIP codes as strings to preserve leading zeros."""
    return read_typed_csv(spark, path, COUNT_COLUMNS)

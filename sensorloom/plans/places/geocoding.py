"""Reverse geocoding via a join with an address table, avoiding one web request per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.geo import coordinate_key
from sensorloom.functions.values import floor_divide
from sensorloom.operators.nearest import COORDINATE_COLUMNS, join_nearest_site
from sensorloom.operators.ordering import number_rows

ADDRESS_LEVELS = ("neighbourhood", "suburb", "city", "county", "zip_code")
SEARCH_RADIUS_M = 500.0


def geocode(
    df: DataFrame, address_points: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Add the ``point_id`` and address levels of the nearest address within ``radius_m``.

    Levels missing from the nearest address stay null; they are never filled from a more distant one.
    """
    addresses = address_points.select(
        "point_id", *COORDINATE_COLUMNS, "address.*"
    ).withColumnRenamed("postcode", "zip_code")
    return join_nearest_site(df, addresses, "point_id", radius_m).select(
        *df.columns, "point_id", *ADDRESS_LEVELS
    )


def build_geocoding_batches(
    df: DataFrame, count_col: str, batch_size: int = 10_000
) -> DataFrame:
    """Count rows per coordinate key and assign the keys to fixed-size batches for an external geocoding service."""
    key_counts = df.groupBy(
        coordinate_key(*COORDINATE_COLUMNS).alias("coordinate_key")
    ).agg(F.count("*").alias(count_col))
    numbered = number_rows(key_counts, ["coordinate_key"], "chunk").rows
    return numbered.withColumn("chunk", floor_divide("chunk", batch_size))

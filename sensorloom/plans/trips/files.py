"""Read and validate quarterly trip files, whose header names drift while the column order stays fixed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.values import finite_or_null, read_number_with_separators
from sensorloom.operators.aggregates import first_per_key
from sensorloom.operators.columns import cast_columns
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.csv_files import (
    SOURCE_FILE,
    source_file_from_path,
    read_csv_by_position,
    read_headers,
    read_exported_csv,
    source_file,
    write_csv,
)
from sensorloom.sources.schemas import TRIP_COLUMNS
from sensorloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_TRIP_DEDUP_ORDER = (
    SOURCE_FILE,
    "start_time",
    "end_time",
    "bikeid",
    "from_station_id",
    "to_station_id",
)


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all trip files under a folder as typed rows with ``source_file``. Each file must have twelve columns."""
    typed_df = cast_columns(
        read_csv_by_position(spark, folder, list(TRIP_COLUMNS)), TRIP_COLUMNS
    )
    return typed_df.withColumns(
        {
            "tripduration": read_number_with_separators("tripduration"),
            "birthyear": finite_or_null("birthyear"),
        }
    )


def conform_trip_files(spark: SparkSession, trip_files: str, output: str) -> DataFrame:
    """Rewrite trip files as CSV with the standard header, and verify that input and output row counts match."""
    metrics = Observation()
    write_csv(
        read_trip_files(spark, trip_files).observe(
            metrics, F.count("*").alias("trips")
        ),
        output,
        [SOURCE_FILE],
    )
    output_df = read_exported_csv(
        spark,
        output,
        {**TRIP_COLUMNS, "tripduration": "double"},
        source_file(spark, output),
    )
    if (output_count := output_df.count()) != metrics.get["trips"]:
        raise RuntimeError(
            f"The files hold {metrics.get['trips']} trips, but {output_count} were written"
        )
    log.info("Stacked %d trips", output_count)
    return output_df


def check_trip_headers(spark: SparkSession, trip_files: str) -> DataFrame:
    """Report each file's layout, how many files share it and whether it can be unioned, reading only headers."""
    names = F.col("column_names")
    expected = F.lit(list(TRIP_COLUMNS))
    headers = read_headers(spark, trip_files).select(
        source_file_from_path(F.col("path")), F.col("names").alias("column_names")
    )
    files = materialize(headers.distinct())
    layouts = files.groupBy(names).agg(
        F.count("*").alias("layout_files"), F.min(SOURCE_FILE).alias("first_file")
    )
    checks = {
        "stackable": F.size(names) == F.size(expected),
        "is_standard": names == expected,
    }
    return join_dimension(files, layouts, "column_names").withColumns(checks)


def summarize_header_layouts(trips: DataFrame) -> DataFrame:
    """Return usage statistics and the number of non-standard column names for each distinct ``source_header``."""
    counts_by_file = trips.groupBy("source_header", SOURCE_FILE).count()
    layouts = counts_by_file.groupBy("source_header").agg(
        F.count("*").alias("files"),
        F.min(SOURCE_FILE).alias("first_file"),
        F.sum("count").alias("trip_rows"),
    )
    names = F.split("source_header", ",")
    renamed = F.filter(
        F.lit(list(TRIP_COLUMNS)),
        lambda expected, i: ~F.get(names, i).eqNullSafe(expected),
    )
    usage_cols = ["files", "first_file", "trip_rows"]
    return layouts.select(
        "source_header",
        names.alias("column_names"),
        *usage_cols,
        F.size(renamed).alias("renamed"),
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each trip's first record and total record count, dropping duplicates and later corrections."""
    records = trips.select("trip_id", *_TRIP_DEDUP_ORDER)
    return first_per_key(
        records, ["trip_id"], _TRIP_DEDUP_ORDER, F.count("*").alias("filings")
    )

"""Batch jobs that build the motion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import (
    parse_columns,
    union_by_name,
    with_columns_evaluated_once,
)
from sensorloom.operators.filters import drop_header_rows
from sensorloom.plans.motion.readings import assemble_readings
from sensorloom.session import run_concurrently, get_shuffle_partitions
from sensorloom.sources.catalog import append_to_table
from sensorloom.sources.csv_files import (
    csv_reader,
    export_csv,
    read_csv_by_name,
    source_file,
)
from sensorloom.sources.schemas import SENSORS, TABLES, to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import blanks_to_null

_SENSOR_FILE_COLUMNS = {"row_index": "bigint", **dict.fromkeys(SENSORS, "double")}
_NON_NUMERIC_COLUMNS = {"test_type": "string", "time_series_data": "timestamp_ntz"}


def read_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files recursively, mapping the row index and twelve sensors by position and adding ``source_path``."""
    raw_df = csv_reader(spark).schema(to_ddl(_SENSOR_FILE_COLUMNS)).csv(folder)
    return blanks_to_null(
        with_columns_evaluated_once(raw_df, source_path=source_file(spark, folder))
    )


def assemble_sensor_files(
    spark: SparkSession, sensor_files: str, subjects: str, output: str
) -> DataFrame:
    """Join the per-subject sensor files with the subjects Parquet table and export a single CSV table."""
    subjects_df = blanks_to_null(
        spark.read.schema(to_ddl(TABLES["subjects"])).parquet(subjects)
    )
    # Coalesce to avoid a task for every few small files, and materialize to avoid rereading them on each numbering pass.
    readings_df = materialize(
        read_sensor_files(spark, sensor_files).coalesce(get_shuffle_partitions(spark))
    )
    return export_csv(assemble_readings(readings_df, subjects_df), output)


def load_motion_catalog(
    spark: SparkSession,
    static_files: str,
    streamed_files: str,
    static_table: str,
    streamed_table: str,
) -> DataFrame:
    """Parse two directories of assembled motion CSV files and append each to its own catalog table.

    Returns the union of both tables, with a ``folder`` column identifying the source.
    """

    def load_source(source_name: str, path: str, table: str) -> DataFrame:
        raw_df = drop_header_rows(
            read_csv_by_name(spark, path, list(_NON_NUMERIC_COLUMNS)), "test_type"
        )
        append_to_table(
            parse_columns(
                raw_df,
                {**dict.fromkeys(raw_df.columns, "double"), **_NON_NUMERIC_COLUMNS},
            ),
            table,
        )
        return spark.table(table).select(F.lit(source_name).alias("folder"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: load_source("static", static_files, static_table),
            lambda: load_source("streamed", streamed_files, streamed_table),
        )
    )

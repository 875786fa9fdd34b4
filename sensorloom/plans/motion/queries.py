"""Entry points for running the motion jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.encoding import RangeScaler, fit_classes
from sensorloom.operators.joins import join_dimension
from sensorloom.operators.profiling import null_counts
from sensorloom.plans.motion import live, readings, retraining
from sensorloom.plans.motion.readings import (
    READING_KEY,
    is_training_trial,
    number_readings,
    filter_trial_rows,
)
from sensorloom.session import run_concurrently
from sensorloom.sources import storage
from sensorloom.sources.schemas import SENSORS
from sensorloom.sources.scratch import new_scratch_path
from sensorloom.sources.tables import load_table, read_raw_table, table_path
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.records import MOTION_SCHEMA, decode_unique_valid_records


def _load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "motion_readings")


def _create_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.of_table(spark, data_dir, "stream_records")


def motion_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sensor file for duplicates, index gaps and null readings."""
    return readings.audit_files(_load_raw_readings(spark, data_dir))


def motion_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values per column of the assembled readings, as a quality check before training."""
    return null_counts(
        readings.assemble_readings(
            _load_raw_readings(spark, data_dir), load_table(spark, data_dir, "subjects")
        )
    )


def motion_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and null count of each vector magnitude per activity."""
    return readings.compute_activity_statistics(_load_raw_readings(spark, data_dir))


def motion_series_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's acceleration time series for one sitting and one downstairs trial."""
    return readings.extract_acceleration_curves(
        read_raw_table(spark, data_dir, "motion_readings")
    )


def motion_stream_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return the landed motion readings."""
    landing_path = new_scratch_path(spark, "landing")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return live.land_motion_readings(
        spark, _create_feed(spark, data_dir), landing_path, quarantine_path
    )

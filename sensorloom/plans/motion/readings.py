"""Transformations for sensor readings and the metadata parsed from their file paths."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import tick_to_timestamp
from sensorloom.functions.values import any_of
from sensorloom.functions.vectors import magnitude
from sensorloom.operators.aggregates import summarize_measures
from sensorloom.operators.columns import round_columns
from sensorloom.operators.joins import join_dimension
from sensorloom.operators.ordering import counter_block, with_preceding_aggregates
from sensorloom.operators.series import STEP_COL
from sensorloom.sources.schemas import SENSOR_VECTORS, SENSORS
from sensorloom.sources.tables import blanks_to_null

# Downstairs, upstairs, walking, jogging, sitting and standing.
ACTIVITIES = ("dws", "ups", "wlk", "jog", "sit", "std")
TRAINING_TRIALS = range(1, 10)
HELD_OUT_TRIALS = range(11, 17)
TICKS_PER_SECOND = 50
# Recordings have no timestamps, so they all use this nominal start time.
RECORDING_START = datetime(2022, 1, 1)

READING_KEY = ["source_path", "tick_num"]
PATH_COLUMNS = ["test_type", "test_trial_number", "subject_id"]
SUBJECT_COLUMNS = ["weight", "height", "age", "gender"]

_TRIAL_FILE_PATTERN = (
    rf"\A(?:{'|'.join(ACTIVITIES)})_[0-9]{{1,2}}/sub_[0-9]{{1,18}}\.csv\z"
)


def is_trial_file() -> Column:
    """Return a predicate matching ``source_path`` values of the form ``<activity>_<trial>/sub_<subject>.csv``."""
    return F.col("source_path").rlike(_TRIAL_FILE_PATTERN)


def is_training_trial() -> Column:
    """Return a predicate matching readings from the long trials, used for training."""
    return F.col("test_trial_number").isin(*TRAINING_TRIALS)


def is_held_out_trial() -> Column:
    """Return a predicate matching readings from the short trials, held out for testing."""
    return F.col("test_trial_number").isin(*HELD_OUT_TRIALS)


def has_all_sensors() -> Column:
    """Return a predicate matching readings where all twelve sensor columns are non-null."""
    return F.expr(" AND ".join(f"{sensor} IS NOT NULL" for sensor in SENSORS))


def with_path_columns(df: DataFrame) -> DataFrame:
    """Add activity, trial and subject columns parsed from the trial file path."""
    path = F.col("source_path")
    trial = F.substring_index(F.substring_index(path, "/", 1), "_", -1)
    subject = F.substring_index(F.substring_index(path, "_", -1), ".", 1)
    values = [
        F.substring_index(path, "_", 1),
        trial.try_cast("int"),
        subject.try_cast("bigint"),
    ]
    return df.withColumns(dict(zip(PATH_COLUMNS, values)))


def filter_trial_rows(raw_df: DataFrame) -> DataFrame:
    """Filter to trial files and add the path columns. Keeps duplicates and requires no shuffle."""
    return with_path_columns(raw_df.filter(is_trial_file()))


def deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Filter to trial files, deduplicate by file and row index, and add the path columns."""
    return with_path_columns(
        raw_df.filter(is_trial_file()).dropDuplicates(["source_path", "row_index"])
    )


def number_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and number readings per file: ``tick_num`` counts all, ``step`` only those with no null sensors."""
    deduplicated_df = deduplicate_readings(raw_df).drop(*PATH_COLUMNS)
    counters = {"tick_num": F.lit(1), STEP_COL: has_all_sensors().cast("int")}
    numbered_df = with_preceding_aggregates(
        deduplicated_df,
        ["source_path"],
        ["row_index"],
        counter_block("row_index"),
        sums=counters,
    )
    return with_path_columns(numbered_df.drop("row_index"))


def with_time_columns(readings_df: DataFrame) -> DataFrame:
    """Add the seconds elapsed since the recording started and the nominal timestamp."""
    elapsed_seconds = F.col("tick_num") / TICKS_PER_SECOND
    nominal_timestamp = tick_to_timestamp("tick_num", TICKS_PER_SECOND, RECORDING_START)
    return readings_df.withColumns(
        {"time_since_start": elapsed_seconds, "time_series_data": nominal_timestamp}
    )


def with_magnitudes(readings_df: DataFrame) -> DataFrame:
    """Add the magnitude of each sensor vector, which is independent of phone orientation."""
    return readings_df.withColumns(
        {name: magnitude(components) for name, components in SENSOR_VECTORS.items()}
    )


def assemble_readings(raw_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Build a single table of all trials with labels, time columns, magnitudes and subject attributes."""
    readings_df = join_dimension(
        with_magnitudes(with_time_columns(number_readings(raw_df))),
        subjects_df,
        {"subject_id": "code"},
    )
    time_columns = ["time_since_start", "time_series_data"]
    return readings_df.select(
        *READING_KEY,
        *PATH_COLUMNS,
        *time_columns,
        *SENSORS,
        *SENSOR_VECTORS,
        *SUBJECT_COLUMNS,
    )


def audit_files(raw_df: DataFrame) -> DataFrame:
    """Audit each file for duplicates, index gaps and readings with null sensor values."""
    index_stats_df = raw_df.groupBy("source_path", "row_index").agg(
        F.count("*").alias("copies"), F.bool_and(has_all_sensors()).alias("complete")
    )
    file_stats_df = index_stats_df.groupBy("source_path").agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("readings"),
        (F.max("row_index") - F.min("row_index") - (F.count("*") - 1)).alias(
            "missing_indexes"
        ),
        F.count_if(~F.col("complete")).alias("null_readings"),
    )
    return file_stats_df.select(
        "source_path", is_trial_file().alias("is_trial"), *file_stats_df.columns[1:]
    )


def compute_activity_statistics(raw_df: DataFrame) -> DataFrame:
    """Compute the range, mean and null count of each vector magnitude per activity."""
    summary_df = summarize_measures(
        with_magnitudes(deduplicate_readings(raw_df)),
        ["test_type"],
        list(SENSOR_VECTORS),
    )
    return round_columns(summary_df, ["min_value", "max_value", "mean_value"], 5)


def extract_acceleration_curves(
    raw_df: DataFrame, activities: Sequence[str] = ("sit", "dws")
) -> DataFrame:
    """Return each subject's full acceleration time series for the first trial of each given activity.

    Expects untransformed readings so that the ``source_path`` filters can be pushed down to the scans.
    """
    path = F.col("source_path")
    candidates_df = filter_trial_rows(
        raw_df.filter(any_of(path.startswith(f"{name}_") for name in activities))
    )
    # Safe to collect: trial numbers have at most two digits, which bounds the number of folders.
    trial_folders = (
        candidates_df.select(
            "test_type", "test_trial_number", F.substring_index(path, "/", 1)
        )
        .distinct()
        .collect()
    )
    first_trial_by_activity = {
        activity: trial for activity, trial, _ in sorted(trial_folders, reverse=True)
    }
    is_first_trial = any_of(
        path.startswith(f"{folder}/")
        for activity, trial, folder in trial_folders
        if trial == first_trial_by_activity[activity]
    )
    curves_df = with_magnitudes(
        with_time_columns(
            number_readings(blanks_to_null(raw_df.filter(is_first_trial)))
        )
    )
    acceleration_columns = [*SENSOR_VECTORS["user_acceleration"], "user_acceleration"]
    return curves_df.select(
        *READING_KEY, *PATH_COLUMNS, "time_since_start", *acceleration_columns
    )

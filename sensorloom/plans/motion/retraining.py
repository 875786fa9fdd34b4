"""Retrain the activity model on streamed data from the landing zone."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import in_time_range
from sensorloom.models.training import DEFAULT_SHARDS, AveragedAdam
from sensorloom.operators.aggregates import first_per_key
from sensorloom.operators.ordering import number_within
from sensorloom.operators.series import STEP_COL
from sensorloom.operators.splits import DEFAULT_SEED
from sensorloom.plans.motion.activity_model import (
    NETWORK_BATCH,
    NETWORK_RATE,
    NETWORK_UNITS,
    classify_held_out,
    fit_activity_model,
    recurrent_learner,
)
from sensorloom.plans.motion.live import PHONE_KEY
from sensorloom.plans.motion.readings import has_all_sensors, with_time_columns
from sensorloom.plans.motion.windows import WINDOW_READINGS
from sensorloom.sources.intake import IngestionTable
from sensorloom.sources.schemas import SENSORS, to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import create_empty_df, load_table
from sensorloom.sources.versions import publish_dataset, version_path
from sensorloom.streaming.landing import LANDED_PAYLOAD_SCHEMA, parse_valid_payloads
from sensorloom.streaming.records import MOTION_SCHEMA

log = logging.getLogger(__name__)

# Default training range in nominal time (start exclusive, end inclusive).
TRAIN_AFTER = datetime(2022, 1, 1)
TRAIN_UNTIL = datetime(2022, 1, 2)

_RECORDING_KEY = ["source", "recording"]
_STORED_COLUMNS = {
    "source": "string",
    "recording": "string",
    "tick_num": "bigint",
    "time_series_data": "timestamp_ntz",
    "test_type": "string",
    **dict.fromkeys(SENSORS, "double"),
    "sequence_number": "bigint",
}
_EVALUATION_COLUMNS = {
    "source_path": "string",
    "end_tick": "bigint",
    "label": "string",
    "train_windows": "bigint",
    "prediction": "string",
}


def refresh_motion_training_set(
    spark: SparkSession,
    training_rows: str,
    landing: str,
    store: str,
    archive: str,
    after: datetime = TRAIN_AFTER,
    until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Append newly landed readings to the full dataset in ``store`` and publish those in ``(after, until]``.

    The first run seeds the full dataset from the rows the training job published to ``training_rows``.
    Landed readings keep the label from their payload and are deduplicated by recording and tick across
    runs, keeping the lowest sequence number. Row counts per label are published to ``<store>/labels``.
    """

    def load_history() -> DataFrame:
        history = with_time_columns(
            spark.read.parquet(version_path(spark, training_rows))
        )
        metadata_cols = {
            "source": F.lit("history"),
            "sequence_number": F.lit(None).cast("bigint"),
        }
        return (
            history.withColumns(metadata_cols)
            .withColumnRenamed("source_path", "recording")
            .select(*_STORED_COLUMNS)
        )

    def parse_landed(documents: DataFrame) -> DataFrame:
        metadata_cols = {
            "source": F.lit("landed"),
            "recording": F.concat_ws("/", *PHONE_KEY),
        }
        return (
            parse_valid_payloads(documents, MOTION_SCHEMA)
            .withColumns(metadata_cols)
            .select(*_STORED_COLUMNS)
        )

    ingestion_table = IngestionTable(
        spark, landing, f"{store}/full", archive, f"{store}/quarantine"
    )
    ingestion_table.seed(load_history)
    ingestion_table.take(LANDED_PAYLOAD_SCHEMA, parse_landed)

    all_readings = ingestion_table.rows(to_ddl(_STORED_COLUMNS))
    is_landed = F.col("source") == "landed"
    landed = first_per_key(
        all_readings.filter(is_landed),
        [*_RECORDING_KEY, "tick_num"],
        ["sequence_number"],
    )
    in_range = (
        all_readings.filter(~is_landed)
        .unionByName(landed)
        .filter(in_time_range("time_series_data", after, until))
    )
    training_set = publish_dataset(
        in_range.drop("sequence_number"), f"{store}/windowed"
    )
    ingestion_table.archive_taken()

    label_counts = publish_dataset(
        training_set.groupBy("test_type").agg(F.count("*").alias("rows")),
        f"{store}/labels",
    )
    num_labels, num_unlabelled = label_counts.agg(
        F.count("test_type"), F.sum(F.when(F.isnull("test_type"), F.col("rows")))
    ).first()
    log.info("Found %d labels; %d rows have none", num_labels, num_unlabelled or 0)
    return training_set


def _prepare_valid_readings(training_set: DataFrame) -> DataFrame:
    valid_readings = training_set.filter(has_all_sensors()).dropna(subset="test_type")
    return materialize(
        number_within(valid_readings, _RECORDING_KEY, "tick_num", STEP_COL)
    )


def retrain_activity_model(
    spark: SparkSession,
    data_dir: str,
    training_rows: str,
    landing: str,
    store: str,
    archive: str,
    models: str,
    after: datetime = TRAIN_AFTER,
    until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Refit the scaler, label encoder and classifier on refreshed data, publish them and classify the held-out trials."""
    training_set = refresh_motion_training_set(
        spark, training_rows, landing, store, archive, after, until
    )
    model = fit_activity_model(_prepare_valid_readings(training_set), _RECORDING_KEY)
    raw_readings = load_table(spark, data_dir, "motion_readings")
    return classify_held_out(raw_readings, model.publish(spark, models)).drop(
        "subject_id"
    )


def retrain_recurrent_activity_model(
    spark: SparkSession,
    data_dir: str,
    training_rows: str,
    landing: str,
    store: str,
    archive: str,
    models: str,
    after: datetime = TRAIN_AFTER,
    until: datetime = TRAIN_UNTIL,
    epochs: int = 1,
    shards: int = DEFAULT_SHARDS,
    batches_per_round: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the scaler, label encoder and a new network on refreshed data, publish them and classify the held-out trials.

    If there are no training windows, publish nothing and return an empty DataFrame.
    """
    training_set = refresh_motion_training_set(
        spark, training_rows, landing, store, archive, after, until
    )
    readings = _prepare_valid_readings(training_set)
    num_windows = readings.filter(F.col(STEP_COL) >= WINDOW_READINGS - 1).count()
    if not num_windows:
        return create_empty_df(spark, to_ddl(_EVALUATION_COLUMNS))
    optimizer = AveragedAdam(
        NETWORK_RATE, NETWORK_BATCH, seed, shards, batches_per_round
    )
    model = fit_activity_model(
        readings, _RECORDING_KEY, recurrent_learner(NETWORK_UNITS, epochs, optimizer)
    )
    predictions = classify_held_out(
        load_table(spark, data_dir, "motion_readings"), model.publish(spark, models)
    )
    return predictions.withColumn(
        "train_windows", F.lit(num_windows).cast("bigint")
    ).select(*_EVALUATION_COLUMNS)

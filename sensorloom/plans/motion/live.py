"""Streaming jobs for sensor readings: ingestion, windowing, classification and prediction delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.classifiers import classify
from sensorloom.operators.columns import union_by_name
from sensorloom.operators.encoding import RangeScaler
from sensorloom.operators.series import STEP_COL
from sensorloom.plans.motion.activity_model import ActivityModel
from sensorloom.plans.motion.windows import (
    WINDOW_READINGS,
    collected,
    padded_windows,
    sensor_tensors,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.json_files import read_json_folder
from sensorloom.sources.schemas import SENSORS, to_ddl
from sensorloom.streaming.buffers import RecordBuffers
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.landing import describe_landed_payloads, land_payloads
from sensorloom.streaming.records import MOTION_SCHEMA, consume_valid_records
from sensorloom.streaming.sinks import append_parquet, land_json, read_parquet_batches
from sensorloom.streaming.subscribers import Outbox

PHONE_KEY = ["subject_id", "test_trial_number"]
# Payload fields displayed alongside each landed document.
DISPLAY_FIELDS = {
    "subject_id": "subject_id",
    "test_trial_number": "test_trial_number",
    "tick_num": "tick_num",
    "attitude_roll": "attitude.roll",
}

_READING_COLUMNS = dict.fromkeys(("sequence_number", *PHONE_KEY, "tick_num"), "bigint")
_WINDOW_COLUMNS = {
    **_READING_COLUMNS,
    "accepted": "boolean",
    "collected": "int",
    "features": "array<array<double>>",
}
_PREDICTION_COLUMNS = {**_READING_COLUMNS, "collected": "int", "prediction": "string"}
_MESSAGE_COLUMNS = {"subject_id": "bigint", "prediction": "string"}


def land_motion_readings(
    spark: SparkSession, feed: Feed, landing: str, quarantine: str
) -> DataFrame:
    """Write each streamed reading's full payload to the landing zone exactly once, partitioned by arrival date."""
    return describe_landed_payloads(
        land_payloads(spark, feed, MOTION_SCHEMA, landing, quarantine), DISPLAY_FIELDS
    )


def _consume_buffered(
    spark: SparkSession,
    feed: Feed,
    quarantine: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_handler`` with each batch plus the previously buffered readings for its phones.

    The buffers hold unscaled readings, so they stay valid when a model with new scaling limits is published.
    """
    buffers = RecordBuffers(feed, PHONE_KEY, "tick_num", WINDOW_READINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffered_df = buffers.advance(
            batch_df.select(*_READING_COLUMNS, "arrived_at", *SENSORS), batch_id
        )
        batch_handler(buffered_df.withColumnRenamed("position", STEP_COL), batch_id)

    consume_valid_records(spark, feed, MOTION_SCHEMA, quarantine, process_batch)
    buffers.settle()


def window_motion_stream(
    spark: SparkSession, feed: Feed, limits_file: str, output: str, quarantine: str
) -> DataFrame:
    """Write a sliding window of the phone's last 50 scaled readings for each new reading.

    Late readings are written without a window.
    """
    scaler = RangeScaler.load(spark, limits_file)

    def write_windows(buffered_df: DataFrame, batch_id: int) -> None:
        windows_df = padded_windows(
            scaler.transform(buffered_df.filter("accepted")),
            [*_READING_COLUMNS, "accepted", "is_new"],
            PHONE_KEY,
        )
        append_parquet(
            union_by_name(
                [windows_df.filter("is_new"), buffered_df.filter("late")]
            ).select(*_WINDOW_COLUMNS),
            output,
            batch_id,
        )

    _consume_buffered(spark, feed, quarantine, write_windows)
    return read_parquet_batches(spark, output, to_ddl(_WINDOW_COLUMNS))


def _classify_new_readings(buffered_df: DataFrame, model: ActivityModel) -> DataFrame:
    scaled_df = model.scaler.transform(buffered_df.filter("accepted"))
    windows_df = sensor_tensors(
        scaled_df,
        [*_READING_COLUMNS, "arrived_at", collected()],
        PHONE_KEY,
        ending_at=F.col("is_new"),
    )
    return classify(windows_df, model.classifier).drop("scores")


def score_motion_stream(
    spark: SparkSession, feed: Feed, models: str, landing: str, quarantine: str
) -> DataFrame:
    """Predict the activity for each accepted reading with the latest model and write to ``landing``.

    Rejected records go to the ``incomplete`` and ``late`` subdirectories of ``quarantine``.
    """

    def score_batch(buffered_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: land_json(
                _classify_new_readings(buffered_df, ActivityModel.load(spark, models)),
                landing,
                batch_id,
            ),
            lambda: append_parquet(
                buffered_df.filter("late").select(*_READING_COLUMNS, *SENSORS),
                f"{quarantine}/late",
                batch_id,
            ),
        )

    _consume_buffered(spark, feed, f"{quarantine}/incomplete", score_batch)
    return read_json_folder(spark, landing, to_ddl(_PREDICTION_COLUMNS))


def push_activity_predictions(
    spark: SparkSession,
    feed: Feed,
    models: str,
    connection_events: str,
    outbox: str,
    quarantine: str,
) -> DataFrame:
    """Fan out each new prediction via the outbox to the dashboards connected at the reading's arrival time."""
    prediction_outbox = Outbox(
        spark,
        feed,
        MOTION_SCHEMA.stream_name,
        connection_events,
        outbox,
        _MESSAGE_COLUMNS,
    )

    def push_batch(buffered_df: DataFrame, batch_id: int) -> None:
        prediction_outbox.send(
            _classify_new_readings(buffered_df, ActivityModel.load(spark, models)),
            batch_id,
        )

    _consume_buffered(spark, feed, quarantine, push_batch)
    return prediction_outbox.messages()

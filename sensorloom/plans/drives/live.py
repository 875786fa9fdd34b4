"""Streaming jobs for drive reports: ingestion, scoring, prediction delivery and labelling."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.trees import TreeModel
from sensorloom.operators.lifetimes import remaining_life
from sensorloom.plans.drives.reports import DRIVE_DAY_KEY, parse_reports, is_failure
from sensorloom.sources.json_files import read_json_folder
from sensorloom.sources.keyed_table import KeyedTable, key_bucket
from sensorloom.sources.schemas import to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import load_table
from sensorloom.sources.versions import version_path
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.landing import describe_landed_payloads, land_payloads
from sensorloom.streaming.records import DRIVE_SCHEMA, consume_valid_records
from sensorloom.streaming.sinks import land_json
from sensorloom.streaming.subscribers import Outbox

# Payload fields displayed alongside each landed document.
DISPLAY_FIELDS = {
    "serial_number": "serial_number",
    "date": "date",
    "failure": "failure",
}

_MESSAGE_COLUMNS = {
    "date": "date",
    "model": "string",
    "serial_number": "string",
    "prediction": "double",
}
_PREDICTION_COLUMNS = {"sequence_number": "bigint", **_MESSAGE_COLUMNS}
_DRIVE_DAY_SCHEMA = "serial_number string, date date, failed boolean"
_LABEL_SCHEMA = "serial_number string, date date, end_date date, useful_life int"


def land_drive_reports(
    spark: SparkSession, feed: Feed, landing: str, quarantine: str
) -> DataFrame:
    """Write each streamed report's full payload to the landing zone exactly once, partitioned by arrival date."""
    return describe_landed_payloads(
        land_payloads(spark, feed, DRIVE_SCHEMA, landing, quarantine), DISPLAY_FIELDS
    )


def _make_latest_model_loader(
    spark: SparkSession, models: str
) -> Callable[[], TreeModel]:
    """Return a loader for the latest published model that reloads only when the version changes."""
    load_cached = lru_cache(maxsize=1)(
        lambda model_path: TreeModel.load(spark, model_path)
    )
    return lambda: load_cached(version_path(spark, models))


def score_drive_stream(
    spark: SparkSession, feed: Feed, models: str, landing: str, quarantine: str
) -> DataFrame:
    """Predict remaining life in days for each complete report with the latest model and write to ``landing``."""
    load_latest_model = _make_latest_model_loader(spark, models)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_json(
            load_latest_model()
            .predict(batch_df)
            .select(*_PREDICTION_COLUMNS, "arrived_at"),
            landing,
            batch_id,
        )

    consume_valid_records(spark, feed, DRIVE_SCHEMA, quarantine, score_batch)
    return read_json_folder(spark, landing, to_ddl(_PREDICTION_COLUMNS))


def push_drive_predictions(
    spark: SparkSession,
    feed: Feed,
    models: str,
    connection_events: str,
    outbox: str,
    quarantine: str,
) -> DataFrame:
    """Fan out each new prediction via the outbox to the dashboards connected at the report's arrival time."""
    load_latest_model = _make_latest_model_loader(spark, models)
    prediction_outbox = Outbox(
        spark,
        feed,
        DRIVE_SCHEMA.stream_name,
        connection_events,
        outbox,
        _MESSAGE_COLUMNS,
    )

    def push_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_outbox.send(load_latest_model().predict(batch_df), batch_id)

    consume_valid_records(spark, feed, DRIVE_SCHEMA, quarantine, push_batch)
    return prediction_outbox.messages()


def maintain_life_labels(
    spark: SparkSession, feed: Feed, data_dir: str, labels: str, quarantine: str
) -> DataFrame:
    """Incrementally update the remaining-life labels from the report stream.

    A failure backfills labels for the drive's entire history, and any later report shifts all of them.
    Each drive's report dates are therefore kept as state, and each batch recomputes labels for its failed drives.
    """
    bucket = key_bucket(["serial_number"], feed.state_buckets)
    labels_table = KeyedTable(spark, labels, _LABEL_SCHEMA, DRIVE_DAY_KEY, bucket)
    drive_days_table = KeyedTable(
        spark,
        feed.state_folder("reported_days"),
        _DRIVE_DAY_SCHEMA,
        [*DRIVE_DAY_KEY, "failed"],
        bucket,
    )

    def upsert_labels(reports_df: DataFrame, version: int) -> None:
        failed_col = is_failure().eqNullSafe(True).alias("failed")
        drive_days_table.upsert(
            reports_df.select(*DRIVE_DAY_KEY, failed_col).distinct(), version
        )
        drive_days_df = materialize(
            drive_days_table.read(matching=reports_df.select("serial_number"))
        )
        labels_table.upsert(
            remaining_life(drive_days_df, "serial_number", "date", F.col("failed"))
            .drop("failed")
            .distinct(),
            version,
        )

    if labels_table.latest_version() is None:
        upsert_labels(parse_reports(load_table(spark, data_dir, "drive_days")), 0)
    consume_valid_records(
        spark,
        feed,
        DRIVE_SCHEMA,
        quarantine,
        lambda batch_df, batch_id: upsert_labels(batch_df, batch_id + 1),
    )
    drive_days_table.settle()
    labels_table.settle()
    return labels_table.read()

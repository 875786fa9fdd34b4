"""Retraining of the drive remaining-life model on landed stream data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import time_literal
from sensorloom.models.trees import (
    DEFAULT_BOOSTED_TREES,
    DEFAULT_PARTITIONS,
    TreeModel,
    build_boosted_trees,
)
from sensorloom.operators.columns import select_features, union_by_name
from sensorloom.operators.filters import filter_trailing_days
from sensorloom.plans.drives.etl import union_sources
from sensorloom.plans.drives.life_model import load_life_model, publish_life_model
from sensorloom.plans.drives.reports import (
    DRIVE_DAY_KEY,
    parse_reports,
    label_reports,
    read_report_files,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.json_files import read_json_folder
from sensorloom.sources.schemas import DRIVE_FEATURES, to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import create_empty_df, load_table
from sensorloom.sources.versions import list_partition_numbers
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.landing import (
    LANDED_PAYLOAD_SCHEMA,
    parse_valid_payloads,
    land_payload_batch,
    read_landed_payloads,
)
from sensorloom.streaming.records import DRIVE_SCHEMA, consume_valid_records
from sensorloom.streaming.sinks import land_json

log = logging.getLogger(__name__)

TRAINING_DAYS = 90

_MEASURES = ("failure", *DRIVE_FEATURES)
_VERSIONED_PREDICTION_COLUMNS = {
    "sequence_number": "bigint",
    "serial_number": "string",
    "date": "date",
    "model_version": "int",
    "prediction": "double",
}


def label_recent_failures(
    history_df: DataFrame, landed_df: DataFrame, days: int = TRAINING_DAYS
) -> DataFrame:
    """Label the last ``days`` days of historical and landed reports for drives that failed in that window.

    ``history_df`` holds raw string columns and must include all 15 features; ``landed_df`` holds landed payloads.
    """
    columns = [*DRIVE_DAY_KEY, *_MEASURES]
    parsed_history_df = parse_reports(select_features(history_df, columns), _MEASURES)
    combined_df = materialize(
        union_sources(
            parsed_history_df,
            parse_valid_payloads(landed_df, DRIVE_SCHEMA).select(*columns),
        )
    )
    is_landed = F.col("source") == "landed"
    counts = combined_df.agg(
        F.count_if(~is_landed), F.count_if(is_landed), F.count("*")
    ).first()
    log.info("%d stored and %d landed reports, %d in all", *counts)
    labelled_df = label_reports(filter_trailing_days(combined_df, "date", days))
    return labelled_df.select("source", *DRIVE_DAY_KEY, *DRIVE_FEATURES, "useful_life")


def refresh_drive_training_set(
    spark: SparkSession, report_files: str, landing: str, days: int = TRAINING_DAYS
) -> DataFrame:
    """Build the training set from the historical CSV files and all landed JSON files."""
    return label_recent_failures(
        read_report_files(spark, report_files),
        read_landed_payloads(spark, landing),
        days,
    )


def _load_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "drive_days")


def _fit_boosted_trees(
    training_df: DataFrame, trees: int, partitions: int
) -> TreeModel:
    return TreeModel.fit(
        training_df,
        DRIVE_FEATURES,
        "useful_life",
        build_boosted_trees(trees),
        partitions,
    )


def retrain_life_model(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    models: str,
    days: int = TRAINING_DAYS,
    trees: int = DEFAULT_BOOSTED_TREES,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Fit and publish boosted trees on the refreshed training set, then score that set with the saved model.

    If no drive failed in the training window, the training set is empty and the previous version stays in use.
    """
    training_df = materialize(
        label_recent_failures(
            _load_stored_reports(spark, data_dir),
            read_landed_payloads(spark, landing),
            days,
        )
    )
    if training_df.isEmpty():
        log.warning(
            "No drive failed in the last %d days, so no model is published", days
        )
        return training_df.drop(*DRIVE_FEATURES).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    version = publish_life_model(
        spark, models, _fit_boosted_trees(training_df, trees, partitions)
    )
    return (
        load_life_model(spark, models, version)
        .predict(training_df)
        .drop(*DRIVE_FEATURES)
    )


def score_and_retrain(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    switch_at: datetime,
    landing: str,
    predictions: str,
    models: str,
    quarantine: str,
    days: int = TRAINING_DAYS,
    trees: int = DEFAULT_BOOSTED_TREES,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Land and score the stream, switching to a retrained model at ``switch_at``.

    Version 1 is trained on historical data only and scores the records that arrive before the switch.
    Version 2 is also trained on those records, read from the landing zone, and scores the rest. Arrival time
    determines the model version, so batch replays are deterministic. ``models`` must be dedicated to this job.

    Landing runs before scoring and always consumes the full backlog, so version 2 does not depend on
    file order or batch boundaries.
    """
    is_before_switch = F.col("arrived_at") < time_literal(switch_at)
    backlog_feed = replace(
        feed,
        checkpoint=feed.state_folder("landing"),
        files_per_batch=None,
        poll_every=None,
    )

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_payload_batch(batch_df, landing, batch_id)

    @cache
    def get_or_train_model(version: int) -> TreeModel:
        if version not in list_partition_numbers(spark, models):
            landed_df = (
                read_landed_payloads(spark, landing).filter(is_before_switch)
                if version == 2
                else create_empty_df(spark, LANDED_PAYLOAD_SCHEMA)
            )
            training_df = materialize(
                label_recent_failures(
                    _load_stored_reports(spark, data_dir), landed_df, days
                )
            )
            publish_life_model(
                spark,
                models,
                _fit_boosted_trees(training_df, trees, partitions),
                version,
            )
        return load_life_model(spark, models, version)

    def score_reports(reports_df: DataFrame, version: int) -> DataFrame:
        return (
            get_or_train_model(version)
            .predict(reports_df)
            .withColumn("model_version", F.lit(version))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        consume_valid_records(
            spark, backlog_feed, DRIVE_SCHEMA, quarantine, land_batch, with_text=True
        )
        scoring_tasks = [partial(score_reports, batch_df.filter(is_before_switch), 1)]
        if not batch_df.filter(~is_before_switch).isEmpty():
            scoring_tasks.append(
                partial(score_reports, batch_df.filter(~is_before_switch), 2)
            )
        # The versions are independent, so both are trained concurrently when a backlog spans the switch.
        scored_df = union_by_name(run_concurrently(spark, *scoring_tasks))
        land_json(
            scored_df.select(*_VERSIONED_PREDICTION_COLUMNS, "arrived_at"),
            predictions,
            batch_id,
        )

    consume_valid_records(spark, feed, DRIVE_SCHEMA, None, process_batch)
    return read_json_folder(spark, predictions, to_ddl(_VERSIONED_PREDICTION_COLUMNS))

"""Entry points for running the drive jobs on a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.aggregates import compute_value_frequencies
from sensorloom.operators.filters import drop_header_rows
from sensorloom.operators.profiling import infer_types
from sensorloom.plans.drives import etl, life_model, live, reports, retraining
from sensorloom.plans.drives.reports import DRIVE_DAY_KEY
from sensorloom.sources.scratch import new_scratch_path
from sensorloom.sources.tables import load_table, table_path
from sensorloom.streaming.feeds import Feed


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_reports(load_table(spark, data_dir, "drive_days"))


def _create_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.of_table(spark, data_dir, "stream_records")


def _prepare_published_model(spark: SparkSession, data_dir: str) -> str:
    models_path = new_scratch_path(spark, "models")
    life_model.train_life_model(spark, data_dir, models_path)
    return models_path


def drive_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the raw reports."""
    return infer_types(
        drop_header_rows(load_table(spark, data_dir, "drive_days"), "date")
    )


def drive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparseable values per measure, for the whole fleet and for failed drives."""
    return reports.profile_measures(load_table(spark, data_dir, "drive_days"))


def drive_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report date range and the total and failed drive counts."""
    return reports.summarize_fleet(_load_reports(spark, data_dir))


def drive_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the ``failure`` column."""
    return compute_value_frequencies(
        _load_reports(spark, data_dir).dropna(subset="failure"), "failure", "reports"
    )


def drive_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failure reports for each failed drive."""
    return reports.count_failures(_load_reports(spark, data_dir))


def drive_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for failed drives, labelled with remaining life in days."""
    return reports.label_reports(
        _load_reports(spark, data_dir).select(*DRIVE_DAY_KEY, "model", "failure")
    )


def drive_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled drive-days of failed drives into 70% training and 30% test sets."""
    drive_days_df = (
        drive_remaining_life(spark, data_dir)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(F.count("*").alias("reports"), F.max("useful_life").alias("useful_life"))
    )
    return life_model.split_by_report(drive_days_df)


def drive_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and streamed reports, selecting a mix of shared and source-specific measures."""
    union_df = etl.build_report_union(
        spark, data_dir, new_scratch_path(spark, "report-union")
    )
    return union_df.select(
        "source",
        *DRIVE_DAY_KEY,
        "model",
        "failure",
        "smart_5_raw",
        "smart_187_raw",
        "smart_22_raw",
    )


def drive_life_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the reports of held-out drives."""
    return life_model.evaluate_life_forest(
        spark, data_dir, new_scratch_path(spark, "labelled-reports")
    )


def drive_split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest errors between drive-level and report-level train/test splits."""
    return life_model.compare_splits(load_table(spark, data_dir, "drive_days"))


def drive_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active drives by predicted time to failure."""
    return life_model.rank_fleet_by_risk(
        spark, data_dir, _prepare_published_model(spark, data_dir)
    )


def drive_stream_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return the landed drive reports."""
    landing_path = new_scratch_path(spark, "landing")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return live.land_drive_reports(
        spark, _create_feed(spark, data_dir), landing_path, quarantine_path
    )


def drive_stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all drive reports and return the landed predictions."""
    paths = (
        _prepare_published_model(spark, data_dir),
        new_scratch_path(spark, "predictions"),
        new_scratch_path(spark, "quarantine"),
    )
    return live.score_drive_stream(spark, _create_feed(spark, data_dir), *paths)


def drive_prediction_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all drive reports and return the prediction messages in the outbox."""
    inputs = (
        _create_feed(spark, data_dir),
        _prepare_published_model(spark, data_dir),
        table_path(data_dir, "connection_events"),
    )
    return live.push_drive_predictions(
        spark,
        *inputs,
        new_scratch_path(spark, "outbox"),
        new_scratch_path(spark, "quarantine"),
    )


def drive_life_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all drive reports and return the resulting remaining-life labels."""
    labels_path = new_scratch_path(spark, "labels")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return live.maintain_life_labels(
        spark, _create_feed(spark, data_dir), data_dir, labels_path, quarantine_path
    )


def drive_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain boosted trees on the last 90 days of historical and streamed reports and return in-sample predictions."""
    landing_path = new_scratch_path(spark, "landing")
    live.land_drive_reports(
        spark,
        _create_feed(spark, data_dir),
        landing_path,
        new_scratch_path(spark, "quarantine"),
    )
    return retraining.retrain_life_model(
        spark, data_dir, landing_path, new_scratch_path(spark, "models")
    )


def drive_score_retrain_loop(
    spark: SparkSession, data_dir: str, switch_at: datetime = datetime(2018, 3, 6)
) -> DataFrame:
    """Score all streamed reports, switching to a retrained model at ``switch_at``."""
    paths = (
        new_scratch_path(spark, name)
        for name in ("landing", "predictions", "models", "quarantine")
    )
    return retraining.score_and_retrain(
        spark, _create_feed(spark, data_dir), data_dir, switch_at, *paths
    )

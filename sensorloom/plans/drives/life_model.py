"""Train, evaluate and apply models that predict a drive's remaining useful life in days."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.trees import DEFAULT_PARTITIONS, TreeModel, build_random_forest
from sensorloom.operators.columns import find_non_null_columns, union_by_name
from sensorloom.operators.joins import anti_join, join_dimension
from sensorloom.operators.metrics import regression_metrics
from sensorloom.operators.ordering import number_rows
from sensorloom.operators.splits import DEFAULT_SEED, TEST, TRAIN, split_randomly
from sensorloom.plans.drives.etl import select_complete_training_data
from sensorloom.plans.drives.reports import (
    DRIVE_DAY_KEY,
    parse_reports,
    is_failure,
    label_reports,
    parse_measures,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.csv_files import write_csv
from sensorloom.sources.schemas import DRIVE_FEATURES
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import load_table
from sensorloom.sources.versions import publish_version, version_path

log = logging.getLogger(__name__)

TEST_SHARE = 0.3
# Of every ten drives in serial number order, these three are held out for testing.
_TEST_BUCKETS = (1, 4, 7)


def split_by_drive(labelled: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out whole drives, since the model scores unseen drives in production."""
    drives = number_rows(
        labelled.select("serial_number").distinct(), ["serial_number"], "place"
    ).rows
    split = F.when((F.col("place") % 10).isin(*_TEST_BUCKETS), TEST).otherwise(TRAIN)
    return join_dimension(
        labelled, drives.select("serial_number", split.alias("split")), "serial_number"
    )


def split_by_report(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign ``split`` randomly per drive and day, so duplicate reports never leak across splits."""
    return split_randomly(labelled, DRIVE_DAY_KEY, TEST_SHARE, seed)


def predict_held_out(
    split_df: DataFrame, features: Sequence[str], partitions: int
) -> DataFrame:
    """Fit a random forest on the training rows and add its ``prediction`` to the test rows."""
    train_df, test_df = (
        split_df.filter(F.col("split") == split_name) for split_name in (TRAIN, TEST)
    )
    if train_df.isEmpty():
        return test_df.withColumn("prediction", F.lit(None).cast("double"))
    return TreeModel.fit(
        train_df, features, "useful_life", build_random_forest(), partitions
    ).predict(test_df)


def evaluate_life_forest(
    spark: SparkSession,
    data_dir: str,
    labelled_output: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write the labelled reports as CSV, fit a random forest on 70% of the failed drives and score the rest."""
    labelled, features = select_complete_training_data(
        load_table(spark, data_dir, "drive_days")
    )
    split_df, non_null_features, _ = run_concurrently(
        spark,
        lambda: split_by_drive(labelled),
        lambda: find_non_null_columns(labelled, features),
        lambda: write_csv(labelled, labelled_output),
    )
    if non_null_features != features:
        raise ValueError(
            f"The inputs {sorted(set(features) - set(non_null_features))} hold nulls"
        )
    held_out = predict_held_out(split_df, features, partitions)
    predictions = materialize(
        held_out.select(*DRIVE_DAY_KEY, "useful_life", "prediction")
    )
    metrics = predictions.agg(*regression_metrics("useful_life", "prediction")).first()
    log.info("R squared on the test drives: %s", metrics.r2)
    return predictions


def compare_splits(
    raw_df: DataFrame, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Compare random forest metrics under drive-level and report-level splits.

    The report-level split overestimates performance because a drive can appear in both training and test sets.
    """
    labelled, features = select_complete_training_data(raw_df)

    def evaluate(method: str, split_df: DataFrame) -> DataFrame:
        drives = split_df.groupBy("serial_number").agg(
            F.count("*").alias("reports"),
            (F.min("split") != F.max("split")).alias("shared"),
        )
        report_count, shared_drive_count = drives.agg(
            F.sum("reports"), F.count_if("shared")
        ).first()
        held_out = predict_held_out(split_df, features, partitions)
        return held_out.agg(*regression_metrics("useful_life", "prediction")).select(
            F.lit(method).alias("method"),
            F.lit(report_count or 0).cast("bigint").alias("reports"),
            F.col("count").alias("test_reports"),
            F.lit(shared_drive_count).cast("bigint").alias("shared_drives"),
            "r2",
            "mae",
        )

    return union_by_name(
        run_concurrently(
            raw_df.sparkSession,
            lambda: evaluate("by_drive", split_by_drive(labelled)),
            lambda: evaluate("by_report", split_by_report(labelled)),
        )
    )


def publish_life_model(
    spark: SparkSession, models: str, model: TreeModel, version: int | None = None
) -> int:
    """Save a model with its feature list as a new version and return the version number."""
    return publish_version(
        spark, models, lambda folder: model.save(spark, folder), version
    )


def load_life_model(
    spark: SparkSession, models: str, version: int | None = None
) -> TreeModel:
    """Load a published model, defaulting to the latest version."""
    return TreeModel.load(spark, version_path(spark, models, version))


def train_life_model(
    spark: SparkSession,
    data_dir: str,
    models: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> int:
    """Fit and publish a random forest on all failed drives' historical reports, using the 15 streamed features."""
    labelled = label_reports(parse_reports(load_table(spark, data_dir, "drive_days")))
    train_df = materialize(
        parse_measures(labelled.select(*DRIVE_FEATURES, "useful_life"), DRIVE_FEATURES)
    )
    model = TreeModel.fit(
        train_df, DRIVE_FEATURES, "useful_life", build_random_forest(), partitions
    )
    return publish_life_model(spark, models, model)


def rank_fleet_by_risk(spark: SparkSession, data_dir: str, models: str) -> DataFrame:
    """Rank drives active on the latest date by the latest model's predicted remaining life, shortest first."""
    reports = parse_reports(load_table(spark, data_dir, "drive_days"))
    latest_reports = reports.filter(
        F.col("date") == reports.agg(F.max("date")).scalar()
    )
    active_reports = anti_join(
        latest_reports, reports.filter(is_failure()), "serial_number"
    )
    valid_reports = parse_measures(active_reports, DRIVE_FEATURES).dropna(
        subset=DRIVE_FEATURES
    )
    scored = load_life_model(spark, models).predict(valid_reports)
    drives = scored.groupBy(*DRIVE_DAY_KEY).agg(
        F.min("model").alias("model"), F.min("prediction").alias("prediction")
    )
    ranked = number_rows(drives, ["prediction", "serial_number"], "risk_rank").rows
    return ranked.withColumn("risk_rank", F.col("risk_rank") + 1)

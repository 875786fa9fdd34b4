"""Tests for the drive life models: rows are compared with SQL and predictions evaluated on held-out reports."""

from __future__ import annotations

import math
import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorloom.plans.drives import life_model, live, queries, retraining, sql
from sensorloom.plans.records.sql import COMPLETE_DRIVE_RECORDS, join_recipients
from sensorloom.sources.tables import load_table, table_path
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.records import DRIVE_SCHEMA, decode_unique_valid_records
from tests.comparing import assert_matches_sql, fetch_sql_rows, to_sorted_tuples
from tests.streams import write_stream_files, make_output_paths, run_with_crash

MODEL_SWITCH_TIME = datetime(2018, 3, 6)


def r_squared(df):
    actual, predicted = np.array(df.select("useful_life", "prediction").collect()).T
    return 1 - np.square(actual - predicted).mean() / actual.var()


def assert_short_life_predicted_for_failing_drives(predictions, data_dir):
    failing_serials = {
        row["serial_number"]
        for row in fetch_sql_rows(data_dir, COMPLETE_DRIVE_RECORDS)
        if row["failure"] == 1
    }
    rows = predictions.collect()
    failing, healthy = (
        [
            row.prediction
            for row in rows
            if (row.serial_number in failing_serials) == is_failing
        ]
        for is_failing in (True, False)
    )
    assert np.mean(failing) < np.mean(healthy) / 2


def predict_batch(spark, data_dir, model_dir, version=None):
    reports = decode_unique_valid_records(
        load_table(spark, data_dir, "stream_records"), DRIVE_SCHEMA
    )
    return life_model.load_life_model(spark, model_dir, version).predict(reports)


@pytest.fixture(scope="module")
def models(spark, tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("life-models"))
    life_model.train_life_model(spark, tables, model_dir)
    return model_dir


def test_forest_is_evaluated_on_grouped_and_random_splits(spark, large_tables):
    predictions = queries.drive_life_forest(spark, large_tables)
    holdout_sql = f"""
    SELECT serial_number, date, useful_life FROM ({sql.REMAINING_LIFE})
    QUALIFY (dense_rank() OVER (ORDER BY serial_number) - 1) % 10 IN (1, 4, 7)"""
    assert_matches_sql(predictions.drop("prediction"), large_tables, holdout_sql)

    days = queries.drive_random_split(spark, large_tables).collect()
    serials_by_split = [
        {day.serial_number for day in days if day.split == split}
        for split in ("train", "test")
    ]
    total_reports = sum(day.reports for day in days)
    test_reports = sum(day.reports for day in days if day.split == "test")
    by_drive, by_report = sorted(
        queries.drive_split_comparison(spark, large_tables).collect()
    )
    assert by_drive[:5] == (
        "by_drive",
        total_reports,
        predictions.count(),
        0,
        pytest.approx(r_squared(predictions)),
    )
    assert by_report[:4] == (
        "by_report",
        total_reports,
        test_reports,
        len(set.intersection(*serials_by_split)),
    )
    assert 0.5 < by_drive.r2 < by_report.r2 < 1


def test_random_split_holds_out_30_percent_of_labelled_days(spark, tables):
    days = queries.drive_random_split(spark, tables)
    expected_sql = f"SELECT serial_number, date, count(*) AS reports, useful_life FROM ({sql.REMAINING_LIFE}) GROUP BY ALL"
    assert_matches_sql(days.drop("split"), tables, expected_sql)
    splits = [day.split for day in days.collect()]
    assert abs(splits.count("test") - 0.3 * len(splits)) <= 2 * math.sqrt(len(splits))


def test_running_drives_are_ranked_by_predicted_life(spark, tables):
    ranking = queries.drive_risk_ranking(spark, tables)
    assert_matches_sql(
        ranking.drop("prediction", "risk_rank"), tables, sql.RUNNING_DRIVES
    )
    drives = sorted(
        ranking.collect(), key=lambda drive: (drive.prediction, drive.serial_number)
    )
    assert [drive.risk_rank for drive in drives] == list(range(1, len(drives) + 1))


def test_streaming_predictions_match_batch_predictions(spark, tables, models):
    scored_df = queries.drive_stream_score(spark, tables)
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        predict_batch(spark, tables, models).select(*scored_df.columns)
    )
    assert_short_life_predicted_for_failing_drives(scored_df, tables)

    messages = queries.drive_prediction_push(spark, tables)
    expected_sql = join_recipients(COMPLETE_DRIVE_RECORDS, "drive")
    assert_matches_sql(
        messages.select("sequence_number", "connection_id"), tables, expected_sql
    )
    assert set(to_sorted_tuples(messages.select(*scored_df.columns))) <= set(
        to_sorted_tuples(scored_df)
    )


def test_scoring_recovers_from_crash(spark, rough_tables, models, tmp_path):
    output_paths = make_output_paths(tmp_path, "predictions", "quarantine")
    source_dir = write_stream_files(
        rough_tables, "stream_records", tmp_path / "source", "drive"
    )
    scored_df = run_with_crash(
        source_dir,
        lambda source: live.score_drive_stream(spark, source, models, *output_paths),
    )
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        predict_batch(spark, rough_tables, models).select(*scored_df.columns)
    )


def test_prediction_push_recovers_from_crash(spark, rough_tables, models, tmp_path):
    paths = (
        models,
        table_path(rough_tables, "connection_events"),
        *make_output_paths(tmp_path, "outbox", "quarantine"),
    )
    source_dir = write_stream_files(
        rough_tables, "stream_records", tmp_path / "source", "drive"
    )
    messages = run_with_crash(
        source_dir, lambda source: live.push_drive_predictions(spark, source, *paths)
    )
    expected_sql = join_recipients(COMPLETE_DRIVE_RECORDS, "drive")
    assert_matches_sql(
        messages.select("sequence_number", "connection_id"), rough_tables, expected_sql
    )


def test_boosted_trees_fit_last_90_days(spark, tables):
    predictions = queries.drive_retrain(spark, tables)
    expected_sql = (
        f"SELECT source, serial_number, date, useful_life FROM ({sql.RECENT_FAILURES})"
    )
    assert_matches_sql(predictions.drop("prediction"), tables, expected_sql)
    assert r_squared(predictions) >= 0.6


def test_retrain_loop_switches_model_version_and_predicts_failures(spark, tables):
    scored_df = queries.drive_score_retrain_loop(spark, tables)
    expected_sql = f"""
    SELECT sequence_number, serial_number, date, if(arrived_at < TIMESTAMP '{MODEL_SWITCH_TIME}', 1, 2) AS model_version
    FROM ({COMPLETE_DRIVE_RECORDS})"""
    assert_matches_sql(scored_df.drop("prediction"), tables, expected_sql)
    assert_short_life_predicted_for_failing_drives(scored_df, tables)


def test_no_model_is_published_without_recent_failures(spark, rough_tables, tmp_path):
    predictions = retraining.retrain_life_model(
        spark, rough_tables, *make_output_paths(tmp_path, "landing", "models"), days=0
    )
    assert predictions.count() == 0
    assert not (tmp_path / "models").exists()


def test_each_record_is_scored_once_by_model_active_at_arrival(
    spark, rough_tables, tmp_path
):
    paths = make_output_paths(
        tmp_path, "landing", "predictions", "models", "quarantine"
    )
    source_dir = write_stream_files(
        rough_tables, "stream_records", tmp_path / "source", "drive"
    )
    scored_df = run_with_crash(
        source_dir,
        lambda source: retraining.score_and_retrain(
            spark, source, rough_tables, MODEL_SWITCH_TIME, *paths, trees=3
        ),
    )
    predictions_by_version = {
        version: sorted(predict_batch(spark, rough_tables, paths[2], version).collect())
        for version in (1, 2)
    }
    assert predictions_by_version[1] != predictions_by_version[2]
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        (row.sequence_number, row.serial_number, row.date, version, row.prediction)
        for version, rows in predictions_by_version.items()
        for row in rows
        if (row.arrived_at < MODEL_SWITCH_TIME) == (version == 1)
    )


def test_retraining_includes_out_of_order_records(spark, rough_tables, tmp_path):
    records = load_table(spark, rough_tables, "stream_records").filter(
        "stream_name = 'drive'"
    )
    is_delayed = (records.arrived_at < MODEL_SWITCH_TIME.isoformat(" ")) & (
        records.sequence_number % 2 == 0
    )
    (source_dir := tmp_path / "source").mkdir()
    for i, batch_df in enumerate(
        (records.filter(~is_delayed), records.filter(is_delayed))
    ):
        pq.write_table(batch_df.toArrow(), source_dir / f"{i}.parquet")
        os.utime(source_dir / f"{i}.parquet", (1e9 + i, 1e9 + i))

    def run_scoring(files_per_batch):
        checkpoint, *paths = make_output_paths(
            tmp_path / str(files_per_batch),
            "checkpoint",
            "landing",
            "scored",
            "models",
            "quarantine",
        )
        source = Feed(str(source_dir), checkpoint, files_per_batch=files_per_batch)
        return to_sorted_tuples(
            retraining.score_and_retrain(
                spark, source, rough_tables, MODEL_SWITCH_TIME, *paths, trees=2
            )
        )

    assert run_scoring(1) == run_scoring(2)

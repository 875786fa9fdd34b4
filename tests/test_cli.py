"""Tests for the CLI and for the jobs and queries that are easiest to test through it."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from sensorloom import cli
from sensorloom.plans.places.sql import STATION_GEOCODE
from sensorloom.plans.records.sql import CONNECTED_DASHBOARDS
from sensorloom.sources.tables import load_table
from tests.building import write_files
from tests.comparing import assert_matches_sql, fetch_sql_rows, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        cli.main(["--save", f"{tmp_path}/result", *map(str, args)])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_cli


def test_options_are_derived_from_job_parameters():
    command = (
        "job retrain-forecaster --data-dir d --history h --models m --until 2018-03-01"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.models, options.after, options.until) == (
        "m",
        datetime(2017, 4, 9),
        datetime(2018, 3, 1),
    )


@pytest.mark.parametrize("kind", ["job", "query"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([kind, "--help"])
    assert "next-day" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_streaming_job_accepts_source_and_checkpoint_options(
    spark, run, rough_tables, tmp_path, file_format
):
    load_table(spark, rough_tables, "connection_events").write.save(
        f"{tmp_path}/events", file_format
    )
    stream_args = (
        "--source",
        tmp_path / "events",
        "--file-format",
        file_format,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    registry = run(
        "job", "maintain-registry", *stream_args, "--registry", tmp_path / "registry"
    )
    assert_matches_sql(registry, rough_tables, CONNECTED_DASHBOARDS)


def test_demand_table_applies_zip_overrides_from_data_dir(
    spark, run, rough_tables, tmp_path
):
    data_dir = shutil.copytree(rough_tables, tmp_path / "tables")
    write_files(data_dir, {"station_zip_fixes/fixes.csv": "id,zip_code\n3,00003\n"})
    demand_df = run(
        "job",
        "build-demand-table",
        "--data-dir",
        data_dir,
        "--output",
        tmp_path / "csv",
        "--zip-columns",
        9,
    )
    assert set(to_sorted_tuples(demand_df.selectExpr("zip = '00003'", "is_00003"))) == {
        (True, 1),
        (False, 0),
    }
    written_df = spark.read.csv(f"{tmp_path}/csv", header=True)
    assert (written_df.columns, written_df.count()) == (
        demand_df.columns,
        demand_df.count(),
    )


def test_station_sample_returns_ten_distinct_stations(run, rough_tables):
    sample = set(
        to_sorted_tuples(
            run("query", "station-sample", "--data-dir", rough_tables, "--seed", 7)
        )
    )
    stations = fetch_sql_rows(
        rough_tables, f"SELECT id, name, city, zip_code FROM ({STATION_GEOCODE})"
    )
    assert len(sample) == 10 and sample < {
        tuple(station.values()) for station in stations
    }


def test_distinct_estimates_are_within_five_percent(run, large_tables):
    profile = run(
        "query", "trip-distinct-estimates", "--data-dir", large_tables
    ).collect()
    assert len(profile) == 6
    for column, null_count, estimate in profile:
        counts_sql = f"SELECT count(*) - count({column}) AS gaps, count(DISTINCT {column}) AS different FROM trips"
        (exact,) = fetch_sql_rows(large_tables, counts_sql)
        assert (null_count, estimate) == (
            exact["gaps"],
            pytest.approx(exact["different"], rel=0.05),
        )

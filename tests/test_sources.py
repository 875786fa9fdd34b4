"""Tests for file I/O, catalog tables, versioning, upserts and ingestion of landed files."""

from __future__ import annotations

import json
import os
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorloom.plans.drives.etl import load_life_table
from sensorloom.plans.motion.etl import read_sensor_files
from sensorloom.plans.places.stations import build_station_master, check_one_name_per_id
from sensorloom.plans.places.weather import EXPORT_HEADERS, read_weather_exports
from sensorloom.plans.trips.files import check_trip_headers, conform_trip_files
from sensorloom.sources import scratch, storage
from sensorloom.sources.catalog import append_to_table
from sensorloom.sources.csv_files import export_csv, read_csv_by_name
from sensorloom.sources.intake import IngestionTable
from sensorloom.sources.json_files import read_and_validate_json, read_json_folder
from sensorloom.sources.keyed_table import KeyedTable
from sensorloom.sources.versions import publish_version, version_path
from tests.building import create_df, settings, write_files
from tests.comparing import to_sorted_tuples


def stop(*_):
    raise InterruptedError


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    files = {
        "first [1].csv": ",zip,trips\n0,01234,5\n",
        "deeper/a+b 50%.csv": '\ufefftrips,"a.b, c",zip\r\n6,x,"01234, 09153"\r\n',
        "wrapped.csv": ',zip,trips\n1,"012\n""34""",7\n',
        "empty.csv": "",
        "notes.txt": "not a table\n",
    }
    df = read_csv_by_name(
        spark, write_files(tmp_path, files), ["zip", "trips"], provenance=True
    )
    assert to_sorted_tuples(df.select("zip", "trips", "`a.b, c`", "source_file")) == [
        ("01234", "5", None, "first [1].csv"),
        ("01234, 09153", "6", "x", "deeper/a+b 50%.csv"),
        ('012\n"34"', "7", None, "wrapped.csv"),
    ]


def test_large_csv_is_split_across_partitions_and_preserves_line_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"large.csv": "number\n" + "".join(f'"{number}"\n' for number in range(5000))},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv_by_name(spark, input_dir, ["number"], provenance=True)
        assert df.rdd.getNumPartitions() > 5
        assert [int(row.number) for row in df.orderBy("line_no").collect()] == list(
            range(5000)
        )


def test_multiline_field_in_split_csv_raises(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"large.csv": "a,b\n" + "1,2\n" * 2000, "small.csv": 'a,b\n3,"x\ny"\n'},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert to_sorted_tuples(read_csv_by_name(spark, input_dir, []).distinct()) == [
            ("1", "2"),
            ("3", "x\ny"),
        ]
        write_files(tmp_path, {"large.csv": "a,b\n" + "1,2\n" * 2000 + '3,"x\ny"\n'})
        with pytest.raises(PySparkException, match="line break.*large.csv"):
            read_csv_by_name(spark, input_dir, []).select("a").collect()


def test_csv_export_round_trips_values(spark, tmp_path):
    rows = [
        (' a "b", \\c\nd ', datetime(2018, 3, 11, 2, 0, 0, 1), 1e-7),
        ("01234", None, 0.1 + 0.2),
        (None,) * 3,
    ]
    exported_df = export_csv(
        create_df(spark, "text string, at timestamp_ntz, x double", rows),
        f"{tmp_path}/out",
    )
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(rows)


def test_weather_columns_are_matched_by_header_and_cast(spark, tmp_path):
    headers = list(EXPORT_HEADERS)[::-1]
    files = {
        "2018.csv": ",".join(["", *headers, "spare"])
        + "\n0,9,8,7,6,5,4,3,,1,2018-03-11T02:00,x\n"
    }
    assert to_sorted_tuples(
        read_weather_exports(spark, write_files(tmp_path, files))
    ) == [(datetime(2018, 3, 11, 2), 1.0, None, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0)]
    write_files(tmp_path, {"2019.csv": ",".join(headers[1:]) + "\n"})
    with pytest.raises(ValueError, match="2019.csv lacks the columns .*windspeed"):
        read_weather_exports(spark, str(tmp_path))


def test_trip_files_are_mapped_by_position_and_require_twelve_columns(spark, tmp_path):
    header = '"01 - Rental, ID",' + ",".join("bcdefghijkl")
    trip = '1,2018-01-01 00:12:00,,3,"1,234.0",4, A ,5,B,,Male,1988'
    input_dir = write_files(tmp_path / "in", {"q1.csv": f"{header}\n{trip}\n"})
    assert to_sorted_tuples(
        conform_trip_files(spark, input_dir, f"{tmp_path}/out")
    ) == [
        (
            1,
            datetime(2018, 1, 1, 0, 12),
            None,
            3,
            1234.0,
            4,
            " A ",
            5,
            "B",
            None,
            "Male",
            1988.0,
            "q1.csv",
        )
    ]
    write_files(tmp_path / "in", {"q2.csv": f"{header},extra\n"})
    with pytest.raises(ValueError, match="q2.csv has 13 columns"):
        conform_trip_files(spark, input_dir, f"{tmp_path}/refused")


def test_station_master_applies_corrections_from_files(spark, tmp_path):
    station_files = {
        "2016.csv": "id,name,latitude,longitude,docks\n1,Old,1.0,1.0,9\n2,Typo,2.0,2.0,9\n",
        "2017.csv": "name,id,longitude,latitude\nInterim,1,1.1,1.2\nNew,1,1.3,1.4\n",
    }
    corrections_dir = write_files(
        tmp_path / "fixes",
        {"fixes.csv": "id,name,latitude,longitude,is_relocated\n2,Right,,,\n"},
    )
    stations_df = build_station_master(
        spark,
        write_files(tmp_path / "lists", station_files),
        f"{tmp_path}/master",
        corrections_dir,
    )
    assert to_sorted_tuples(stations_df) == [
        (1, "New", 1.4, 1.3, 1),
        (2, "Right", 2.0, 2.0, 0),
    ]
    assert [
        row.id for row in spark.read.csv(f"{tmp_path}/master", header=True).collect()
    ] == ["1", "2"]
    with pytest.raises(ValueError, match="Station 1"):
        check_one_name_per_id(
            create_df(spark, "id int, name string", [(1, "a"), (1, "A")])
        )


def test_sensor_files_are_identified_by_relative_path(spark, tmp_path):
    text = "," + ",".join("abcdefghijkl") + "\n7," + ",".join(["0.5"] * 11) + ",\n"
    input_dir = write_files(
        tmp_path / "my files",
        {"wlk_7/sub_1.csv": text, "wlk_7/sub_4 (copy 1).csv": text},
    )
    assert to_sorted_tuples(
        read_sensor_files(spark, f"{input_dir}/").select(
            "source_path", "row_index", "user_acceleration_z"
        )
    ) == [
        ("wlk_7/sub_1.csv", 7, None),
        ("wlk_7/sub_4 (copy 1).csv", 7, None),
    ]


def test_json_documents_may_be_objects_or_arrays(spark, tmp_path):
    files = {
        "day=1/a.json": '{"id": 1}\n[{"id": 2}, {"id": 3}]\n',
        "b.json": "[]",
        "note.txt": "not JSON",
    }
    assert to_sorted_tuples(
        read_json_folder(spark, write_files(tmp_path, files), "id int")
    ) == [(1,), (2,), (3,)]
    assert read_json_folder(spark, f"{tmp_path}/nothing-yet", "id int").count() == 0


def test_append_to_table_creates_then_appends(spark):
    assert append_to_table(spark.range(3), "appended", order=["id"]) == 3
    assert append_to_table(spark.range(2), "appended") == 2
    assert append_to_table(spark.range(0), "appended", order=["id"]) == 0
    assert to_sorted_tuples(spark.table("appended")) == [(0,), (0,), (1,), (1,), (2,)]


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    def write_then_fail(version_dir):
        storage.write_json(spark, f"{version_dir}/model.json", "half done")
        stop()

    publish_version(
        spark,
        str(tmp_path),
        lambda version_dir: storage.write_json(
            spark, f"{version_dir}/model.json", "first"
        ),
    )
    with pytest.raises(InterruptedError):
        publish_version(spark, str(tmp_path), write_then_fail)
    assert (
        storage.read_json(spark, f"{version_path(spark, str(tmp_path))}/model.json")
        == "first"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["version=1"]
    with pytest.raises(FileNotFoundError):
        version_path(spark, str(tmp_path), 2)


def test_upserts_and_deletes_survive_compaction_and_replay(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id int, value int",
        ["id"],
        F.col("id") % 2,
        compact_after=2,
    )
    snapshots = [{}]
    for version, changes in enumerate(
        [{1: 1, 2: 2, 9: None}, {2: 3, 3: 4}, {1: None}, {1: 5, 3: None}]
    ):
        changes_df = create_df(spark, "id int, value int", changes.items())
        table.upsert(changes_df, version, remove=changes_df.value.isNull())
        table.upsert(create_df(spark, "id int, value int", [(7, 7)]), version)
        snapshots.append(
            {
                key: value
                for key, value in {**snapshots[-1], **changes}.items()
                if value is not None
            }
        )
        assert to_sorted_tuples(table.read()) == to_sorted_tuples(snapshots[-1].items())
        assert to_sorted_tuples(table.read(before=version)) == to_sorted_tuples(
            snapshots[-2].items()
        )
    assert to_sorted_tuples(
        table.read(matching=create_df(spark, "id int", [(2,), (2,), (3,)]))
    ) == [(2, 3)]
    assert all(
        "/partition=0/" in file
        for file in table.read(matching=create_df(spark, "id int", [(2,)])).inputFiles()
    )
    assert table.superseded() == []


def test_keyed_table_instance_deletes_only_its_own_versions(spark, tmp_path):
    for values in ([1], [2, 3, 4]):
        table = KeyedTable(
            spark, str(tmp_path), "id int, value int", ["id"], F.lit(0), compact_after=1
        )
        for value in values:
            table.upsert(create_df(spark, "id int, value int", [(1, value)]))
        table.settle()
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=3",
    ]
    assert to_sorted_tuples(table.read()) == [(1, 4)]


def test_ingestion_loads_valid_json_and_quarantines_invalid_files(spark, tmp_path):
    valid_files = {
        "lines.json": '{"id": 1}\n\n[{"id": 2}]',
        "one.json": '{\n "id": 3\n}',
        "array.json": '[\n{"id": 4},\n{"id": 5}\n]',
    }
    # Deliberately corrupted for the test.
    corrupted_documents = [
        '[\n{"id": 6},\n{"id": 7}',
        '{"id": 8}\n{"id"',
        '{"id": 9}{"id": 10}',
        '{"id": 1},{"id": 2}',
        '{"id": "x"}',
        "null",
    ]
    invalid_files = {
        f"bad {i}%.json": text for i, text in enumerate(corrupted_documents)
    }
    landing_dir = write_files(tmp_path / "landing", valid_files | invalid_files)
    assert to_sorted_tuples(
        read_and_validate_json(spark, landing_dir, "id int").unreadable
    ) == to_sorted_tuples(zip(invalid_files))

    table = IngestionTable(
        spark,
        landing_dir,
        *(f"{tmp_path}/{name}" for name in ("table", "archive", "quarantine")),
    )
    assert table.take("id int") and not table.take("id int")
    assert table.archive_taken() == 9
    assert to_sorted_tuples(table.rows("id int")) == [(1,), (2,), (3,), (4,), (5,)]
    assert {
        path.name: path.read_text()
        for path in (tmp_path / "quarantine/run=1").iterdir()
    } == invalid_files


def test_multiline_json_array_read_is_all_or_nothing_at_any_size(spark, tmp_path):
    def build_json_array(count):
        return json.dumps(
            [
                {"id": i, "note": '"}, {\\' + "x" * 1000, "in": [{}, {}]}
                for i in range(count)
            ],
            indent=1,
        )

    # Each variant is deliberately corrupted far from the start of the file.
    valid_json = build_json_array(3000)
    corrupted_documents = [
        valid_json[:-1],
        valid_json[:-1] + ",]",
        valid_json + "[]",
        valid_json.replace('"id": 2000', '"id": "x"'),
    ]
    invalid_files = {
        f"bad {i}.json": text for i, text in enumerate(corrupted_documents)
    }
    landing_dir = write_files(
        tmp_path, {"large.json": build_json_array(130_000)} | invalid_files
    )
    assert (tmp_path / "large.json").stat().st_size > 128 << 20
    result = read_and_validate_json(spark, landing_dir, "id int")
    assert to_sorted_tuples(result.unreadable) == to_sorted_tuples(zip(invalid_files))
    assert to_sorted_tuples(
        result.objects.agg(F.count("*"), F.count_distinct("id"))
    ) == [(130_000, 130_000)]


def test_life_table_accepts_loads_with_different_null_columns(spark, tmp_path):
    header = "date,serial_number,model,failure,smart_1_raw,smart_2_raw\n"
    for name, report in (
        ("first", "2018-01-01,a,m,1,7,\n"),
        ("second", "2018-01-02,b,m,1,,8\n"),
    ):
        life_df = load_life_table(
            spark,
            write_files(tmp_path / name, {"reports.csv": header + report}),
            "drifting",
        )
    assert to_sorted_tuples(
        life_df.select("serial_number", "smart_1_raw", "smart_2_raw")
    ) == [("a", 7, None), ("b", None, 8)]


def test_header_check_does_not_read_data_rows(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "huge.csv": 'a,"b, c",a,\n',
            "deeper/same.csv": 'a,"b, c",a,\n"',
            "other.csv": "A",
        },
    )
    # Create a sparse file that is too large to be read as a single line.
    os.truncate(tmp_path / "huge.csv", 1 << 33)
    assert to_sorted_tuples(
        check_trip_headers(spark, input_dir).drop("stackable", "is_standard")
    ) == [
        ("deeper/same.csv", ["a", "b, c", "a", ""], 2, "deeper/same.csv"),
        ("huge.csv", ["a", "b, c", "a", ""], 2, "deeper/same.csv"),
        ("other.csv", ["A"], 1, "other.csv"),
    ]
    os.truncate(tmp_path / "huge.csv", 0)


def test_files_are_ingested_exactly_once_despite_interruptions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table = IngestionTable(
        spark,
        str(landing_dir),
        f"{tmp_path}/table",
        f"{tmp_path}/archive",
        f"{tmp_path}/quarantine",
    )
    assert not table.take("id int")

    write_files(landing_dir, {"day 1/a.json": '{"id": 1}'})
    with pytest.raises(InterruptedError):
        table.take("id int", stop)
    assert table.archive_taken() == 0
    assert table.take("id int")
    assert not table.take("id int")

    write_files(landing_dir, {"b.json": '{"id": 2}'})
    assert table.archive_taken() == 1
    assert (tmp_path / "archive/run=1/day 1/a.json").exists()

    write_files(landing_dir, {"day 1/a.json": '{"id": 30}'})
    assert table.take("id int")
    assert table.archive_taken() == 2
    assert to_sorted_tuples(table.rows("id int, run int")) == [(1, 1), (2, 2), (30, 2)]


def test_scratch_files_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert storage.qualify_path(spark, file).startswith(
            storage.qualify_path(spark, scratch.shared_folder(spark))
        )
    assert not storage.exists(spark, file)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

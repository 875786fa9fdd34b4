"""Build a dirty copy of the test tables that still satisfies their key constraints."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sensorloom.sources.schemas import DRIVE_FEATURES, SENSOR_FIELDS, TABLES
from tests.building import encode

_NON_NULLABLE_COLUMNS = {
    "trips": {"trip_id", "source_file", "source_header"},
    "station_lists": {"id", "source_file", "line_no"},
    "address_points": {"point_id", "latitude", "longitude"},
    "landmarks": {"landmark_id"},
    "crimes": {"id"},
    "weather_hourly": {"time"},
    "trips_hourly": {"folder"},
    "drive_days": {"date", "serial_number", *DRIVE_FEATURES[1:]},
    "motion_readings": {"source_path", "row_index"},
    "subjects": {"code"},
}
_TABLES_WITH_DUPLICATES = {
    "trips",
    "trips_hourly",
    "drive_days",
    "motion_readings",
    "stream_records",
    "connection_events",
}

# Daylight saving time skips this hour in the test time zone.
_DST_GAP_START = datetime(2018, 3, 11, 2)
_ARRIVAL_TIME = datetime(2018, 5, 2, 12)


def _trips() -> list[dict]:
    hour = datetime(2018, 1, 10, 8)
    deadline = hour + timedelta(hours=25)
    return [
        {
            "start_time": _DST_GAP_START + timedelta(minutes=30),
            "end_time": _DST_GAP_START + timedelta(hours=1),
        },
        {
            "start_time": datetime(1969, 12, 31, 23, 59, 59, 999_999),
            "tripduration": "1,234.0",
        },
        {"start_time": hour, "end_time": deadline, "from_station_id": 3},
        {
            "start_time": hour,
            "end_time": deadline + timedelta(microseconds=1),
            "from_station_id": 3,
        },
        {
            "start_time": None,
            "from_station_id": None,
            "tripduration": "",
            "birthyear": math.nan,
        },
        {
            "from_station_id": 0,
            "from_station_name": ' a "b", c\nd\\ ',
            "to_station_name": "Ö😀",
            "gender": "",
        },
        {
            "trip_id": -1,
            "source_file": "trips 2018+q3 [50%].csv",
            "source_header": "a, b,,d,e,f,g,h,i,j,k,birthyear",
        },
    ]


def _station_lists() -> list[dict]:
    listings = [
        (9001, "Tie A", 30.0000005, -149.9999995),
        (9001, "Tie B", 30.0000012, -150.0000004),
        (9002, "Caf\u00e9", 10.0, 179.9999),
        (9002, "Cafe\u0301", 10.0001, 179.9999),
        (9003, "Moved quietly", 89.9999, 5.0),
        (9003, "Moved quietly", 1.0, 5.0),
        (9004, "", 30.0, -150.0),
        (9005, "Nowhere", math.nan, -150.0),
        (9006, "\uffff", 0.0, 0.0),
        (9006, "😀", -0.0000001, 0.0),
    ]
    return [
        dict(zip(TABLES["station_lists"], (*row, "stations_z.csv", line)))
        for line, row in enumerate(listings)
    ]


def _address_points() -> list[dict]:
    address = {
        "neighbourhood": "",
        "suburb": None,
        "city": "Edge",
        "county": "Edge",
        "postcode": "00001",
    }
    return [
        {
            "point_id": 9001,
            "latitude": 10.0,
            "longitude": -179.9999,
            "address": address,
        },
        {
            "point_id": 9003,
            "latitude": 89.9999,
            "longitude": -175.0,
            "address": address,
        },
        {"point_id": 9002, "latitude": 89.9999, "longitude": -175.0, "address": None},
    ]


def _landmarks() -> list[dict]:
    return [
        {"landmark_id": 9001, "latitude": 10.0, "longitude": 180.0},
        {"landmark_id": 9002, "latitude": math.inf},
    ]


def _crimes() -> list[dict]:
    return [
        {
            "id": 9001,
            "year": 2013,
            "latitude": -0.0000004,
            "longitude": 0.0000005,
            "location": "(0, 0)",
        },
        {
            "id": 9002,
            "year": 2019,
            "primary_type": "",
            "latitude": math.nan,
            "location": "?",
        },
        {"id": 9003, "year": 2015, "location": ""},
    ]


def _weather_hourly() -> list[dict]:
    return [
        {
            "time": datetime(1969, 12, 31, 23),
            "temp": math.nan,
            "snow": -math.inf,
            "rain": 1e-7,
        }
    ]


def _trips_hourly() -> list[dict]:
    rows = [
        ("2018-03-11 02:00:00", "all", "3"),
        ("2018-03-11 02:59:59.999999", "all", "004"),
        ("2018-03-13 01:00:00", "all", "0"),
        ("2018-02-30 01:00:00", "01234", "1"),
        ("2018-02-03 24:00:00", "01234", "1"),
        ("2018-02-03T01:00:00", "01234 ", "1"),
        ("2018-02-03 01:00:00", "01234", "-1"),
        ("2018-02-03 01:00:00", "", "1.0"),
        ("2018-02-03 01:00:00", "a, , b,c", "1" * 19),
        ("start_time", "only in a header", "trips"),
        (None, None, None),
    ]
    return [dict(zip(("start_time", "zip", "trips"), row)) for row in rows]


def _drive_days() -> list[dict]:
    days = [
        ("02-01", "1.0"),
        ("02-01", "0"),
        ("02-05", "1e0"),
        ("02-09", "n/a"),
        ("2-11", "0"),
    ]
    return [
        *(
            {"serial_number": "TWICE", "date": f"2018-{day}", "failure": failure}
            for day, failure in days
        ),
        {
            "serial_number": "twice",
            "date": "2018-02-28",
            "failure": "2",
            "smart_5_raw": "1e999",
            "model": "",
        },
        {
            "serial_number": "EARLY",
            "date": "2017-10-02",
            "failure": "+1",
            "smart_2_raw": "NaN",
            "smart_9_raw": "-1",
        },
    ]


def _motion_readings() -> list[dict]:
    sparse_rows = [
        {"source_path": "wlk_07/sub_099.csv", "row_index": i * 9_000 - 20_000}
        for i in range(70)
    ]
    unusual_paths = [
        "wlk_123/sub_1.csv",
        "WLK_1/sub_1.csv",
        "old/wlk_1/sub_1.csv",
        "sit_10/sub_1.csv",
        "jog_0/sub_1.csv",
    ]
    return [
        *(
            {**row, "gravity_x": math.nan if i == 30 else i / 100}
            for i, row in enumerate(sparse_rows)
        ),
        *({"source_path": path, "attitude_roll": 1e6} for path in unusual_paths),
    ]


def _subjects() -> list[dict]:
    return [{"code": 99, "weight": math.nan, "age": None}]


def _stream_records() -> list[dict]:
    demand = {"start_time": "2018-05-01 05:00:00", "zip": "01234", "trips": "4"}
    drive = {
        "date": "2018-03-12",
        "serial_number": "twice",
        "model": "m",
        **dict.fromkeys(DRIVE_FEATURES, "1"),
    }
    sensors = dict.fromkeys(SENSOR_FIELDS.values(), "0")
    motion = {"subject_id": "07", "test_trial_number": "1", "tick_num": "5", **sensors}
    labelled = {**motion, "test_type": "sit", "time_series_data": "2022-01-02 00:00:00"}
    # These malformed and edge-case payloads are synthetic test data.
    payloads = [
        ("demand", {**demand, "trips": 7, "zip": True}),
        (
            "demand",
            {**demand, "start_time": "2018-03-11 02:00:00.000001", "zip": 'new "\\ ü'},
        ),
        ("demand", {**demand, "start_time": "2019-01-01 00:00:00"}),
        ("demand", demand),
        ("demand", demand),
        ("demand", {**demand, "zip": {"code": "01234"}}),
        ("demand", {**demand, "zip": '{"code": "01234"}'}),
        ("demand", {**demand, "zip": [], "trips": None}),
        ("demand", {"START_TIME": demand["start_time"], "zip": "01234", "trips": "4"}),
        (
            "demand",
            b'{"start_time": "2018-05-01 06:00:00", "zip": "01234", "trips": "4"} and more',
        ),
        ("demand", b"{'zip': '01234'}"),
        ("demand", [3, demand]),
        ("demand", []),
        ("demand", "[{}]"),
        ("weather", demand),
        (
            "drive",
            {
                **drive,
                "failure": 1,
                "smart_187_raw": "5",
                "": None,
                "a": {"": {"b": [1], "c": ""}, "d": {}},
            },
        ),
        ("drive", {**drive, "serial_number": "TWICE", "failure": "?"}),
        ("drive", {**drive, "smart_5_raw": "NaN"}),
        ("drive", b'{\r\n "serial_number": "\\u00e9\\n"\n}'),
        ("motion", labelled),
        ("motion", {**labelled, "subject_id": "7", "test_type": "std"}),
        (
            "motion",
            {**labelled, "tick_num": "9", "test_type": "", "attitude": {"roll": "1"}},
        ),
        ("motion", {**motion, "tick_num": "6"}),
        ("motion", b"\xff\xfe{}"),
    ]
    return [
        {
            "sequence_number": 30_000 + 2_000 * i,
            "stream_name": name,
            "arrived_at": _ARRIVAL_TIME,
            "data": encode(payload),
        }
        for i, (name, payload) in enumerate(payloads)
    ]


def _connection_events() -> list[dict]:
    earlier = _ARRIVAL_TIME - timedelta(days=30)
    events = [
        ("just in time", "connect", _ARRIVAL_TIME),
        ("just left", "connect", earlier),
        ("just left", "gone", _ARRIVAL_TIME),
        ("back at once", "disconnect", earlier),
        ("back at once", "connect", earlier),
        ("back at once", "ping", _ARRIVAL_TIME),
        ("logged late", "disconnect", _ARRIVAL_TIME),
        ("logged late", "connect", earlier),
    ]
    rows = [
        (*event, stream) for stream in ("demand", "drive", "motion") for event in events
    ]
    columns = ("connection_id", "event_type", "event_time", "stream_name")
    return [
        {"event_id": 90_000 + i, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]


_EDGE_CASE_BUILDERS = {
    "trips": _trips,
    "station_lists": _station_lists,
    "address_points": _address_points,
    "landmarks": _landmarks,
    "crimes": _crimes,
    "weather_hourly": _weather_hourly,
    "trips_hourly": _trips_hourly,
    "drive_days": _drive_days,
    "motion_readings": _motion_readings,
    "subjects": _subjects,
    "stream_records": _stream_records,
    "connection_events": _connection_events,
}


def write_dirty_tables(source: Path, target: Path) -> None:
    """Copy each table, adding edge cases derived from its first row plus random nulls and duplicates."""
    rng = random.Random(7)
    for name, columns in TABLES.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        edge_case_rows = [
            {**rows[0], **overrides} for overrides in _EDGE_CASE_BUILDERS[name]()
        ]
        if nullable := [
            column
            for column in columns
            if column not in _NON_NULLABLE_COLUMNS.get(name, columns)
        ]:
            for row in rng.sample(rows, len(rows) // 100):
                row[rng.choice(nullable)] = None
        rows += edge_case_rows
        if name in _TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                target / f"{name}.parquet/{part}.parquet",
            )

"""Schemas of the raw input tables."""

from __future__ import annotations

from collections.abc import Mapping

from sensorloom.functions.values import quoted

# The nine hourly weather measurements.
WEATHER_VALUES = (
    "temp",
    "rel_humidity",
    "dewpoint",
    "apparent_temp",
    "precip",
    "rain",
    "snow",
    "cloudcover",
    "windspeed",
)

# The twelve columns of a trip file, in file order.
TRIP_COLUMNS = {
    "trip_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "bikeid": "bigint",
    "tripduration": "string",
    "from_station_id": "bigint",
    "from_station_name": "string",
    "to_station_id": "bigint",
    "to_station_name": "string",
    "usertype": "string",
    "gender": "string",
    "birthyear": "double",
}

# S.M.A.R.T. attributes reported as both normalized and raw values, and those reported as raw values only.
_PAIRED_ATTRIBUTES = (1, 2, 3, 4, 5, 7, 9, 10, 12, 194, 197, 198, 199)
_RAW_ATTRIBUTES = (187, 188, 192, 193, 240, 241, 242, 255)

DRIVE_MEASURES = (
    "capacity_bytes",
    "failure",
    *(
        f"smart_{attribute_id}_{suffix}"
        for attribute_id in sorted(_PAIRED_ATTRIBUTES + _RAW_ATTRIBUTES)
        for suffix in (
            ("normalized", "raw") if attribute_id in _PAIRED_ATTRIBUTES else ("raw",)
        )
    ),
)

# Measurements that every drive sends on the stream, used as features by the drive lifetime models.
DRIVE_FEATURES = (
    "capacity_bytes",
    "smart_1_normalized",
    "smart_1_raw",
    "smart_3_normalized",
    "smart_3_raw",
    "smart_4_raw",
    "smart_5_raw",
    "smart_7_normalized",
    "smart_9_normalized",
    "smart_9_raw",
    "smart_12_raw",
    "smart_194_normalized",
    "smart_194_raw",
    "smart_197_raw",
    "smart_199_raw",
)

# A phone's four sensor vectors and their components.
SENSOR_VECTORS = {
    "attitude": ("attitude_roll", "attitude_pitch", "attitude_yaw"),
    "gravity": ("gravity_x", "gravity_y", "gravity_z"),
    "rotation_rate": ("rotation_rate_x", "rotation_rate_y", "rotation_rate_z"),
    "user_acceleration": (
        "user_acceleration_x",
        "user_acceleration_y",
        "user_acceleration_z",
    ),
}
SENSORS = tuple(sensor for vector in SENSOR_VECTORS.values() for sensor in vector)

# Maps each sensor column to the field name that phones use in file headers and payloads.
SENSOR_FIELDS = {
    "attitude_roll": "attitude.roll",
    "attitude_pitch": "attitude.pitch",
    "attitude_yaw": "attitude.yaw",
    "gravity_x": "gravity.x",
    "gravity_y": "gravity.y",
    "gravity_z": "gravity.z",
    "rotation_rate_x": "rotationRate.x",
    "rotation_rate_y": "rotationRate.y",
    "rotation_rate_z": "rotationRate.z",
    "user_acceleration_x": "userAcceleration.x",
    "user_acceleration_y": "userAcceleration.y",
    "user_acceleration_z": "userAcceleration.z",
}

_COORDINATE_COLUMNS = {"latitude": "double", "longitude": "double"}

TABLES: dict[str, dict[str, str]] = {
    "trips": {**TRIP_COLUMNS, "source_file": "string", "source_header": "string"},
    "station_lists": {
        "id": "bigint",
        "name": "string",
        **_COORDINATE_COLUMNS,
        "source_file": "string",
        "line_no": "bigint",
    },
    "address_points": {
        "point_id": "bigint",
        **_COORDINATE_COLUMNS,
        "address": "struct<neighbourhood:string,suburb:string,city:string,county:string,postcode:string>",
    },
    "landmarks": {
        "landmark_id": "bigint",
        "landmark_name": "string",
        **_COORDINATE_COLUMNS,
    },
    "crimes": {
        "id": "bigint",
        "primary_type": "string",
        **_COORDINATE_COLUMNS,
        "year": "int",
        "location": "string",
    },
    "weather_hourly": {
        "time": "timestamp_ntz",
        **dict.fromkeys(WEATHER_VALUES, "double"),
    },
    "trips_hourly": dict.fromkeys(
        ("row_index", "start_time", "zip", "trips", "folder"), "string"
    ),
    "drive_days": dict.fromkeys(
        ("date", "serial_number", "model", *DRIVE_MEASURES), "string"
    ),
    "motion_readings": {
        "source_path": "string",
        "row_index": "bigint",
        **dict.fromkeys(SENSORS, "double"),
    },
    "subjects": {
        "code": "bigint",
        "weight": "double",
        "height": "double",
        "age": "int",
        "gender": "int",
    },
    "stream_records": {
        "sequence_number": "bigint",
        "stream_name": "string",
        "shard_key": "string",
        "arrived_at": "timestamp_ntz",
        "data": "string",
    },
    "connection_events": {
        "event_id": "bigint",
        "connection_id": "string",
        "stream_name": "string",
        "event_type": "string",
        "event_time": "timestamp_ntz",
    },
}

# Tables that need no cleaning because the transport layer populates every field.
ENVELOPE_TABLES = ("stream_records", "connection_events")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )

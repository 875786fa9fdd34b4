"""DuckDB SQL reference queries for the motion jobs."""

from __future__ import annotations

from sensorloom.plans.motion.live import DISPLAY_FIELDS
from sensorloom.plans.records.sql import COMPLETE_MOTION_RECORDS, select_landed_payloads
from sensorloom.plans.sql_terms import expand_template, finite_or_null
from sensorloom.sources.schemas import SENSOR_VECTORS, SENSORS

_PATH_PATTERN = r"'(dws|ups|wlk|jog|sit|std)_(\d{1,2})/sub_(\d{1,18})\.csv'"
_SENSORS = expand_template("@", SENSORS)
_HAS_ALL_SENSORS = expand_template("@ IS NOT NULL", SENSORS, " AND ")
_IS_TRAINING_TRIAL = "test_trial_number BETWEEN 1 AND 9"
_RAW_READINGS = f"SELECT source_path, row_index, {expand_template(finite_or_null('@') + ' AS @', SENSORS)} FROM motion_readings"
_MAGNITUDES = ", ".join(
    f"sqrt({expand_template('@ * @', components, ' + ')}) AS {name}"
    for name, components in SENSOR_VECTORS.items()
)

TRIAL_READINGS = f"""
SELECT source_path, tick_num, regexp_extract(source_path, {_PATH_PATTERN}, 1) AS test_type,
    regexp_extract(source_path, {_PATH_PATTERN}, 2)::INT AS test_trial_number,
    regexp_extract(source_path, {_PATH_PATTERN}, 3)::BIGINT AS subject_id, tick_num / 50 AS time_since_start,
    TIMESTAMP '2022-01-01' + to_milliseconds(20 * tick_num) AS time_series_data, {_SENSORS}, {_MAGNITUDES}
FROM (WITH trials AS MATERIALIZED (SELECT DISTINCT * FROM ({_RAW_READINGS}) WHERE regexp_full_match(source_path, {_PATH_PATTERN}))
    SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY row_index) - 1 AS tick_num FROM trials)"""

ASSEMBLED_READINGS = f"""
SELECT r.*, {expand_template(finite_or_null("@") + " AS @", ("weight", "height"))}, age, gender
FROM ({TRIAL_READINGS}) r LEFT JOIN subjects ON code = subject_id"""

NULL_PROFILE = f"""
WITH assembled AS ({ASSEMBLED_READINGS})
SELECT column_name, filled_rows, (SELECT count(*) FROM assembled) - filled_rows AS null_rows
FROM (SELECT count(COLUMNS(*)) FROM assembled) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))"""

FILE_AUDIT = f"""
SELECT source_path, regexp_full_match(source_path, {_PATH_PATTERN}) AS is_trial, count(*) AS raw_rows,
    count(DISTINCT row_index) AS readings, max(row_index) - min(row_index) + 1 - readings AS missing_indexes,
    count(DISTINCT row_index) FILTER (NOT ({_HAS_ALL_SENSORS})) AS null_readings
FROM ({_RAW_READINGS}) GROUP BY source_path"""

ACTIVITY_STATISTICS = f"WITH readings AS ({TRIAL_READINGS})" + expand_template(
    """
    SELECT test_type, '@' AS measure, count(@) AS readings, count(*) - count(@) AS null_readings,
        round(min(@), 5) AS min_value, round(max(@), 5) AS max_value, round(avg(@), 5) AS mean_value
    FROM readings GROUP BY test_type""",
    SENSOR_VECTORS,
    " UNION ALL ",
)

ACCELERATION_CURVES = f"""
SELECT source_path, tick_num, test_type, test_trial_number, subject_id, time_since_start,
    user_acceleration_x, user_acceleration_y, user_acceleration_z, user_acceleration
FROM ({TRIAL_READINGS}) WHERE test_type IN ('sit', 'dws')
QUALIFY test_trial_number = min(test_trial_number) OVER (PARTITION BY test_type)"""


def _scaled(query: str) -> str:
    bounds_query = f"SELECT {expand_template('min(@) AS lo_@, max(@) AS hi_@', SENSORS)} FROM ({TRIAL_READINGS}) WHERE {_IS_TRAINING_TRIAL}"
    scale_template = "CASE WHEN hi_@ = lo_@ THEN 0 * r.@ - 1 ELSE 2 * (r.@ - lo_@) / (hi_@ - lo_@) - 1 END AS @"
    return f"SELECT r.* REPLACE ({expand_template(scale_template, SENSORS)}) FROM ({query}) r, ({bounds_query})"


def _left_pad_window(window_col: str) -> str:
    return f"list_transform(range(50 - len({window_col})), lambda i: repeat([0::DOUBLE], 12)) || {window_col}"


SCALED_READINGS = f"SELECT source_path, tick_num, {_IS_TRAINING_TRIAL} AS is_train, {_SENSORS} FROM ({_scaled(TRIAL_READINGS)})"

_VALID_READINGS = f"SELECT *, [{_SENSORS}] AS sensors FROM ({_scaled(TRIAL_READINGS)}) WHERE {_HAS_ALL_SENSORS}"

_TRAILING_WINDOWS = f"""
SELECT *, list(sensors) OVER recent AS held, min(tick_num) OVER recent AS start_tick
FROM ({_VALID_READINGS}) WINDOW recent AS (PARTITION BY source_path ORDER BY tick_num ROWS 49 PRECEDING)"""

TRAINING_WINDOWS = f"""
SELECT source_path, tick_num AS end_tick, start_tick, test_trial_number, test_type AS label, held AS features
FROM ({_TRAILING_WINDOWS}) WHERE len(held) = 50"""

SERVING_WINDOWS = f"""
SELECT source_path, tick_num, len(held)::INT AS collected, {_left_pad_window("held")} AS features FROM ({_TRAILING_WINDOWS})"""

KEYLESS_WINDOWS = f"""
SELECT row_number() OVER ahead - 1 AS row_position, source_path, tick_num AS start_tick, test_type AS label,
    (count(DISTINCT source_path) OVER ahead)::INT AS files, list(sensors) OVER ahead AS features
FROM ({_VALID_READINGS}) WHERE {_IS_TRAINING_TRIAL}
WINDOW ahead AS (ORDER BY test_trial_number, subject_id, source_path, tick_num
    ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
QUALIFY len(features) = 50"""

WINDOW_STATISTICS = f"""
SELECT source_path, end_tick, label, list_transform(curves, lambda c: list_avg(c)) AS means,
    list_transform(curves, lambda c: list_stddev_pop(c)) AS deviations,
    list_transform(curves, lambda c: list_min(c)) AS lows, list_transform(curves, lambda c: list_max(c)) AS highs
FROM (SELECT *, [{expand_template("list_transform(features, lambda reading: reading[@])", range(1, 13))}] AS curves
    FROM ({TRAINING_WINDOWS}))"""

ENCODED_LABELS = f"""
WITH readings AS ({TRIAL_READINGS}),
indexed AS (
    SELECT source_path, tick_num, test_type AS label, list_position(classes, test_type) - 1 AS label_index
    FROM readings, (SELECT list_sort(list(DISTINCT test_type)) AS classes FROM readings WHERE {_IS_TRAINING_TRIAL}))
SELECT *, list_transform(range(6), lambda i: coalesce(i = label_index, false)::INT) AS one_hot,
    if(label_index IS NULL, NULL, label) AS decoded
FROM indexed"""

NEAREST_MEAN_ACCURACY = f"""
WITH usable AS (SELECT * FROM ({TRIAL_READINGS}) WHERE {_HAS_ALL_SENSORS}),
centres AS (SELECT test_type, {expand_template("avg(@) AS @", SENSOR_VECTORS)} FROM usable WHERE {_IS_TRAINING_TRIAL} GROUP BY 1),
guesses AS (
    SELECT u.test_type,
        first(c.test_type ORDER BY {expand_template("pow(u.@ - c.@, 2)", SENSOR_VECTORS, " + ")}, c.test_type) AS guess
    FROM usable u LEFT JOIN centres c ON true WHERE u.test_trial_number BETWEEN 11 AND 16
    GROUP BY source_path, tick_num, u.test_type)
SELECT coalesce(test_type, 'all') AS label, count(*) AS readings, count(*) FILTER (hit) AS correct,
    correct / readings AS accuracy
FROM (SELECT test_type, guess = test_type AS hit FROM guesses) GROUP BY ROLLUP (test_type) HAVING count(*) > 0"""

LABELS_BY_POSITION = f"""
SELECT sequence_number, row_position, l.test_type AS label, l.test_type = r.test_type AS agrees
FROM (SELECT *, row_number() OVER (ORDER BY sequence_number) - 1 AS row_position FROM ({COMPLETE_MOTION_RECORDS})) r
    LEFT JOIN (SELECT test_type, row_number() OVER (ORDER BY source_path, tick_num) - 1 AS row_position
        FROM ({TRIAL_READINGS})) l USING (row_position)"""

STREAMED_WINDOWS = f"""
WITH checked AS (
    SELECT *, coalesce(tick_num > max(tick_num) OVER (PARTITION BY subject_id, test_trial_number
        ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS accepted
    FROM ({_scaled(COMPLETE_MOTION_RECORDS)})),
buffers AS (
    SELECT sequence_number, list([{_SENSORS}]) OVER (
        PARTITION BY subject_id, test_trial_number ORDER BY sequence_number ROWS 49 PRECEDING) AS held
    FROM checked WHERE accepted)
SELECT sequence_number, subject_id, test_trial_number, tick_num, accepted, len(held)::INT AS collected,
    CASE WHEN accepted THEN {_left_pad_window("held")} END AS features
FROM checked LEFT JOIN buffers USING (sequence_number)"""

MOTION_TRAINING_SET = f"""
SELECT * FROM (
    SELECT 'history' AS source, source_path AS recording, tick_num, time_series_data, test_type, {_SENSORS}
    FROM ({TRIAL_READINGS}) WHERE {_IS_TRAINING_TRIAL}
    UNION ALL
    SELECT 'landed', subject_id || '/' || test_trial_number, tick_num, time_series_data, test_type, {_SENSORS}
    FROM ({COMPLETE_MOTION_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY subject_id, test_trial_number, tick_num ORDER BY sequence_number) = 1)
WHERE time_series_data > TIMESTAMP '2022-01-01' AND time_series_data <= TIMESTAMP '2022-01-02'"""

LANDED_READINGS = select_landed_payloads("motion", DISPLAY_FIELDS)

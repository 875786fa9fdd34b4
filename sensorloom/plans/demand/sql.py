"""DuckDB SQL equivalents of the demand queries."""

from __future__ import annotations

from sensorloom.plans.places.sql import LANDMARK_ZIP_COUNTS
from sensorloom.plans.records.sql import COMPLETE_DEMAND_RECORDS
from sensorloom.plans.sql_terms import WEATHER, expand_template, integer, text, time
from sensorloom.plans.trips.sql import TRIPS_PER_HOUR_AND_ZIP
from sensorloom.sources.schemas import WEATHER_VALUES

DEMAND_FINAL_TABLE = f"""
SELECT d.*, coalesce(l.landmarks, 0) AS landmarks, w.* EXCLUDE (time),
    (dense_rank() OVER (ORDER BY zip) - 1)::INT AS zip_index
FROM ({TRIPS_PER_HOUR_AND_ZIP}) d JOIN ({WEATHER}) w ON w.time = d.start_time
    LEFT JOIN ({LANDMARK_ZIP_COUNTS}) l ON l.zip_code = d.zip"""

_TYPED_COLUMNS = f"{time('h.start_time')} AS start_time, {text('h.zip')} AS zip, {integer('h.trips')} AS trips"

TYPED_DEMAND = f"SELECT folder, {_TYPED_COLUMNS} FROM trips_hourly h WHERE h.start_time IS DISTINCT FROM 'start_time'"

_ZIP_CODES = f"""
SELECT zip, (row_number() OVER (ORDER BY zip) - 1)::INT AS zip_index, (count(*) OVER ())::INT AS code_length
FROM (SELECT DISTINCT zip FROM ({TYPED_DEMAND}) WHERE zip IS NOT NULL)"""


def _with_features(demand_sql: str) -> str:
    cyclical_columns = ", ".join(
        f"round({trig_fn}(2 * pi() * hours_since_start / {period_hours}), 6) AS {cycle}_{trig_fn}"
        for cycle, period_hours in (("year", 8760), ("week", 168), ("day", 24))
        for trig_fn in ("sin", "cos")
    )
    return f"""
    SELECT *, {cyclical_columns} FROM (
        SELECT d.*, l.landmarks, w.* EXCLUDE (time), z.zip_index,
            (epoch_us(d.start_time) - (SELECT epoch_us(min(start_time)) FROM ({TYPED_DEMAND}))) / 3.6e9
                AS hours_since_start
        FROM ({demand_sql}) d LEFT JOIN ({WEATHER}) w ON w.time = d.start_time
            LEFT JOIN ({LANDMARK_ZIP_COUNTS}) l ON l.zip_code = d.zip LEFT JOIN ({_ZIP_CODES}) z ON z.zip = d.zip)"""


HISTORY_FEATURES = _with_features(
    f"SELECT start_time, zip, trips FROM ({TYPED_DEMAND})"
)

STREAMED_FEATURES = _with_features(
    f"SELECT sequence_number, start_time, zip, trips FROM ({COMPLETE_DEMAND_RECORDS})"
)

DEMAND_TRAINING_SET = f"""
SELECT * FROM (
    SELECT 'history' AS source, * FROM ({HISTORY_FEATURES})
    UNION ALL SELECT 'landed', * EXCLUDE (sequence_number) FROM ({STREAMED_FEATURES}))
WHERE start_time > TIMESTAMP '2017-04-09' AND start_time <= TIMESTAMP '2018-04-09'"""

DEMAND_MODEL_MATRIX = f"""
WITH known AS (
    SELECT * FROM ({HISTORY_FEATURES})
    WHERE {expand_template("@ IS NOT NULL", ("start_time", "trips", *WEATHER_VALUES), " AND ")}),
listed AS (
    SELECT list(zip ORDER BY zip) AS zips
    FROM (SELECT zip FROM known WHERE zip IS NOT NULL GROUP BY zip ORDER BY sum(trips) DESC, zip LIMIT 57))
SELECT start_time, zip,
    [trips, coalesce(landmarks, 0), {expand_template("@", WEATHER_VALUES)}]::DOUBLE[]
    || list_transform(range(1, 58), lambda i: coalesce(zips[i] = zip, false)::DOUBLE)
    || [hours_since_start, year_sin, year_cos, week_sin, week_cos, day_sin, day_cos] AS features
FROM known, listed"""

ZIP_LOOKUP_MEMBERS = f"""
SELECT zip, (generate_subscripts(members, 1) - 1)::INT AS member_no, unnest(members) AS member, zip_index, code_length
FROM (SELECT *, string_split(zip, ', ') AS members FROM ({_ZIP_CODES}))"""

EARLIEST_DEMAND_ROWS = f"""
SELECT (row_number() OVER (ORDER BY start_time, zip NULLS LAST, trips NULLS LAST))::INT AS position,
    start_time, zip, trips
FROM ({TYPED_DEMAND}) WHERE start_time IS NOT NULL QUALIFY position <= 901"""

_HOURLY_TOTALS = f"""
SELECT zip, date_trunc('hour', start_time) AS start_time, sum(trips)::BIGINT AS trips
FROM (SELECT {_TYPED_COLUMNS} FROM (SELECT DISTINCT * REPLACE ({text("row_index")} AS row_index) FROM trips_hourly) h)
WHERE start_time IS NOT NULL AND zip IS NOT NULL AND trips IS NOT NULL GROUP BY 1, 2"""


def _fill_missing_hours(totals_sql: str) -> str:
    return f"""
    WITH totals AS ({totals_sql})
    SELECT zip, start_time, coalesce(totals.trips, 0) AS trips, totals.trips IS NULL AS is_filled
    FROM (SELECT zip, unnest(generate_series(min(start_time), max(start_time), INTERVAL 1 HOUR)) AS start_time
        FROM totals GROUP BY zip) LEFT JOIN totals USING (zip, start_time)"""


def _build_windows_query(series_sql: str) -> str:
    return f"""
    SELECT zip, start_time AS origin, start_time - INTERVAL 719 HOUR AS first_hour,
        list(trips) OVER (in_time ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) AS inputs,
        list(trips) OVER (in_time ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS labels
    FROM ({series_sql}) WINDOW in_time AS (PARTITION BY zip ORDER BY start_time)
    QUALIFY len(inputs) = 720 AND len(labels) = 24"""


DENSE_SERIES = _fill_missing_hours(_HOURLY_TOTALS)

FORECAST_WINDOWS = _build_windows_query(DENSE_SERIES)

DAILY_PROFILES = f"""
SELECT zip,
    {expand_template("coalesce(sum(trips) FILTER (hour(start_time) = @), 0)::BIGINT AS h@", (f"{h:02d}" for h in range(24)))}
FROM ({_HOURLY_TOTALS}) GROUP BY zip"""

TIME_SPLIT = f"""
SELECT zip, start_time, trips, row_position,
    CASE WHEN row_position < 7 * n // 10 THEN 'train' WHEN row_position < 9 * n // 10 THEN 'validation' ELSE 'test' END
        AS split
FROM (SELECT *, row_number() OVER (ORDER BY start_time, zip) - 1 AS row_position, count(*) OVER () AS n
    FROM ({DENSE_SERIES}))"""

SPLIT_WINDOWS = f"""
WITH hours AS ({TIME_SPLIT})
SELECT w.zip, origin, labels AS actual, inputs[697:] AS naive, a.split
FROM ({FORECAST_WINDOWS}) w JOIN hours a ON a.zip = w.zip AND a.start_time = origin + INTERVAL 1 HOUR
    JOIN hours b ON b.zip = w.zip AND b.start_time = origin + INTERVAL 24 HOUR AND b.split = a.split"""

NAIVE_FORECAST_ERRORS = f"""
SELECT if(zip IS NULL, 'all', 'zip') AS scope, coalesce(zip, 'all') AS zip, * EXCLUDE (zip)
FROM (SELECT zip, count(*) AS hours, count(*) FILTER (y = 0) AS zero_hours, avg(e * e) AS mse, avg(abs(e)) AS mae,
        100 * avg(abs(e) / nullif(y, 0)) AS mape, CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2
    FROM (SELECT zip, trips::DOUBLE AS y, y - lag(trips, 24) OVER (PARTITION BY zip ORDER BY start_time) AS e
        FROM ({DENSE_SERIES}))
    WHERE e IS NOT NULL GROUP BY ROLLUP (zip))
WHERE hours > 0"""

MERGED_HISTORY = f"""
SELECT * FROM (
    SELECT *, NULL::BIGINT AS sequence_number FROM ({_HOURLY_TOTALS})
    UNION ALL SELECT zip, date_trunc('hour', start_time), trips, sequence_number FROM ({COMPLETE_DEMAND_RECORDS}))
QUALIFY row_number() OVER (PARTITION BY zip, start_time ORDER BY sequence_number DESC NULLS LAST) = 1"""

WINDOWS_AFTER_RETRAINING = f"""
SELECT zip, origin, labels AS actual, inputs[697:] AS naive FROM ({_build_windows_query(_fill_missing_hours(MERGED_HISTORY))})
WHERE origin >= TIMESTAMP '2018-04-09' AND hour(origin) = 0"""

BUFFER_STATES = f"""
WITH offered AS (
    SELECT r.*, w.time IS NOT NULL AS has_weather
    FROM ({COMPLETE_DEMAND_RECORDS}) r LEFT JOIN ({WEATHER}) w
        ON w.time = r.start_time AND {expand_template("w.@ IS NOT NULL", WEATHER_VALUES, " AND ")}),
checked AS (
    SELECT *, coalesce(start_time <= max(start_time) FILTER (has_weather) OVER (
        PARTITION BY zip ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
    FROM offered),
buffers AS (
    SELECT zip, sequence_number, count(*) OVER held AS collected, min(start_time) OVER held AS oldest_time,
        sum(trips) OVER held AS buffer_trips
    FROM checked WHERE has_weather AND NOT late
    WINDOW held AS (PARTITION BY zip ORDER BY sequence_number ROWS 744 PRECEDING))
SELECT j.sequence_number, j.zip, j.start_time,
    CASE WHEN late THEN 'late' WHEN NOT has_weather THEN 'no_weather' WHEN b.collected = 745 THEN 'ready'
        ELSE 'collecting' END AS status,
    coalesce(b.collected, 0)::INT AS collected, oldest_time, coalesce(b.buffer_trips, 0)::BIGINT AS buffer_trips
FROM checked j ASOF LEFT JOIN buffers b ON b.zip = j.zip AND b.sequence_number <= j.sequence_number"""

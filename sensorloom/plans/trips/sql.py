"""DuckDB reference queries for the trip jobs."""

from __future__ import annotations

from sensorloom.plans.places.sql import LANDMARK_ZIP_COUNTS, STATION_GEOCODE
from sensorloom.plans.sql_terms import WEATHER
from sensorloom.sources.schemas import TRIP_COLUMNS

TRIP_HEADER_DRIFT = f"""
SELECT *, len(list_filter(range(1, 13), lambda i: column_names[i] IS DISTINCT FROM {list(TRIP_COLUMNS)}[i]))::INT
    AS renamed
FROM (SELECT source_header, string_split(source_header, ',') AS column_names, count(DISTINCT source_file) AS files,
        min(source_file) AS first_file, count(*) AS trip_rows
    FROM trips GROUP BY source_header)"""

TRIP_DEDUPE_FIRST = """
SELECT trip_id, source_file, start_time, end_time, bikeid, from_station_id, to_station_id,
    count(*) OVER (PARTITION BY trip_id) AS filings
FROM trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file, start_time NULLS LAST, end_time NULLS LAST,
    bikeid NULLS LAST, from_station_id NULLS LAST, to_station_id NULLS LAST) = 1"""

TRIP_ENRICH = f"""
WITH stations AS ({STATION_GEOCODE})
SELECT trip_id, date_trunc('hour', start_time) AS start_hour, from_station_id, a.name AS from_name,
    a.zip_code AS from_zip, to_station_id, b.name AS to_name, b.zip_code AS to_zip,
    coalesce(l.landmarks, 0) AS landmarks, w.* EXCLUDE (time)
FROM trips LEFT JOIN stations a ON a.id = from_station_id LEFT JOIN stations b ON b.id = to_station_id
    LEFT JOIN ({LANDMARK_ZIP_COUNTS}) l ON l.zip_code = a.zip_code
    LEFT JOIN ({WEATHER}) w ON w.time = date_trunc('hour', start_time)"""

TRIP_JOIN_AUDIT = f"""
SELECT source_file, count(*) AS trip_rows, count(*) FILTER (fate = 1) AS no_start,
    count(*) FILTER (fate = 2) AS no_station, count(*) FILTER (fate = 3) AS no_zip,
    count(*) FILTER (fate = 4) AS no_weather, count(*) FILTER (fate = 5) AS kept, sum(listings)::BIGINT AS raw_join_rows
FROM (SELECT t.source_file, (SELECT count(*) FROM station_lists WHERE id = t.from_station_id) AS listings,
        CASE WHEN start_time IS NULL THEN 1 WHEN s.id IS NULL THEN 2 WHEN s.zip_code IS NULL THEN 3
            WHEN w.time IS NULL THEN 4 ELSE 5 END AS fate
    FROM trips t LEFT JOIN ({STATION_GEOCODE}) s ON s.id = from_station_id
        LEFT JOIN weather_hourly w ON w.time = date_trunc('hour', start_time))
GROUP BY source_file"""

TRIPS_PER_HOUR_AND_ZIP = f"""
SELECT date_trunc('hour', start_time) AS start_time, zip_code AS zip, count(*) AS trips
FROM trips JOIN ({STATION_GEOCODE}) ON id = from_station_id
WHERE start_time IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1, 2"""

CLOSED_STATION_HOURS = """
WITH reported AS (
    SELECT from_station_id, date_trunc('hour', start_time) AS hour, hour + INTERVAL 25 HOUR AS deadline, end_time
    FROM trips WHERE from_station_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT from_station_id, hour AS start_time, count(*) AS trips
FROM reported WHERE end_time <= deadline AND deadline < (SELECT max(end_time) FROM reported) GROUP BY 1, 2"""

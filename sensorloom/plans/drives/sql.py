"""DuckDB SQL equivalents of the drive queries."""

from __future__ import annotations

from sensorloom.plans.drives.live import DISPLAY_FIELDS
from sensorloom.plans.records.sql import (
    COMPLETE_DRIVE_RECORDS,
    extract_field_text,
    select_landed_payloads,
)
from sensorloom.plans.sql_terms import date, expand_template, number, text
from sensorloom.sources.schemas import DRIVE_FEATURES, DRIVE_MEASURES, TABLES

TYPED_REPORTS = f"""
SELECT serial_number, {date("d.date")} AS date, {text("d.model")} AS model,
    {expand_template(number("d.@") + " AS @", DRIVE_MEASURES)}
FROM drive_days d WHERE {date("d.date")} IS NOT NULL"""


def with_life_labels(reports_sql: str) -> str:
    """Build a query that labels the reports of failed drives with remaining life in days."""
    return f"""
    SELECT *, max(date) OVER drive AS end_date, (end_date - date)::INT AS useful_life
    FROM ({reports_sql}) WINDOW drive AS (PARTITION BY serial_number) QUALIFY bool_or(failure = 1) OVER drive"""


REMAINING_LIFE = with_life_labels(
    f"SELECT serial_number, date, model, failure FROM ({TYPED_REPORTS})"
)

FLEET_SUMMARY = f"""
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS reports, count(DISTINCT serial_number) AS drives,
    count(DISTINCT serial_number) FILTER (failure = 1) AS failed_drives, count(DISTINCT model) AS models
FROM ({TYPED_REPORTS})"""

CLASS_BALANCE = f"""
SELECT failure, count(*) AS reports, count(*) / sum(count(*)) OVER () AS share
FROM ({TYPED_REPORTS}) WHERE failure IS NOT NULL GROUP BY failure"""

FAILURE_COUNTS = f"""
SELECT serial_number, count(*) AS reports, sum(failure) AS failures,
    count(DISTINCT date) FILTER (failure = 1) AS failure_days, min(date) FILTER (failure = 1) AS first_failure,
    max(date) AS end_date
FROM ({REMAINING_LIFE}) GROUP BY serial_number"""

INFERRED_TYPES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position,
        CASE WHEN count(cell) = 0 THEN 'string' WHEN bool_and(regexp_full_match(cell, '[+-]?\\d{{1,18}}')) THEN 'bigint'
            WHEN count({number("cell")}) = count(cell) THEN 'double'
            WHEN count({date("cell")}) = count(cell) THEN 'date' ELSE 'string' END AS inferred_type,
        count(cell) < count(*) AS has_nulls
    FROM (SELECT {text(name)} AS cell FROM drive_days WHERE date <> 'date')"""
    for position, name in enumerate(TABLES["drive_days"])
)

MEASURE_PROFILE = f"""
WITH dated AS MATERIALIZED (
    SELECT *, bool_or({number("failure")} = 1) OVER (PARTITION BY serial_number) AS failed
    FROM drive_days WHERE {date("date")} IS NOT NULL)""" + expand_template(
    f"""
    SELECT '@' AS column_name, count(*) AS reports, count(*) FILTER (cell IS NULL) AS missing,
        count(cell) FILTER (value IS NULL) AS unreadable,
        count(*) FILTER (failed AND value IS NULL) AS failed_drive_nulls,
        failed_drive_nulls = 0 AS usable, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT failed, {text("@")} AS cell, {number("@")} AS value FROM dated)""",
    DRIVE_MEASURES,
    " UNION ALL ",
)

_COMBINED_REPORTS = f"""
SELECT 'history' AS source, * FROM ({TYPED_REPORTS})
UNION ALL BY NAME
SELECT 'landed' AS source, *, {expand_template(number(extract_field_text("@")) + " AS @", ("smart_187_raw", "smart_22_raw"))}
FROM ({COMPLETE_DRIVE_RECORDS})"""

REPORT_UNION = f"""
SELECT source, serial_number, date, model, failure, smart_5_raw, smart_187_raw, smart_22_raw FROM ({_COMBINED_REPORTS})"""

_LAST_90_DAYS = (
    f"SELECT * FROM ({_COMBINED_REPORTS}) QUALIFY date > max(date) OVER () - 90"
)

RECENT_FAILURES = f"""
SELECT source, serial_number, date, {expand_template("@", DRIVE_FEATURES)}, useful_life FROM ({with_life_labels(_LAST_90_DAYS)})"""

LIFE_LABELS = f"SELECT DISTINCT serial_number, date, end_date, useful_life FROM ({with_life_labels(_COMBINED_REPORTS)})"

RUNNING_DRIVES = f"""
WITH reports AS ({TYPED_REPORTS})
SELECT serial_number, date, min(model) AS model FROM reports
WHERE date = (SELECT max(date) FROM reports) AND {expand_template("@ IS NOT NULL", DRIVE_FEATURES, " AND ")}
    AND serial_number NOT IN (SELECT serial_number FROM reports WHERE failure = 1)
GROUP BY serial_number, date"""

LANDED_REPORTS = select_landed_payloads("drive", DISPLAY_FIELDS)

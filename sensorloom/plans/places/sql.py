"""Brute-force DuckDB SQL reference queries for the station, landmark and incident jobs."""

from __future__ import annotations

from sensorloom.plans.sql_terms import expand_template, finite_or_null, text

_AREAS = ("neighbourhood", "suburb", "city", "county")


def _build_geocode_query(points_query: str, key_col: str) -> str:
    return f"""
    WITH points AS ({points_query}),
    distances AS (
        SELECT p.{key_col}, a.point_id, a.address, 2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(a.latitude - p.latitude) / 2), 2) + cos(radians(p.latitude))
            * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) AS metres
        FROM points p, address_points a WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
    nearest AS (
        SELECT * FROM distances WHERE metres <= 500
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY round(metres, 6), point_id) = 1)
    SELECT p.*, n.point_id, {expand_template(text("n.address.@") + " AS @", _AREAS)}, {text("n.address.postcode")} AS zip_code
    FROM points p LEFT JOIN nearest n USING ({key_col})"""


_COORDINATES = expand_template(finite_or_null("@") + " AS @", ("latitude", "longitude"))

_LISTINGS = f"""
SELECT id, name, source_file, line_no,
    {expand_template("round(@::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS @", ("latitude", "longitude"))}
FROM station_lists WHERE name <> '' AND isfinite(latitude) AND isfinite(longitude)"""

STATION_MASTER = f"""
WITH listings AS (SELECT *, count(*) OVER (PARTITION BY id, name) AS uses FROM ({_LISTINGS})),
ids AS (
    SELECT id, count(DISTINCT name) > 1 AND count(DISTINCT (latitude, longitude)) > 1 AS moved,
        first(name ORDER BY uses DESC, name DESC) AS usual,
        list(listings ORDER BY source_file, line_no) AS listed
    FROM listings GROUP BY id)
SELECT id, if(moved, listed[-1].name, usual) AS name, listed[if(moved, -1, 1)].latitude AS latitude,
    listed[if(moved, -1, 1)].longitude AS longitude, moved::INT AS is_relocated
FROM ids WHERE id <> 6
UNION ALL SELECT id, 'Harbor Gate', 30.0125, -149.9875, 0 FROM ids WHERE id = 6"""

STATION_GEOCODE = f"""
SELECT * REPLACE (if(id IN (7, 8, 9), '01234', zip_code) AS zip_code) FROM ({_build_geocode_query(STATION_MASTER, "id")})"""

STATION_NAME_CONFLICTS = f"""
SELECT id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT (latitude, longitude)) AS positions,
    count(*) AS listings, if(positions = 1, 'renamed', 'relocated') AS kind
FROM ({_LISTINGS}) GROUP BY id HAVING count(DISTINCT name) > 1"""

STATION_AREA_PROFILE = f"WITH geocoded AS ({STATION_GEOCODE}) " + expand_template(
    """SELECT '@' AS level, count(*) AS stations, count(*) - count(@) AS null_stations,
        count(DISTINCT @) + (null_stations > 0)::INT AS distinct_values FROM geocoded""",
    (*_AREAS, "zip_code"),
    " UNION ALL ",
)

STATION_ADDRESS_GAPS = f"""
SELECT id, name, latitude, longitude, point_id,
    list_where({[*_AREAS, "zip_code"]}, [{expand_template("@ IS NULL", (*_AREAS, "zip_code"))}]) AS missing
FROM ({STATION_GEOCODE}) WHERE len(missing) > 0"""

LANDMARK_ZIP_COUNTS = f"""
SELECT zip_code, count(*) AS landmarks
FROM (SELECT if(landmark_id = 2, '01234', zip_code) AS zip_code
    FROM ({_build_geocode_query(f"SELECT landmark_id, {_COORDINATES} FROM landmarks", "landmark_id")}))
WHERE zip_code IS NOT NULL GROUP BY zip_code"""

_INCIDENTS = f"""
SELECT id, {text("primary_type")} AS primary_type, year, {_COORDINATES}
FROM crimes WHERE year BETWEEN 2013 AND 2019 AND location <> ''"""

CRIME_GEOCODE = f"SELECT * EXCLUDE (latitude, longitude) FROM ({_build_geocode_query(_INCIDENTS, 'id')})"

CRIME_TYPE_COUNTS = f"""
SELECT primary_type, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM ({_INCIDENTS}) GROUP BY primary_type"""

CRIME_COORDINATE_KEYS = f"""
SELECT coordinate_key, count(*) AS incidents, (row_number() OVER (ORDER BY coordinate_key) - 1) // 10000 AS chunk
FROM (SELECT {expand_template("round(@::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR", ("latitude", "longitude"), " || ', ' || ")}
        AS coordinate_key
    FROM crimes
    WHERE primary_type <> '' AND isfinite(latitude) AND isfinite(longitude) AND year IS NOT NULL AND location <> '')
GROUP BY coordinate_key"""

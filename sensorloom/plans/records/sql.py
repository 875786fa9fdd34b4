"""DuckDB SQL reference queries for the raw record and connection event jobs."""

from __future__ import annotations

from sensorloom.plans import sql_terms
from sensorloom.plans.sql_terms import expand_template
from sensorloom.streaming.records import (
    DEMAND_SCHEMA,
    DRIVE_SCHEMA,
    STREAM_SCHEMAS,
    MOTION_SCHEMA,
    PayloadField,
    StreamSchema,
)

_PARSERS = {
    "string": str,
    "bigint": sql_terms.integer,
    "double": sql_terms.number,
    "date": sql_terms.date,
    "timestamp_ntz": sql_terms.time,
}

DECODED_RECORDS = """
SELECT *, json_type(doc) AS kind
FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc
    FROM (SELECT *, CASE WHEN is_base64 THEN try(decode(from_base64(data))) END AS text
        FROM (SELECT DISTINCT *, length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AS is_base64
            FROM stream_records)))"""


def extract_field_text(name: str, json_col: str = "doc") -> str:
    """Build a SQL expression that extracts a top-level scalar JSON field as text."""
    path = f"'$.\"{name}\"'"
    is_scalar = f"json_type({json_col}, {path}) NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN nullif(json_extract_string({json_col}, {path}), '') END"


def _parse_field(field: PayloadField) -> str:
    return _PARSERS[field.data_type](extract_field_text(field.name))


def _select_complete_records(layout: StreamSchema) -> str:
    select_list = ", ".join(
        f"{_parse_field(field)} AS {field.column}" for field in layout.fields
    )
    return f"""
    WITH objects AS MATERIALIZED (
        SELECT * FROM ({DECODED_RECORDS}) WHERE stream_name = '{layout.stream_name}' AND kind = 'OBJECT')
    SELECT * FROM (SELECT sequence_number, arrived_at, doc, {select_list} FROM objects)
    WHERE {expand_template("@ IS NOT NULL", (field.column for field in layout.required), " AND ")}"""


COMPLETE_DEMAND_RECORDS = _select_complete_records(DEMAND_SCHEMA)
COMPLETE_DRIVE_RECORDS = _select_complete_records(DRIVE_SCHEMA)
COMPLETE_MOTION_RECORDS = _select_complete_records(MOTION_SCHEMA)


def _build_field_error_case(layout: StreamSchema) -> str:
    has_missing_field = expand_template(
        """coalesce(doc ->> '$."@"', '') = ''""",
        (field.name for field in layout.required),
        " OR ",
    )
    has_invalid_value = " OR ".join(
        f"{_parse_field(field)} IS NULL" for field in layout.required
    )
    return f"""
    WHEN stream_name = '{layout.stream_name}' THEN
        CASE WHEN {has_missing_field} THEN 'missing_field' WHEN {has_invalid_value} THEN 'bad_value' END"""


DEAD_LETTERS = f"""
WITH decoded AS MATERIALIZED ({DECODED_RECORDS})
SELECT * FROM (
    SELECT sequence_number, stream_name,
        CASE WHEN stream_name NOT IN ('demand', 'drive', 'motion') THEN 'unknown_stream'
            WHEN NOT is_base64 THEN 'bad_base64' WHEN doc IS NULL THEN 'bad_json'
            WHEN kind <> 'OBJECT' THEN 'not_object' {"".join(map(_build_field_error_case, STREAM_SCHEMAS))} END AS reason,
        data
    FROM decoded)
WHERE reason IS NOT NULL"""

PAYLOAD_LEAVES = f"""
WITH RECURSIVE nodes AS (
    SELECT sequence_number, stream_name, NULL::VARCHAR AS field, doc::JSON AS node
    FROM ({DECODED_RECORDS}) WHERE kind = 'OBJECT'
    UNION ALL
    SELECT sequence_number, stream_name, concat_ws('.', field, child.key), child.value
    FROM nodes, json_each(node) child WHERE json_type(node) = 'OBJECT')
SELECT sequence_number, stream_name, field, CASE WHEN json_type(node) <> 'ARRAY' THEN node ->> '$' END AS value
FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'"""

UNWRAPPED_REQUESTS = f"""
WITH decoded AS MATERIALIZED ({DECODED_RECORDS}),
unquoted AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' AND json_valid(doc ->> '$') THEN doc ->> '$' END AS content FROM decoded),
shaped AS (
    SELECT *, CASE WHEN kind = 'OBJECT' THEN 'object' WHEN json_type(doc, '$[0]') = 'OBJECT' THEN 'array'
        WHEN json_type(content, '$[0]') = 'OBJECT' THEN 'quoted' ELSE 'other' END AS shape,
        CASE shape WHEN 'object' THEN doc::JSON WHEN 'array' THEN json_extract(doc, '$[0]')
            WHEN 'quoted' THEN json_extract(content, '$[0]') END AS request
    FROM unquoted)
SELECT sequence_number, stream_name, shape, len(json_keys(request))::INT AS field_count,
    CASE stream_name WHEN 'demand' THEN {extract_field_text("zip", "request")}
        WHEN 'drive' THEN {extract_field_text("serial_number", "request")}
        WHEN 'motion' THEN {extract_field_text("subject_id", "request")} END AS device
FROM shaped"""

CONNECTED_DASHBOARDS = """
SELECT stream_name, connection_id, event_time AS connected_at, event_id
FROM connection_events WHERE event_type IN ('connect', 'disconnect', 'gone')
QUALIFY row_number() OVER (PARTITION BY stream_name, connection_id ORDER BY event_time DESC, event_id DESC) = 1
    AND event_type = 'connect'"""


def select_landed_payloads(stream_name: str, fields: dict[str, str]) -> str:
    """Build a query for one stream's JSON object payloads, with ``fields`` extracted as text."""
    select_list = ", ".join(
        f"{extract_field_text(name)} AS {column}" for column, name in fields.items()
    )
    return f"""
    WITH decoded AS MATERIALIZED ({DECODED_RECORDS})
    SELECT sequence_number, arrived_at::DATE AS ingest_date, {select_list}, len(json_keys(doc))::INT AS field_count,
        trim(translate(doc, chr(13) || chr(10), '  ')) AS document
    FROM decoded WHERE stream_name = '{stream_name}' AND kind = 'OBJECT'"""


def join_recipients(records_query: str, stream_name: str) -> str:
    """Build a query joining each record to the stream's connections that were active as of its arrival time."""
    return f"""
    SELECT r.sequence_number, e.connection_id
    FROM ({records_query}) r JOIN connection_events e ON e.event_time <= r.arrived_at
    WHERE e.stream_name = '{stream_name}' AND e.event_type IN ('connect', 'disconnect', 'gone')
    GROUP BY 1, 2 HAVING arg_max(e.event_type, (e.event_time, e.event_id)) = 'connect'"""

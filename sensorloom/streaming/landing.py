"""Write full payloads to a landing zone, so downstream jobs can use fields that were not needed at ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.payloads import field_text
from sensorloom.sources.json_files import read_json_folder, read_valid_json
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.records import (
    StreamSchema,
    select_valid_records,
    consume_with_quarantine,
    decode,
    decoding_error,
    filter_by_stream,
    with_json_fields,
)
from sensorloom.streaming.sinks import INGEST_DATE, land_json_lines

# Schema of a JSON line in the landing zone. The payload is a nested object, read here as a JSON string.
LANDED_PAYLOAD_SCHEMA = (
    "sequence_number bigint, arrived_at timestamp_ntz, payload string"
)


def land_payload_batch(records_df: DataFrame, landing_dir: str, batch_id: int) -> None:
    """Write each record's payload ``text``, sequence number and arrival time to the landing zone."""
    json_line = F.concat(
        F.lit('{"sequence_number":'),
        F.col("sequence_number").cast("string"),
        F.lit(',"arrived_at":"'),
        F.col("arrived_at").cast("string"),
        F.lit('","payload":'),
        # In valid JSON, unescaped line breaks can only be whitespace, so they are safe to replace.
        F.replace(F.replace("text", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")),
        F.lit("}"),
    )
    land_json_lines(
        records_df.withColumn("line", json_line), "line", landing_dir, batch_id
    )


def land_payloads(
    spark: SparkSession,
    source: Feed,
    schema: StreamSchema,
    landing_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    """Ingest each JSON object of a stream exactly once, without field validation, and return all landed payloads."""
    consume_with_quarantine(
        source,
        filter_by_stream(source.read(spark, "stream_records"), schema),
        lambda records_df: decode(records_df, schema.names).withColumn(
            "reason", decoding_error()
        ),
        ["sequence_number", "arrived_at", "text"],
        quarantine_dir,
        lambda records_df, batch_id: land_payload_batch(
            records_df, landing_dir, batch_id
        ),
    )
    return read_json_folder(spark, landing_dir, LANDED_PAYLOAD_SCHEMA)


def read_landed_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the payloads in a landing directory, including files from other producers."""
    return read_valid_json(spark, landing_dir, LANDED_PAYLOAD_SCHEMA)


def parse_valid_payloads(landed_df: DataFrame, schema: StreamSchema) -> DataFrame:
    """Parse landed payloads into typed columns and keep only the valid records."""
    return select_valid_records(
        with_json_fields(landed_df.withColumnRenamed("payload", "text"), schema.names),
        schema,
    )


def describe_landed_payloads(
    landed_df: DataFrame, fields_by_column: Mapping[str, str]
) -> DataFrame:
    """Return each landed ``document`` with its ingest date, field count and the selected fields as strings."""
    return with_json_fields(landed_df.withColumnRenamed("payload", "text")).select(
        "sequence_number",
        F.col("arrived_at").cast("date").alias(INGEST_DATE),
        *(
            field_text("fields", field_name).alias(column)
            for column, field_name in fields_by_column.items()
        ),
        F.size("fields").alias("field_count"),
        F.col("text").alias("document"),
    )

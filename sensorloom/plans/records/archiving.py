"""Ingest delivered files of raw records into a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.intake import IngestionTable

log = logging.getLogger(__name__)

DELIVERED_RECORD_SCHEMA = (
    "sequence_number bigint, stream_name string, arrived_at timestamp_ntz, data string"
)


def take_delivered_records(
    spark: SparkSession,
    landing: str,
    table: str,
    archive: str,
    quarantine: str,
    run: int | None = None,
) -> DataFrame:
    """Append records from newly landed JSON files to a table, then archive or quarantine the files."""
    ingestion_table = IngestionTable(spark, landing, table, archive, quarantine)
    ingestion_table.take(DELIVERED_RECORD_SCHEMA, run=run)
    log.info("Archived %d files", ingestion_table.archive_taken())
    return ingestion_table.rows(f"{DELIVERED_RECORD_SCHEMA}, run int")

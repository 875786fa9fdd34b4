"""Raw record and connection event queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.records.inspection import (
    describe_requests,
    flatten_payloads,
    unwrap_requests,
)
from sensorloom.plans.records.routing import route_dead_letters, shard_by_device
from sensorloom.sources.scratch import new_scratch_path
from sensorloom.sources.tables import load_table
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.subscribers import maintain_registry


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON object payloads to one row per leaf, keyed by dotted path."""
    return flatten_payloads(load_table(spark, data_dir, "stream_records"))


def request_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload format, field count and device ID of each record's request."""
    return describe_requests(
        unwrap_requests(load_table(spark, data_dir, "stream_records"))
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return those that were quarantined."""
    source = Feed.of_table(spark, data_dir, "stream_records")
    return route_dead_letters(
        spark,
        source,
        new_scratch_path(spark, "passed"),
        new_scratch_path(spark, "quarantine"),
    )


def stream_device_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's shard and per-device offset."""
    sharded = shard_by_device(
        spark,
        Feed.of_table(spark, data_dir, "stream_records"),
        new_scratch_path(spark, "shards"),
    )
    return sharded.drop("arrived_at", "data")


def subscriber_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all connection events and return the dashboards that are still connected."""
    return maintain_registry(
        spark,
        Feed.of_table(spark, data_dir, "connection_events"),
        new_scratch_path(spark, "registry"),
    )

"""Streaming jobs for dead-letter routing and sharding by device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.joins import join_dimension
from sensorloom.operators.ordering import number_within
from sensorloom.session import run_concurrently
from sensorloom.sources.keyed_table import KeyedTable, key_bucket
from sensorloom.sources.schemas import TABLES, to_ddl
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.records import (
    STREAM_SCHEMAS,
    QUARANTINE_SCHEMA,
    consume_with_quarantine,
    decode,
    decoding_error,
    field_validation_error,
)
from sensorloom.streaming.redeliveries import for_each_deduplicated_batch
from sensorloom.streaming.sinks import append_parquet, read_parquet_batches

_RECORD_SCHEMA = TABLES["stream_records"]
_DEVICE_KEY = ["stream_name", "shard_key"]
_SENT_COUNTS_SCHEMA = "stream_name string, shard_key string, sent bigint"


def route_dead_letters(
    spark: SparkSession, feed: Feed, passed: str, quarantine: str
) -> DataFrame:
    """Write valid records from all streams to ``passed`` and quarantine the rest with a rejection reason."""
    stream_name = F.col("stream_name")
    reason = F.coalesce(
        F.when(
            ~stream_name.isin(*(schema.stream_name for schema in STREAM_SCHEMAS)),
            "unknown_stream",
        ),
        decoding_error(),
        *(
            F.when(stream_name == schema.stream_name, field_validation_error(schema))
            for schema in STREAM_SCHEMAS
        ),
    )
    required_fields = [
        field.name for schema in STREAM_SCHEMAS for field in schema.required
    ]
    consume_with_quarantine(
        feed,
        feed.read(spark, "stream_records"),
        lambda records: decode(records, required_fields).withColumn("reason", reason),
        list(_RECORD_SCHEMA),
        quarantine,
        lambda valid_records, batch_id: append_parquet(valid_records, passed, batch_id),
    )
    return read_parquet_batches(spark, quarantine, QUARANTINE_SCHEMA)


def shard_by_device(
    spark: SparkSession, feed: Feed, output: str, shards: int = 16
) -> DataFrame:
    """Write records hash-partitioned by device, assigning each a per-device offset in sequence order."""
    counts_table = KeyedTable(
        spark,
        feed.state_folder("sent"),
        _SENT_COUNTS_SCHEMA,
        _DEVICE_KEY,
        key_bucket(_DEVICE_KEY, feed.state_buckets),
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        previous_counts = counts_table.read(before=batch_id, matching=records)
        base_offset = F.coalesce("sent", F.lit(0))
        sharded = join_dimension(
            number_within(records, _DEVICE_KEY, "sequence_number", "in_batch"),
            previous_counts,
            _DEVICE_KEY,
        ).select(
            *_RECORD_SCHEMA,
            (base_offset + F.col("in_batch")).alias("device_position"),
            F.pmod(F.xxhash64(*_DEVICE_KEY), F.lit(shards)).cast("int").alias("shard"),
        )
        counts = join_dimension(
            records.groupBy(*_DEVICE_KEY).count(), previous_counts, _DEVICE_KEY
        )
        run_concurrently(
            spark,
            lambda: append_parquet(sharded, output, batch_id, partition="shard"),
            lambda: counts_table.upsert(
                counts.withColumn("sent", base_offset + F.col("count")), batch_id
            ),
        )

    for_each_deduplicated_batch(feed, feed.read(spark, "stream_records"), process_batch)
    counts_table.settle()
    return read_parquet_batches(
        spark,
        output,
        to_ddl({**_RECORD_SCHEMA, "device_position": "bigint", "shard": "int"}),
    )

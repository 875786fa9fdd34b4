"""Track dashboard connections and route predictions to the active ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import epoch_micros, from_epoch_micros, epoch_weeks
from sensorloom.functions.values import floor_divide
from sensorloom.operators.aggregates import last_per_key
from sensorloom.operators.columns import union_by_name
from sensorloom.operators.ordering import (
    RANGE_BLOCK_COL,
    with_preceding_aggregates,
    with_range_block,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.keyed_table import KeyedTable, key_bucket
from sensorloom.sources.schemas import TABLES, to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.streaming.feeds import Feed, to_glob_pattern
from sensorloom.streaming.sinks import append_parquet, read_parquet_batches

CONNECT = "connect"
EVENT_TYPES = (CONNECT, "disconnect", "gone")
SEND_ACTION = "send_prediction"

_CONNECTION_KEY = ["stream_name", "connection_id"]
_EVENTS_SCHEMA = to_ddl(TABLES["connection_events"])
_REGISTRY_SCHEMA = "stream_name string, connection_id string, connected_at timestamp_ntz, event_id bigint"
_INTERVALS_SCHEMA = "connection_id string, event_id bigint, last_week bigint, opened timestamp_ntz, closed timestamp_ntz"
_INTERVAL_KEY = ["connection_id", "event_id", "last_week"]
_OPEN_INTERVAL_SENTINEL = 1 << 31
_MESSAGES_PER_BLOCK = 256


def maintain_registry(spark: SparkSession, feed: Feed, registry: str) -> DataFrame:
    """Update the registry of connected dashboards from their connect, disconnect and gone events.

    The latest event of a closed connection is retained in state next to the checkpoint, so that an older,
    late-arriving connect event cannot reopen it.
    """
    bucket = key_bucket(_CONNECTION_KEY, feed.state_buckets)
    latest_events_table = KeyedTable(
        spark,
        feed.state_folder("latest_events"),
        _EVENTS_SCHEMA,
        _CONNECTION_KEY,
        bucket,
    )
    registry_table = KeyedTable(
        spark, registry, _REGISTRY_SCHEMA, _CONNECTION_KEY, bucket
    )

    def upsert_batch(events_df: DataFrame, batch_id: int) -> None:
        existing_df = latest_events_table.read(before=batch_id, matching=events_df)
        latest_df = materialize(
            last_per_key(
                events_df.unionByName(existing_df),
                _CONNECTION_KEY,
                ["event_time", "event_id"],
            )
        )
        latest_events_table.upsert(latest_df, batch_id)
        registry_table.upsert(
            latest_df.withColumnRenamed("event_time", "connected_at"),
            batch_id,
            remove=F.col("event_type") != CONNECT,
        )

    feed.for_each_batch(
        feed.read(spark, "connection_events").filter(
            F.col("event_type").isin(*EVENT_TYPES)
        ),
        upsert_batch,
    )
    latest_events_table.settle()
    registry_table.settle()
    return registry_table.read()


def build_connection_intervals(events_df: DataFrame) -> DataFrame:
    """Build each connection's active ``[opened, closed)`` intervals from the distinct events of one stream.

    ``closed`` is null while an interval is still open. A connection's intervals never overlap.
    """
    # In reverse chronological order, the maximum preceding negated timestamp belongs to the next event.
    negated_micros = -epoch_micros("event_time")
    order_by = [negated_micros, F.col("event_id").desc()]
    blocked_df = with_range_block(events_df, ["connection_id"], order_by)
    with_next_df = with_preceding_aggregates(
        blocked_df,
        ["connection_id"],
        order_by,
        F.col(RANGE_BLOCK_COL),
        maxima={"next": negated_micros},
    )
    closed_at = from_epoch_micros(-F.col("next"))
    return with_next_df.filter(F.col("event_type") == CONNECT).select(
        "connection_id",
        "event_id",
        F.coalesce(epoch_weeks(closed_at), F.lit(_OPEN_INTERVAL_SENTINEL)).alias(
            "last_week"
        ),
        F.col("event_time").alias("opened"),
        closed_at.alias("closed"),
    )


def route_messages(messages_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return one row per message and ``connection_id`` that is active at the message's ``arrived_at``.

    Messages and interval endpoints are sorted together by time, which maps each interval to a range of message
    positions. The range join is binned into small blocks, which minimises non-matching pairs and avoids key skew.
    """
    endpoints_df = intervals_df.select(
        "connection_id",
        "event_id",
        F.posexplode(F.array("opened", "closed")).alias("side", "at"),
    )
    arrivals_df = messages_df.select("sequence_number", F.col("arrived_at").alias("at"))
    # Endpoints have a null sequence number, so they sort before messages with the same timestamp.
    order_by = [F.col("at").asc_nulls_last(), "sequence_number", "event_id"]
    timeline_df = with_range_block(
        union_by_name([endpoints_df, arrivals_df]), [], order_by
    )
    is_message = F.col("sequence_number").isNotNull()
    positions_df = with_preceding_aggregates(
        timeline_df,
        [],
        order_by,
        F.col(RANGE_BLOCK_COL),
        sums={"place": is_message.cast("int")},
    )

    first_pos = F.col("first")
    last_pos = F.col("last")
    block_ids = F.sequence(
        floor_divide(first_pos, _MESSAGES_PER_BLOCK),
        floor_divide(last_pos, _MESSAGES_PER_BLOCK),
    )
    ranges_df = (
        positions_df.filter(~is_message)
        .groupBy("connection_id", "event_id")
        .agg(F.min("place").alias("first"), (F.max("place") - 1).alias("last"))
        .filter(first_pos <= last_pos)
        .withColumn("block", F.explode(block_ids))
    )
    numbered_df = messages_df.join(
        positions_df.select("sequence_number", "place"), "sequence_number"
    )
    return (
        numbered_df.withColumn("block", floor_divide("place", _MESSAGES_PER_BLOCK))
        .join(ranges_df, "block")
        .filter(F.col("place").between(first_pos, last_pos))
        .select(*messages_df.columns, "connection_id")
    )


class Outbox:
    """Outbox of predictions addressed to one stream's dashboards, for delivery by a gateway.

    Connection intervals are stored in the state of the ``feed``'s job, partitioned by end week. Before each batch
    is routed, new event log files are ingested and intervals are recomputed for the affected connections only.

    Args:
        connection_events: Path to the Parquet log of connection events.
        folder: Output folder for the messages.
        content: Schema of the message payload, as a mapping of column names to types.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        stream_name: str,
        connection_events: str,
        folder: str,
        content: dict[str, str],
    ) -> None:
        self._spark = spark
        self._stream_name = stream_name
        self._folder = folder
        self._content = content
        self._layout = {
            "sequence_number": "bigint",
            "connection_id": "string",
            "action": "string",
            **content,
        }
        self._log = Feed(
            to_glob_pattern(connection_events), feed.state_folder("connections")
        )
        bucket = key_bucket(["connection_id"], feed.state_buckets)
        self._events = KeyedTable(
            spark,
            self._log.state_folder("events"),
            _EVENTS_SCHEMA,
            _INTERVAL_KEY[:2],
            bucket,
        )
        self._spans = KeyedTable(
            spark,
            self._log.state_folder("spans"),
            _INTERVALS_SCHEMA,
            _INTERVAL_KEY,
            F.col("last_week"),
        )

    def send(self, predictions_df: DataFrame, batch_id: int) -> None:
        """Write one message per prediction and active connection."""
        # Materialize first so that model inference runs once rather than on every use of its output.
        payload_df = predictions_df.select(
            "sequence_number", "arrived_at", *self._content
        )
        materialized_df, _ = run_concurrently(
            self._spark, lambda: materialize(payload_df), self._catch_up
        )
        (first_week,) = materialized_df.agg(F.min(epoch_weeks("arrived_at"))).first()
        if first_week is not None:
            messages_df = route_messages(
                materialized_df, self._spans.read(since=first_week)
            ).withColumn("action", F.lit(SEND_ACTION))
            append_parquet(messages_df.select(*self._layout), self._folder, batch_id)

    def messages(self) -> DataFrame:
        """Return all messages written so far."""
        return read_parquet_batches(self._spark, self._folder, to_ddl(self._layout))

    def _catch_up(self) -> None:
        is_relevant = (F.col("stream_name") == self._stream_name) & F.col(
            "event_type"
        ).isin(*EVENT_TYPES)
        self._log.for_each_batch(
            self._log.read(self._spark, "connection_events").filter(is_relevant),
            self._take_in,
        )

    def _take_in(self, events_df: DataFrame, batch_id: int) -> None:
        existing_df = self._events.read(
            before=batch_id, matching=events_df.select("connection_id")
        )
        intervals_df = build_connection_intervals(
            existing_df.unionByName(events_df).distinct()
        )
        if self._events.latest_version(before=batch_id) is not None:
            intervals_df = (
                build_connection_intervals(existing_df)
                .select(*_INTERVAL_KEY)
                .join(intervals_df, _INTERVAL_KEY, "full")
            )
        run_concurrently(
            self._spark,
            lambda: self._spans.upsert(
                intervals_df, batch_id, remove=F.col("opened").isNull()
            ),
            lambda: self._events.upsert(events_df.distinct(), batch_id),
        )

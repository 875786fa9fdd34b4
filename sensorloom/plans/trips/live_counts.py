"""Streaming aggregation of hourly trip counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import add_hours, floor_hour, epoch_weeks
from sensorloom.plans.places.stations import load_geocoded_stations
from sensorloom.plans.trips.enrichment import count_by_hour_and_zip
from sensorloom.sources.keyed_table import KeyedTable
from sensorloom.sources.scratch import materialize
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.sinks import BatchState, append_parquet, read_parquet_batches

log = logging.getLogger(__name__)

_ZIP_COUNTS_SCHEMA = "start_time timestamp_ntz, zip string, trips bigint"
_STATION_COUNTS_SCHEMA = (
    "from_station_id bigint, start_time timestamp_ntz, trips bigint"
)
_OPEN_HOURS_SCHEMA = f"{_STATION_COUNTS_SCHEMA}, clock timestamp_ntz"


def count_trips_live(
    spark: SparkSession, feed: Feed, data_dir: str, counts: str
) -> DataFrame:
    """Incrementally update a table of trip counts per hour and zip, accepting arbitrarily late data.

    No watermark could ever expire these counts, so they are stored in the table rather than in executor
    state: each micro-batch adds its counts to the existing ones and upserts only the affected keys.
    """
    stations = load_geocoded_stations(spark, data_dir)
    key_cols = ["start_time", "zip"]
    table = KeyedTable(
        spark, counts, _ZIP_COUNTS_SCHEMA, key_cols, epoch_weeks("start_time")
    )

    def upsert_batch(trips: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(count_by_hour_and_zip(trips, stations))
        stored_counts = table.read(
            before=batch_id, matching=batch_counts
        ).withColumnRenamed("trips", "stored")
        updates = batch_counts.join(stored_counts, key_cols, "left")
        table.upsert(
            updates.withColumn(
                "trips", F.col("trips") + F.coalesce("stored", F.lit(0))
            ),
            batch_id,
        )

    feed.for_each_batch(
        feed.read(spark, "trips").select("start_time", "from_station_id"), upsert_batch
    )
    table.settle()
    return table.read()


def publish_closed_hours(
    spark: SparkSession, feed: Feed, output: str, wait_hours: int = 24
) -> DataFrame:
    """Append each station's hourly departure count once, when its window closes.

    A trip is reported when it ends, so the stream's event time is the latest ``end_time`` seen. A window
    closes when event time passes its deadline, ``wait_hours`` after the hour ends. A trip that ends
    after that deadline, or arrives after its window has closed, is logged as late and not counted.

    A Spark watermark cannot express this: it would track start times, and lateness would depend on
    micro-batch boundaries.
    """
    # State holds the counts of open windows, plus one row with a null station for the maximum event time.
    state = BatchState(spark, feed.state_folder("open_hours"), _OPEN_HOURS_SCHEMA)
    deadline = add_hours("start_time", 1 + wait_hours)
    key_cols = ["from_station_id", "start_time"]

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        previous_state = state.before(batch_id)
        is_late = (
            F.greatest("end_time", previous_state.agg(F.max("clock")).scalar())
            > deadline
        )
        batch_df = trips.select(
            *key_cols,
            (~is_late).cast("bigint").alias("trips"),
            is_late.alias("late"),
            F.col("end_time").alias("clock"),
        )
        windows = materialize(
            batch_df.unionByName(previous_state, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.sum("trips").alias("trips"),
                F.count_if("late").alias("late"),
                F.max("clock").alias("clock"),
            )
        )
        event_time_str, late_count = windows.agg(
            F.max("clock").cast("string"), F.sum("late")
        ).first()
        log.info(
            "Batch %d: %d late trips; the clock stands at %s",
            batch_id,
            late_count,
            event_time_str,
        )

        event_time = F.lit(event_time_str).cast("timestamp_ntz")
        counts_df = windows.filter(F.col("trips") > 0).select(*key_cols, "trips")
        append_parquet(counts_df.filter(event_time > deadline), output, batch_id)
        event_time_df = spark.range(1, numPartitions=1).select(
            event_time.alias("clock")
        )
        state.save(
            counts_df.filter(event_time <= deadline).unionByName(
                event_time_df, allowMissingColumns=True
            ),
            batch_id,
        )

    stream = feed.read(spark, "trips").withColumn(
        "start_time", floor_hour("start_time")
    )
    feed.for_each_batch(stream.select(*key_cols, "end_time").dropna(), process_batch)
    state.settle()
    return read_parquet_batches(spark, output, _STATION_COUNTS_SCHEMA)

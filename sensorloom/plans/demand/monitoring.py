"""Track live forecast errors per zip and day as the actual counts arrive."""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import epoch_hours, epoch_weeks
from sensorloom.operators.joins import semi_join
from sensorloom.plans.demand.live import (
    BUFFER_SIZE,
    LANDED_FORECAST,
    READY,
    buffer_states,
    consume_buffered,
)
from sensorloom.session import run_concurrently
from sensorloom.sources import storage
from sensorloom.sources.keyed_table import KeyedTable
from sensorloom.sources.scratch import materialize
from sensorloom.streaming.feeds import Feed

_HOUR_KEY = ["zip", "day", "hour"]
_DAY_KEY = ["zip", "target_date"]
_COUNTS_SCHEMA = "zip string, day date, hour bigint, trips bigint, buffer_trips bigint"
_FORECASTS_SCHEMA = "zip string, day date, hour bigint, prediction array<double>"
_ERRORS_SCHEMA = "zip string, target_date date, pairs bigint, hours bigint, baseline_mae double, mae double, mape double"


def compute_daily_errors(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each prediction to the actual count for its target hour and aggregate errors per zip and target date.

    The baseline predicts the mean of the zip's buffer at forecast time. Each prediction array is joined to the
    days it covers and unpacked only after the join, so the prediction/actual pairs are never shuffled.
    """
    hour_of_day = F.pmod("hour", F.lit(24))
    day_offset_bounds = (
        ((hour_of_day + lead_hours) / 24).cast("int")
        for lead_hours in (1, F.size("prediction"))
    )
    forecasts_by_day = (
        forecasts.join(counts.drop("trips"), _HOUR_KEY)
        .withColumn("days_ahead", F.explode(F.sequence(*day_offset_bounds)))
        .withColumn("day", F.date_add("day", "days_ahead"))
        .withColumnRenamed("hour", "origin")
    )
    counts_by_day = counts.groupBy("zip", "day").agg(
        F.collect_list(F.struct("hour", "trips")).alias("counts")
    )
    lead_hours = F.col("hour") - F.col("origin")
    paired = (
        forecasts_by_day.join(counts_by_day, ["zip", "day"])
        .select(
            "zip", "day", "origin", "buffer_trips", "prediction", F.inline("counts")
        )
        .filter(lead_hours.between(1, F.size("prediction")))
        .withColumn("predicted", F.get("prediction", (lead_hours - 1).cast("int")))
    )
    actual = F.col("trips")
    abs_error = F.abs(actual - F.col("predicted"))
    return paired.groupBy("zip", F.col("day").alias("target_date")).agg(
        F.count("*").alias("pairs"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, int(pmod(hour, 24)))"))).alias(
            "hours"
        ),
        F.avg(F.abs(actual - F.col("buffer_trips") / BUFFER_SIZE)).alias(
            "baseline_mae"
        ),
        F.avg(abs_error).alias("mae"),
        (100 * F.avg(F.try_divide(abs_error, actual))).alias("mape"),
    )


def monitor_forecasts(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    forecasts: str,
    errors: str,
    quarantine: str,
) -> DataFrame:
    """Maintain a table of errors per zip and day for landed forecasts, to show when retraining is due.

    Demand records and forecasts arrive on separate streams. Each micro-batch is upserted, and the affected days
    are recomputed from all data received so far, so the result does not depend on stream ordering or replays.
    """
    counts_table, forecasts_table = (
        KeyedTable(
            spark, feed.state_folder(name), schema, _HOUR_KEY, epoch_weeks("day")
        )
        for name, schema in (
            ("counts", _COUNTS_SCHEMA),
            ("forecasts", _FORECASTS_SCHEMA),
        )
    )
    errors_table = KeyedTable(
        spark, errors, _ERRORS_SCHEMA, _DAY_KEY, epoch_weeks("target_date")
    )
    batch_lock = threading.Lock()

    def include_offset_days(days: DataFrame, offset: int) -> DataFrame:
        return days.select(
            "zip", F.explode(F.array("day", F.date_add("day", offset))).alias("day")
        )

    def process_batch(
        state_table: KeyedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        keyed_df = batch_df.withColumns(
            {"day": F.col("start_time").cast("date"), "hour": epoch_hours("start_time")}
        )
        with batch_lock:
            state_table.upsert(keyed_df, batch_id)
            if (
                counts_table.latest_version() is not None
                and forecasts_table.latest_version() is not None
            ):
                target_days = include_offset_days(
                    materialize(keyed_df.select("zip", "day").distinct()), 1
                )
                origin_days = include_offset_days(target_days, -1)
                daily_errors = compute_daily_errors(
                    forecasts_table.read(matching=origin_days),
                    counts_table.read(matching=origin_days),
                )
                errors_table.upsert(
                    semi_join(
                        daily_errors, target_days, {"zip": "zip", "target_date": "day"}
                    )
                )

    def process_counts_batch(batch_df: DataFrame, _: DataFrame, batch_id: int) -> None:
        process_batch(
            counts_table,
            materialize(buffer_states(batch_df).filter("accepted")),
            batch_id,
        )

    storage.make_folder(spark, forecasts)
    forecast_feed = replace(
        feed,
        source=forecasts,
        checkpoint=feed.state_folder("landed"),
        file_format="json",
    )
    ready_forecasts = forecast_feed.read_as(spark, LANDED_FORECAST).filter(
        F.col("status") == READY
    )
    run_concurrently(
        spark,
        lambda: consume_buffered(
            spark, feed, data_dir, quarantine, BUFFER_SIZE, process_counts_batch
        ),
        lambda: forecast_feed.for_each_batch(
            ready_forecasts,
            lambda df, batch_id: process_batch(forecasts_table, df, batch_id),
        ),
    )
    return errors_table.read()

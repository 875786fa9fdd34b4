"""Gap filling for hourly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import epoch_hours, from_epoch_hours
from sensorloom.session import get_shuffle_partitions

STEP_COL = "step"

_HOURS_PER_CHUNK = 1024


def fill_missing_hours(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Add a row for every missing hour between each key's first and last timestamps.

    The input must have at most one row per key and hour, with timestamps on the hour. Added rows have
    ``is_filled`` set and nulls in the other columns. ``step`` is the zero-based hour index within the
    key. Long time spans are split into chunks and repartitioned before being exploded.
    """
    spans_df = df.groupBy(*key).agg(
        epoch_hours(F.min(time_col)).alias("_first"),
        epoch_hours(F.max(time_col)).alias("_last"),
    )
    last_step = F.col("_last") - F.col("_first")
    chunks_df = spans_df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), last_step, F.lit(_HOURS_PER_CHUNK)))
    )
    time_spine_df = (
        chunks_df.repartition(get_shuffle_partitions(df.sparkSession), *key, "_chunk")
        .withColumn(
            STEP_COL,
            F.explode(
                F.sequence(
                    "_chunk", F.least(F.col("_chunk") + _HOURS_PER_CHUNK - 1, last_step)
                )
            ),
        )
        .select(
            *key,
            from_epoch_hours(F.col("_first") + F.col(STEP_COL)).alias(time_col),
            STEP_COL,
        )
    )
    return time_spine_df.join(
        df.withColumn("is_filled", F.lit(False)), [*key, time_col], "left"
    ).fillna({"is_filled": True})

"""Deduplicate redelivered stream records, regardless of how late they arrive."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorloom.session import run_concurrently, get_shuffle_partitions
from sensorloom.sources import storage
from sensorloom.streaming.feeds import Feed

_SEQUENCE_COLUMN = "sequence_number"
_BATCH_FOLDER_PATTERN = re.compile(
    r"batch_(?P<batch>\d+)_from_(?P<low>-?\d+)_to_(?P<high>-?\d+)"
)


@dataclass(frozen=True)
class SequenceNumberStore:
    """Stores each batch's sequence numbers in a folder named after their min/max range.

    Sequence numbers increase over time, so range pruning skips most or all folders unless a batch has old redeliveries.
    """

    spark: SparkSession
    folder: str

    def unseen(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct records that did not appear in any earlier batch."""
        # An explicit partition count stops AQE from coalescing the expensive downstream decoding into a few tasks.
        distinct_df = records_df.repartition(
            get_shuffle_partitions(self.spark), _SEQUENCE_COLUMN
        ).distinct()
        earlier_batches = [
            match for match in self._batches() if int(match["batch"]) < batch_id
        ]
        min_seq, max_seq = (
            records_df.agg(F.min(_SEQUENCE_COLUMN), F.max(_SEQUENCE_COLUMN)).first()
            if earlier_batches
            else (None, None)
        )
        overlapping_paths = [
            f"{self.folder}/{match[0]}"
            for match in earlier_batches
            if min_seq is not None
            and int(match["low"]) <= max_seq
            and min_seq <= int(match["high"])
        ]
        if not overlapping_paths:
            return distinct_df
        seen_df = records_df.sparkSession.read.schema(
            f"{_SEQUENCE_COLUMN} bigint"
        ).parquet(*overlapping_paths)
        return distinct_df.join(
            seen_df.filter(F.col(_SEQUENCE_COLUMN).between(min_seq, max_seq)),
            _SEQUENCE_COLUMN,
            "left_anti",
        )

    def remember(self, records_df: DataFrame, batch_id: int) -> None:
        """Write the sequence numbers of a non-empty batch, unless an earlier attempt already wrote them."""
        if any(int(match["batch"]) == batch_id for match in self._batches()):
            return
        range_observation = Observation()
        sequence_df = records_df.select(_SEQUENCE_COLUMN).observe(
            range_observation,
            F.min(_SEQUENCE_COLUMN).alias("low"),
            F.max(_SEQUENCE_COLUMN).alias("high"),
        )
        with storage.temporary_folder(self.spark, self.folder, "_staging") as staging:
            sequence_df.write.parquet(f"{staging}/numbers")
            folder_name = "batch_{}_from_{low}_to_{high}".format(
                batch_id, **range_observation.get
            )
            storage.move(
                self.spark, f"{staging}/numbers", f"{self.folder}/{folder_name}"
            )

    def _batches(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _BATCH_FOLDER_PATTERN.fullmatch,
                    storage.list_names(self.spark, self.folder),
                ),
            )
        )


def for_each_deduplicated_batch(
    feed: Feed,
    records_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Drop redelivered records from each micro-batch, apply ``transform`` and pass the result to ``process_batch``."""
    store = SequenceNumberStore(records_df.sparkSession, feed.state_folder("seen"))

    def process_and_mark_seen(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: process_batch(batch_df, batch_id),
            lambda: store.remember(batch_df, batch_id),
        )

    feed.for_each_batch(
        records_df,
        process_and_mark_seen,
        lambda batch_df, batch_id: transform(store.unseen(batch_df, batch_id)),
    )

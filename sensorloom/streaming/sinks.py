"""Idempotent sinks for micro-batches.

Each batch is written to a hidden staging folder and then renamed to ``batch=<id>``. Existing folders
are skipped, so a replayed batch only adds the output that an earlier attempt did not commit.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.sources import storage
from sensorloom.sources.tables import create_empty_df
from sensorloom.sources.versions import list_partition_numbers

INGEST_DATE = "ingest_date"

_PARALLEL_MOVES = 8


def append_parquet(
    df: DataFrame, folder: str, batch_id: int, partition: str | None = None
) -> None:
    """Write a batch as Parquet to ``<folder>/batch=<id>`` or ``<folder>/<partition>=<value>/batch=<id>``."""
    _append_batch(df, folder, batch_id, partition, DataFrameWriter.parquet)


def read_parquet_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all batches written to a folder by :func:`append_parquet`."""
    empty_df = create_empty_df(spark, schema)
    if not storage.exists(spark, folder):
        return empty_df
    return spark.read.schema(schema).parquet(folder).select(*empty_df.columns)


def land_json(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one JSON document per row, partitioned by the date of ``arrived_at``."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    # Cast to string because the JSON writer's default format truncates timestamps to milliseconds.
    output_df = _with_ingest_date(df).withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    _append_batch(output_df, folder, batch_id, INGEST_DATE, DataFrameWriter.json)


def land_json_lines(df: DataFrame, json_col: str, folder: str, batch_id: int) -> None:
    """Write a column of serialised JSON as JSON Lines, partitioned by the date of ``arrived_at``."""

    def write_lines(writer: DataFrameWriter, path: str) -> None:
        # Unlike the text writer, the CSV writer can use a .json extension. Valid JSON never has this separator unescaped.
        writer.option("extension", "json").csv(
            path, sep="\x01", quote="", escapeQuotes=False
        )

    _append_batch(
        _with_ingest_date(df).select(INGEST_DATE, json_col),
        folder,
        batch_id,
        INGEST_DATE,
        write_lines,
    )


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn(INGEST_DATE, F.col("arrived_at").cast("date"))


def _append_batch(
    df: DataFrame,
    folder: str,
    batch_id: int,
    partition: str | None,
    write_fn: Callable[[DataFrameWriter, str], None],
) -> None:
    spark = df.sparkSession
    if partition is None:
        if not storage.exists(spark, f"{folder}/batch={batch_id}"):
            storage.publish(
                spark,
                f"{folder}/batch={batch_id}",
                lambda path: write_fn(df.write, path),
            )
        return

    with storage.temporary_folder(spark, folder, "_staging") as staging:
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        write_fn(df.hint("rebalance", partition).write.partitionBy(partition), staging)

        def commit_partition(partition_folder: str) -> None:
            target = f"{folder}/{partition_folder}/batch={batch_id}"
            if not storage.exists(spark, target):
                storage.move(spark, f"{staging}/{partition_folder}", target)

        partition_folders = [
            name
            for name in storage.list_names(spark, staging)
            if name.startswith(f"{partition}=")
        ]
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(commit_partition, partition_folders))


@dataclass(frozen=True)
class BatchState:
    """State carried between micro-batches as full snapshots. Each run deletes its own snapshots once they are stale."""

    spark: SparkSession
    folder: str
    schema: str
    _written: list[str] = field(default_factory=list, init=False)

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest snapshot before ``batch_id``, so a replayed batch starts from the same state."""
        earlier_ids = [
            saved_id
            for saved_id in list_partition_numbers(self.spark, self.folder, "batch")
            if saved_id < batch_id
        ]
        if not earlier_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/batch={earlier_ids[-1]}"
        )

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Write this batch's snapshot, retaining the previous one in case the batch is replayed."""
        folder = f"{self.folder}/batch={batch_id}"
        if not storage.exists(self.spark, folder):
            storage.publish(self.spark, folder, state_df.write.parquet)
            self._written.append(folder)
            self._keep_last(2)

    def settle(self) -> None:
        """Delete all of this run's snapshots except the latest. Call once the last batch can no longer be replayed."""
        self._keep_last(1)

    def _keep_last(self, count: int) -> None:
        while len(self._written) > count:
            storage.remove_owned_folder(self.spark, self._written.pop(0))

"""File stream sources and micro-batch processing."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources import scratch
from sensorloom.sources.keyed_table import DEFAULT_BUCKETS
from sensorloom.sources.schemas import TABLES, to_ddl
from sensorloom.sources.tables import clean_table, table_path


def to_glob_pattern(path: str) -> str:
    """Convert a path to a glob so that a single file can be streamed. Spark requires a directory or a glob."""
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent_dir, f"{{{name}}}")


@dataclass(frozen=True)
class Feed:
    """A streaming file source and the checkpoint that tracks one job's progress through it.

    Args:
        source: Input directory where files arrive, oldest first.
        checkpoint: The job's own checkpoint directory. Rerunning with the same directory resumes the job.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_every: Trigger interval, such as ``10 seconds``, for running indefinitely. By default the job
            processes the available files and returns.
        file_format: ``parquet``, ``orc``, or ``json`` (JSON Lines).
        state_buckets: Number of hash buckets for per-device state. A batch reads only the buckets of its own
            devices. Must not change for the lifetime of the checkpoint.
    """

    source: str
    checkpoint: str
    files_per_batch: int | None = None
    poll_every: str | None = None
    file_format: str = "parquet"
    state_buckets: int = DEFAULT_BUCKETS

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, table_name: str) -> Feed:
        """Create a source that streams an entire Parquet table from ``data_dir`` with a new checkpoint."""
        return cls(
            to_glob_pattern(table_path(data_dir, table_name)),
            scratch.new_scratch_path(spark, "checkpoint"),
        )

    def state_folder(self, name: str) -> str:
        """Return the path of a state directory under this job's checkpoint."""
        return f"{self.checkpoint}/{name}"

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read and clean the stream using the schema of a raw table."""
        return clean_table(self.read_as(spark, to_ddl(TABLES[table_name])), table_name)

    def read_as(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all files under the source as a streaming DataFrame with the given schema."""
        # By default Spark skips files over a week older than the latest one, which would drop backfill files.
        reader = spark.readStream.schema(schema).options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.source, self.file_format, mode="FAILFAST")

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        prepare_fn: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
    ) -> None:
        """Call ``batch_handler(df, batch_id)`` on each micro-batch that is non-empty after ``prepare_fn``.

        Blocks until the stream ends. After a restart the last batch may be replayed with the same ID and rows,
        so ``batch_handler`` must write idempotently. Each batch is materialized in scratch storage and read in
        the caller's session, so the handler can use it multiple times.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(spark):
                prepared_df = scratch.materialize(prepare_fn(batch_df, batch_id), spark)
                if not prepared_df.isEmpty():
                    batch_handler(prepared_df, batch_id)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.state_folder("progress")
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

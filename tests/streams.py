"""Helpers for running a streaming job over several micro-batches with a simulated crash."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sensorloom.sources.tables import table_path
from sensorloom.streaming.feeds import Feed

_SORT_COLUMNS = {
    "stream_records": "sequence_number",
    "connection_events": "event_id",
    "trips": "end_time",
}


class CrashingStreamSource(Feed):
    """Stream source that fails after writing its second micro-batch but before committing the checkpoint."""

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        *prepare: Callable,
    ) -> None:
        def handle_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("planned crash")

        super().for_each_batch(stream, handle_and_crash, *prepare)


def write_stream_files(
    data_dir: str, table: str, output_dir: Path, stream_name: str | None = None
) -> str:
    """Write a table as three files in stream order, redelivering some earlier rows for ``stream_records``."""
    rows = pq.read_table(table_path(data_dir, table)).sort_by(_SORT_COLUMNS[table])
    if stream_name:
        rows = rows.filter(pc.equal(rows["stream_name"], stream_name))
    output_dir.mkdir()
    for i, (start, stop) in enumerate(
        pairwise([0, len(rows) * 4 // 10, len(rows) * 9 // 10, len(rows)])
    ):
        redelivered = (
            rows[max(0, start - 5) : start] if table == "stream_records" else rows[:0]
        )
        pq.write_table(
            pa.concat_tables([rows[start:stop], redelivered]),
            output_dir / f"{i}.parquet",
        )
        os.utime(output_dir / f"{i}.parquet", (1e9 + i, 1e9 + i))
    return str(output_dir)


def run_with_crash(source: str, job: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run a job with one file per micro-batch, crash it once, and return its result after a restart."""
    checkpoint = f"{source}-checkpoint"
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job(CrashingStreamSource(source, checkpoint, files_per_batch=1))
    return job(Feed(source, checkpoint, files_per_batch=1))


def make_output_paths(parent: Path, *names: str) -> list[str]:
    """Return an output path under ``parent`` for each name."""
    return [str(parent / name) for name in names]

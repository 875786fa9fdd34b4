"""Per-file operations that run in Spark tasks, so the work is distributed regardless of the number of files.

Tasks access files through PyArrow file systems, which take their credentials from the executor environment.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.sources import storage

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 16


@dataclass(frozen=True)
class TaskFolder:
    """A directory handle for use in Spark tasks. Every ``path`` is relative to this directory."""

    location: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> TaskFolder:
        """Create a handle by resolving ``directory`` with the session's Hadoop configuration."""
        return cls(storage.qualify_path(spark, directory))

    @cached_property
    def _system(self) -> fs.FileSystem:
        scheme, authority, dir_path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", self.location, re.DOTALL
        ).groups()
        filesystem, root_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        )
        return fs.SubTreeFileSystem(root_path.rstrip("/") + dir_path, filesystem)

    def scanned_path(self) -> Column:
        """Return the relative source file path of each row in a scan of this directory."""
        return F.substr(
            percent_decode(F.col("_metadata.file_path")), F.lit(len(self.location) + 2)
        ).alias("path")

    def files(self, spark: SparkSession, suffixes: tuple[str, ...]) -> DataFrame:
        """List the ``path`` and ``size`` of files ending in one of ``suffixes``, including empty files.

        Subdirectories are listed recursively, in parallel across tasks.
        """

        def list_visible_entries(path: str) -> Iterator[fs.FileInfo]:
            entries = self._system.get_file_info(fs.FileSelector(path))
            return (
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            )

        def walk(path: str, size: int | None) -> Iterator[tuple[str, int]]:
            if size is None:
                for entry in list_visible_entries(path):
                    yield from walk(entry.path, entry.size)
            elif path.endswith(suffixes):
                yield path, size

        schema = "path string, size bigint"
        single_row_df = spark.range(1, numPartitions=1)
        top_level_df = flat_map_rows(
            single_row_df,
            lambda _: ((entry.path, entry.size) for entry in list_visible_entries("")),
            schema,
        )
        return flat_map_rows(repartition_by_path(top_level_df), walk, schema)

    def open(self, path: str) -> pa.NativeFile:
        """Open an input stream, decompressing the file if its extension indicates compression."""
        return self._system.open_input_stream(path)

    def create(self, path: str) -> pa.NativeFile:
        """Open an output stream to a new file, creating parent directories as needed."""
        self._make_parent(path)
        return self._system.open_output_stream(path, buffer_size=_BUFFER_BYTES)

    def write(self, path: str, content: bytes) -> None:
        """Write a file, creating parent directories as needed."""
        with self.create(path) as stream:
            stream.write(content)

    def move(self, path: str, target: TaskFolder, target_path: str) -> None:
        """Move a file within its file system without overwriting. Retrying a completed move is a no-op."""
        if target._system.get_file_info(target_path).is_file:
            if self._system.get_file_info(path).is_file:
                raise FileExistsError(f"{target.location}/{target_path}")
            return
        target._make_parent(target_path)
        self._system.base_fs.move(
            self._system.base_path + path, target._system.base_path + target_path
        )

    def _make_parent(self, path: str) -> None:
        self._system.base_fs.create_dir(
            posixpath.dirname(self._system.base_path + path)
        )


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path."""
    # Escape plus signs first: they are literal in paths, but url_decode would turn them into spaces.
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def repartition_by_path(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing by ``path`` across all cores. Its small rows make Spark underestimate the work."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def flat_map_rows(
    df: DataFrame,
    row_fn: Callable[..., Iterable[tuple]],
    schema: str,
    rows_at_once: int = 1000,
) -> DataFrame:
    """Call ``row_fn`` on the executors with each row's values as arguments, and flatten the results."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row
            for batch in batches
            for input_row in batch.to_pylist()
            for row in row_fn(*input_row.values())
        )
        while chunk := list(islice(output_rows, rows_at_once)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, schema)

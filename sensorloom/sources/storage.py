"""File operations through the session's Hadoop file systems, supporting any path that Spark can read."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Only pass directories that the caller created during this run."""
    fs, hadoop_path = _resolve(spark, directory)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, destination = _resolve(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_path(spark, source), destination):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Save settings or model parameters as one JSON document."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def create_app_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique directory path that is deleted when the ``with`` block exits."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        remove_owned_folder(spark, temp_dir)


def publish(
    spark: SparkSession, target: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn`` on a hidden staging directory, then rename that directory to ``target``.

    Readers never see partial output, even if the job is interrupted. This requires a file system
    with atomic directory renames and a single writer per target.
    """
    with temporary_folder(spark, posixpath.dirname(target), "_staging") as staging_dir:
        write_fn(f"{staging_dir}/content")
        move(spark, f"{staging_dir}/content", target)

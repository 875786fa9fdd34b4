"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return storage.create_app_temp_folder(spark, shared, "sensorloom")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scope`, or else the application, exits."""
    parent_dir = _scope.get() or _get_application_folder(spark, shared_folder(spark))
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running streams or jobs.

    Yields a :func:`materialize` bound to the outer scope, for DataFrames that must outlive the block.
    """
    outer_context = copy_context()
    with storage.temporary_folder(
        spark, shared_folder(spark), "sensorloom"
    ) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield partial(outer_context.run, materialize)
        finally:
            _scope.reset(token)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up the shuffle files of each action in the block as soon as that action completes.

    Otherwise they accumulate until JVM garbage collection runs. Steps that write their output never reuse them.
    """
    previous_value = spark.conf.get(CLEANUP_SETTING, None)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(CLEANUP_SETTING)
        else:
            spark.conf.set(CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using ``session`` if provided.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, which it uses to decide whether to broadcast the DataFrame.
    """
    spark = session or rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint directory, if none is set, so iterative ML algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _get_application_folder(spark, shared_folder(spark))
        )

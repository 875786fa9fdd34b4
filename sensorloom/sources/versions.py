"""Numbered, immutable versions of a model or dataset: ``<base_dir>/version=1``, ``version=2``, ..."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources import storage


def list_partition_numbers(
    spark: SparkSession, base_dir: str, partition_column: str = "version"
) -> list[int]:
    """Return the integers N of the subdirectories named ``<partition_column>=N``, in ascending order."""
    matches = (
        re.fullmatch(rf"{partition_column}=(-?\d+)", name)
        for name in storage.list_names(spark, base_dir)
    )
    return sorted(int(match[1]) for match in matches if match)


def publish_version(
    spark: SparkSession,
    base_dir: str,
    write_fn: Callable[[str], object],
    version: int | None = None,
) -> int:
    """Publish a version, by default the next, and return its number. It is visible only after ``write_fn`` returns."""
    version = version or max(list_partition_numbers(spark, base_dir), default=0) + 1
    storage.publish(spark, f"{base_dir}/version={version}", write_fn)
    return version


def version_path(spark: SparkSession, base_dir: str, version: int | None = None) -> str:
    """Return the directory of a version, by default the latest."""
    published_versions = list_partition_numbers(spark, base_dir)
    if not published_versions:
        raise FileNotFoundError(f"Nothing has been published in {base_dir}")
    if version is not None and version not in published_versions:
        raise FileNotFoundError(f"{base_dir} has no version {version}")
    return f"{base_dir}/version={version or published_versions[-1]}"


def publish_dataset(df: DataFrame, base_dir: str) -> DataFrame:
    """Write a DataFrame as the next version of a dataset and read it back."""
    spark = df.sparkSession
    version = publish_version(spark, base_dir, df.write.parquet)
    return spark.read.schema(df.schema).parquet(version_path(spark, base_dir, version))

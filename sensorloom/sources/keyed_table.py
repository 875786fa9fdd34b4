"""Upserts into plain Parquet directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sensorloom.operators.aggregates import last_per_key
from sensorloom.operators.joins import semi_join
from sensorloom.sources import storage
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import create_empty_df
from sensorloom.sources.versions import list_partition_numbers

DEFAULT_BUCKETS = 16

_PARTITION_COLUMN = "partition"
_VERSION_COLUMN = "upsert_version"
_TOMBSTONE_COLUMN = "upsert_removed"

# Maps each partition to the versions that store its rows: a base snapshot followed by its deltas.
Manifest = dict[int, list[int]]


def key_bucket(columns: Sequence[str], num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return a hash partition expression for tables whose keys have no useful ordering."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


class KeyedTable:
    """A Parquet-backed table with one row per key. Key columns must not be null.

    ``partition`` is an integer expression over key columns, such as a week or a :func:`key_bucket`, and must not
    change for the lifetime of the table. Reads and upserts access only the partitions that contain their keys.

    Each upsert is committed atomically as one directory, so an interruption leaves either the old or the new table.
    The directory contains the changed rows, or a full snapshot of a partition that has had ``compact_after`` changes.
    Directories written by this instance are deleted once neither the table nor a replay of its last upsert needs
    them. Directories from earlier runs are never deleted; :meth:`superseded` lists the obsolete ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        key: Sequence[str],
        partition: Column | None = None,
        compact_after: int = 8,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._partition = (key_bucket(key) if partition is None else partition).cast(
            "bigint"
        )
        self._compact_after = compact_after
        self._written: set[str] = set()

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest version, optionally the latest one below ``before``, or None if there is none."""
        return max(
            (
                version
                for version in list_partition_numbers(self._spark, self._folder)
                if before is None or version < before
            ),
            default=None,
        )

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the previous one if ``before`` is the version of the last upsert.

        Args:
            matching: Return only rows that match this DataFrame on the key columns it contains. These must include
                the columns used by the partition expression.
            since: Read only partitions greater than or equal to this value.
        """
        manifest = self._manifest(self.latest_version(before))
        partitions = {
            partition for partition in manifest if since is None or partition >= since
        }
        if matching is not None and partitions:
            matching = matching.select(
                *self._typed(name for name in self._key if name in matching.columns)
            )
            partitions &= self._partitions_of(matching)
        return self._rows(
            {partition: manifest[partition] for partition in partitions}, matching
        )

    def upsert(
        self,
        updates_df: DataFrame,
        version: int | None = None,
        remove: Column | None = None,
    ) -> None:
        """Insert or replace rows, at most one per key, and delete the keys for which ``remove`` is true.

        Streaming jobs pass a ``version`` that increases with the batch ID. Versions that are already
        committed are skipped, so replaying a batch is idempotent.
        """
        latest = self.latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        if latest is not None and version <= latest:
            return
        manifest = self._manifest(latest)
        is_deleted = F.lit(False) if remove is None else remove
        changes_df = updates_df.select(
            *self._typed(self._schema.names), is_deleted.alias(_TOMBSTONE_COLUMN)
        )

        if partitions_to_compact := {
            partition
            for partition, versions in manifest.items()
            if len(versions) >= self._compact_after
        }:
            changes_df = materialize(changes_df)
            partitions_to_compact &= self._partitions_of(changes_df)
            existing_df = self._rows(
                {
                    partition: manifest.pop(partition)
                    for partition in partitions_to_compact
                }
            )
            unchanged_df = existing_df.join(
                changes_df, self._key, "left_anti"
            ).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
            changes_df = changes_df.unionByName(unchanged_df)

        def write_version(staging_dir: str) -> None:
            filtered_df = changes_df.filter(
                ~F.col(_TOMBSTONE_COLUMN) | self._partition.isin(list(manifest))
            )
            output_df = filtered_df.withColumns(
                {
                    _VERSION_COLUMN: F.lit(version).cast("bigint"),
                    _PARTITION_COLUMN: self._partition,
                }
            )
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(staging_dir)
            for partition in list_partition_numbers(
                self._spark, staging_dir, _PARTITION_COLUMN
            ):
                manifest.setdefault(partition, []).append(version)
            storage.write_json(
                self._spark, f"{staging_dir}/_manifest.json", list(manifest.items())
            )

        storage.publish(self._spark, self._path(version), write_version)
        new_partition_paths = [
            self._path(version, partition)
            for partition, versions in manifest.items()
            if version in versions
        ]
        self._written |= {self._path(version), *new_partition_paths}
        self._expire(version, latest)

    def settle(self) -> None:
        """Delete the data retained for replaying the last upsert. Call only once it will not be replayed."""
        self._expire(self.latest_version())

    def superseded(self) -> list[str]:
        """List directories from earlier runs that neither the table nor a replay of its last upsert needs."""
        latest = self.latest_version()
        existing_paths = set()
        for version in list_partition_numbers(self._spark, self._folder):
            partitions = list_partition_numbers(
                self._spark, self._path(version), _PARTITION_COLUMN
            )
            existing_paths |= {
                self._path(version, partition) for partition in [None, *partitions]
            }
        return sorted(
            existing_paths - self._needed_by(latest, self.latest_version(latest))
        )

    def _expire(self, *retained_versions: int | None) -> None:
        referenced_paths = self._needed_by(*retained_versions)
        for path in self._written - referenced_paths:
            storage.remove_owned_folder(self._spark, path)
        self._written &= referenced_paths

    def _needed_by(self, *versions: int | None) -> set[str]:
        referenced_paths = {self._path(version) for version in versions}
        for partition, partition_versions in (
            entry for version in versions for entry in self._manifest(version).items()
        ):
            referenced_paths |= {
                self._path(version, part)
                for version in partition_versions
                for part in (None, partition)
            }
        return referenced_paths

    def _rows(self, manifest: Manifest, matching: DataFrame | None = None) -> DataFrame:
        if not manifest:
            return create_empty_df(self._spark, self._schema)

        def scan(schema: StructType, paths: list[str]) -> DataFrame:
            df = self._spark.read.schema(schema).parquet(*paths)
            return df if matching is None else semi_join(df, matching, matching.columns)

        base_df = scan(
            self._schema,
            [
                self._path(versions[0], partition)
                for partition, versions in manifest.items()
            ],
        )
        delta_paths = [
            self._path(version, partition)
            for partition, versions in manifest.items()
            for version in versions[1:]
        ]
        if not delta_paths:
            return base_df
        delta_schema = StructType(
            [
                *self._schema,
                StructField(_VERSION_COLUMN, LongType()),
                StructField(_TOMBSTONE_COLUMN, BooleanType()),
            ]
        )
        changes_df = scan(delta_schema, delta_paths)
        latest_df = last_per_key(changes_df, self._key, [_VERSION_COLUMN])
        unchanged_df = base_df.join(
            changes_df.select(*self._key), self._key, "left_anti"
        )
        return (
            latest_df.filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*self._schema.names)
            .unionByName(unchanged_df)
        )

    def _typed(self, column_names: Iterable[str]) -> list[Column]:
        return [F.col(name).cast(self._schema[name].dataType) for name in column_names]

    def _partitions_of(self, df: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def _manifest(self, version: int | None) -> Manifest:
        return (
            {}
            if version is None
            else dict(
                storage.read_json(self._spark, f"{self._path(version)}/_manifest.json")
            )
        )

    def _path(self, version: int | None, partition: int | None = None) -> str:
        return f"{self._folder}/version={version}" + (
            "" if partition is None else f"/{_PARTITION_COLUMN}={partition}"
        )

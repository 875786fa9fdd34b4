"""Exactly-once ingestion of JSON files from a landing folder into a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import union_by_name
from sensorloom.operators.joins import semi_join
from sensorloom.sources import storage
from sensorloom.sources.json_files import JSON_LOOKUP_OPTIONS, read_and_validate_json
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import create_empty_df
from sensorloom.sources.task_files import TaskFolder, flat_map_rows, repartition_by_path
from sensorloom.sources.versions import list_partition_numbers

# The path alone is not a unique key: a producer may reuse it once the original file is archived.
_FILE_KEY_COLUMNS = ["path", "file_size", "file_modification_time"]
_MANIFEST_SCHEMA = "path string, file_size bigint, file_modification_time timestamp, run int, is_unreadable boolean"


@dataclass(frozen=True)
class IngestionTable:
    """An append-only table loaded from a landing folder.

    Each run atomically commits its rows together with a manifest of the processed files still in the landing
    folder. The next run skips files in the manifest, and only those files are archived. A failure at any point
    therefore neither loses nor duplicates rows, and each run reads only the latest manifest.
    """

    spark: SparkSession
    landing: str
    table: str
    archive: str
    quarantine: str

    def seed(self, load_initial_rows: Callable[[], DataFrame]) -> None:
        """Write the initial rows as run 0, unless the table is already initialized."""
        if not self._runs():
            self._publish(
                0, load_initial_rows(), create_empty_df(self.spark, _MANIFEST_SCHEMA)
            )

    def take(
        self,
        schema: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        run: int | None = None,
    ) -> bool:
        """Transform and append records from new files, with their ``path``; return whether there were new files.

        A scheduler may pass increasing ``run`` numbers. The default is the last committed run plus one.
        """
        files = materialize(
            self._landed_files().join(self._manifest(), _FILE_KEY_COLUMNS, "left")
        )
        new_files = files.filter(F.col("run").isNull()).select(*_FILE_KEY_COLUMNS)
        if new_files.isEmpty():
            return False
        last_run = max(self._runs(), default=0)
        if (run := run or last_run + 1) <= last_run:
            raise ValueError(f"Run {run} does not come after run {last_run}")

        # This read lists the folder again, so it may include newer files that must be left for the next run.
        records, unreadable = read_and_validate_json(self.spark, self.landing, schema)
        new_records = semi_join(records, new_files, "path")
        new_entries = new_files.join(
            unreadable.withColumn("is_unreadable", F.lit(True)), "path", "left"
        )
        manifest = union_by_name(
            [
                new_entries.withColumn("run", F.lit(run)),
                files.filter(F.col("run").isNotNull()),
            ]
        )
        self._publish(
            run, transform(new_records) if transform else new_records, manifest
        )
        return True

    def rows(self, schema: str) -> DataFrame:
        """Read the table. Include ``run int`` in the schema to get the run that ingested each row."""
        return self._read(self._runs(), "rows", schema)

    def archive_taken(self) -> int:
        """Move processed files to ``run=N`` in the archive or quarantine folder, and return the number moved."""
        folders = self.landing, self.archive, self.quarantine
        landing, archive, quarantine = (
            TaskFolder.at(self.spark, folder) for folder in folders
        )

        def move_file(
            path: str, run: int, is_unreadable: bool | None
        ) -> list[tuple[str]]:
            landing.move(
                path, quarantine if is_unreadable else archive, f"run={run}/{path}"
            )
            return [(path,)]

        # Materialize first, because the listing cannot be recomputed once files start moving.
        processed_files = materialize(
            self._landed_files().join(self._manifest(), _FILE_KEY_COLUMNS)
        )
        repartitioned_df = repartition_by_path(
            processed_files.select("path", "run", "is_unreadable")
        )
        return flat_map_rows(repartitioned_df, move_file, "path string").count()

    def _runs(self) -> list[int]:
        return list_partition_numbers(self.spark, self.table, "run")

    def _landed_files(self) -> DataFrame:
        if not storage.exists(self.spark, self.landing):
            return create_empty_df(self.spark, _MANIFEST_SCHEMA).select(
                *_FILE_KEY_COLUMNS
            )
        files = (
            self.spark.read.format("binaryFile")
            .options(**JSON_LOOKUP_OPTIONS)
            .load(self.landing)
        )
        path = TaskFolder.at(self.spark, self.landing).scanned_path()
        return files.select(
            path, *(f"_metadata.{name}" for name in _FILE_KEY_COLUMNS[1:])
        )

    def _manifest(self) -> DataFrame:
        return self._read(self._runs()[-1:], "files", _MANIFEST_SCHEMA)

    def _read(self, runs: list[int], subfolder: str, schema: str) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.table}/run={run}/{subfolder}" for run in runs)
        )

    def _publish(self, run: int, df: DataFrame, manifest: DataFrame) -> None:
        def write_run(folder: str) -> None:
            df.withColumn("run", F.lit(run)).write.parquet(f"{folder}/rows")
            manifest.write.parquet(f"{folder}/files")

        storage.publish(self.spark, f"{self.table}/run={run}", write_run)

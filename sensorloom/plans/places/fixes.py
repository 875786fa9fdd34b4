"""Manual overrides, keyed by ID so they do not depend on input row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources import storage
from sensorloom.sources.csv_files import read_typed_csv
from sensorloom.sources.tables import create_literal_df


@dataclass(frozen=True)
class Overrides:
    """Name, schema and default rows of an override table."""

    name: str
    types: dict[str, str]
    known: tuple[tuple, ...]

    def load(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """Load overrides from a CSV directory, or return the defaults if ``path`` is None."""
        if path is None:
            return create_literal_df(spark, self.types, self.known)
        return read_typed_csv(spark, path, self.types)

    def for_tables(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load overrides from ``<data_dir>/<name>``, falling back to the defaults if it does not exist."""
        path = f"{data_dir}/{self.name}"
        return self.load(spark, path if storage.exists(spark, path) else None)


STATION_OVERRIDES = Overrides(
    "station_fixes",
    {
        "id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
        "is_relocated": "int",
    },
    ((6, "Harbor Gate", 30.0125, -149.9875, 0),),
)
STATION_ZIP_OVERRIDES = Overrides(
    "station_zip_fixes",
    {"id": "bigint", "zip_code": "string"},
    ((7, "01234"), (8, "01234"), (9, "01234")),
)
LANDMARK_ZIP_OVERRIDES = Overrides(
    "landmark_zip_fixes",
    {"landmark_id": "bigint", "zip_code": "string"},
    ((2, "01234"),),
)

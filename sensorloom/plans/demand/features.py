"""Hourly demand features, shared by batch and streaming jobs to prevent training-serving skew."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import CYCLE_HOURS, cyclical_features, hours_since
from sensorloom.functions.vectors import class_index, one_hot
from sensorloom.operators.columns import require_columns
from sensorloom.operators.encoding import build_category_index
from sensorloom.operators.joins import join_dimension
from sensorloom.plans.places.landmarks import compute_landmarks_per_zip
from sensorloom.session import run_concurrently
from sensorloom.sources import storage
from sensorloom.sources.schemas import WEATHER_VALUES
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import load_table

TIME_FEATURES = (
    "hours_since_start",
    *(f"{cycle}_{trig_fn}" for cycle in CYCLE_HOURS for trig_fn in ("sin", "cos")),
)
FEATURE_COLUMNS = {
    "start_time": "timestamp_ntz",
    "zip": "string",
    "trips": "bigint",
    "landmarks": "bigint",
    **dict.fromkeys(WEATHER_VALUES, "double"),
    "zip_index": "int",
    **dict.fromkeys(TIME_FEATURES, "double"),
}
MEASURE_COLUMNS = ("trips", "landmarks", *WEATHER_VALUES)
ZIP_ONE_HOT_WIDTH = 57
MATRIX_WIDTH = len(MEASURE_COLUMNS) + ZIP_ONE_HOT_WIDTH + len(TIME_FEATURES)


@dataclass(frozen=True)
class FeatureLookups:
    """Lookup tables of landmark counts per zip and weather per hour."""

    landmarks: DataFrame
    weather: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> FeatureLookups:
        """Build the lookups from a folder of Parquet tables."""
        return cls(
            materialize(compute_landmarks_per_zip(spark, data_dir)),
            load_table(spark, data_dir, "weather_hourly"),
        )

    def attach(self, demand: DataFrame) -> DataFrame:
        """Left join ``landmarks`` and the weather columns; unmatched rows get nulls."""
        return join_dimension(
            join_dimension(demand, self.landmarks, {"zip": "zip_code"}),
            self.weather,
            {"start_time": "time"},
        )


@dataclass(frozen=True)
class FeatureEncoding:
    """The time origin and zip lookup fitted on historical data, which must be reused at serving time."""

    origin: datetime | None
    zip_codes: DataFrame

    @classmethod
    def fit(cls, demand: DataFrame) -> FeatureEncoding:
        """Fit the encoding from the earliest timestamp and the distinct zips of parsed demand rows."""
        zips = materialize(
            demand.groupBy("zip").agg(F.min("start_time").alias("opened"))
        )
        (origin,), zip_index = run_concurrently(
            zips.sparkSession,
            zips.agg(F.min("opened")).first,
            lambda: build_category_index(zips, "zip", "zip_index"),
        )
        return cls(origin, zip_index.rows)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        """Load an encoding written by :meth:`save`."""
        origin = storage.read_json(spark, f"{folder}/time_origin.json")
        zip_lookup = spark.read.schema("zip string, zip_index int").parquet(
            f"{folder}/zip_lookup"
        )
        return cls(origin and datetime.fromisoformat(origin), zip_lookup)

    def save(self, folder: str) -> None:
        """Write the zip lookup and the time origin to a folder."""
        self.zip_codes.write.parquet(f"{folder}/zip_lookup")
        origin = self.origin and self.origin.isoformat(" ")
        storage.write_json(
            self.zip_codes.sparkSession, f"{folder}/time_origin.json", origin
        )

    def attach(self, demand: DataFrame) -> DataFrame:
        """Add ``zip_index`` (null for unseen zips) and the time features."""
        indexed = join_dimension(demand, self.zip_codes, "zip")
        with_elapsed_hours = indexed.withColumn(
            "hours_since_start", hours_since("start_time", self.origin)
        )
        return with_elapsed_hours.withColumns(cyclical_features("hours_since_start"))


def add_features(
    demand: DataFrame, lookups: FeatureLookups, encoding: FeatureEncoding
) -> DataFrame:
    """Add landmark, weather, zip index and time features to parsed demand rows."""
    return encoding.attach(lookups.attach(demand))


def explode_zip_members(zip_lookup: DataFrame) -> DataFrame:
    """Explode each lookup entry into one row per ``member``, since an entry may list several zips."""
    other_columns = [name for name in zip_lookup.columns if name != "zip"]
    return zip_lookup.select(
        "zip",
        F.posexplode(F.split("zip", ", ")).alias("member_no", "member"),
        *other_columns,
    )


@dataclass(frozen=True)
class MatrixLayout:
    """Feature vector layout for models that need fixed-width input: measures, one-hot zip and time features."""

    zips: list[str]
    flags: int = ZIP_ONE_HOT_WIDTH

    @classmethod
    def fit(
        cls, demand: DataFrame, one_hot_width: int = ZIP_ONE_HOT_WIDTH
    ) -> MatrixLayout:
        """Select the zips with the most trips, sorted lexicographically. Other zips encode as all zeros."""
        totals = (
            demand.dropna(subset="zip")
            .groupBy("zip")
            .agg(F.sum("trips").alias("trips"))
        )
        top_zips = totals.orderBy(F.desc("trips"), "zip").limit(one_hot_width).collect()
        return cls(sorted(row.zip for row in top_zips), one_hot_width)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        padding_names = [
            f"unused_flag_{index}" for index in range(len(self.zips), self.flags)
        ]
        return [
            *MEASURE_COLUMNS,
            *(f"zip_{zip_code}" for zip_code in self.zips),
            *padding_names,
            *TIME_FEATURES,
        ]

    def vector(self, features: DataFrame) -> Column:
        """Return the feature vector as an array column. Raises if ``features`` lacks a required column."""
        require_columns(features, [*MEASURE_COLUMNS, "zip", *TIME_FEATURES])
        zip_one_hot = one_hot(class_index("zip", self.zips), self.flags, "double")
        return F.concat(
            F.array(*MEASURE_COLUMNS).cast("array<double>"),
            zip_one_hot,
            F.array(*TIME_FEATURES),
        )

    def short_vector(self, features: DataFrame) -> Column:
        """Return a compact vector of measures, time features and the zip's one-hot index (-1 if it has none)."""
        require_columns(features, [*MEASURE_COLUMNS, "zip", *TIME_FEATURES])
        one_hot_index = F.coalesce(class_index("zip", self.zips), F.lit(-1))
        return F.array(*MEASURE_COLUMNS, *TIME_FEATURES, one_hot_index).cast(
            "array<double>"
        )

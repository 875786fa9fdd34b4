"""Hourly weather exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.columns import cast_columns, select_renamed
from sensorloom.sources.csv_files import read_csv_by_name
from sensorloom.sources.schemas import TABLES
from sensorloom.sources.tables import blanks_to_null

# Maps export headers, which include units, to standard column names.
EXPORT_HEADERS = {
    "time": "time",
    "temperature_2m (°C)": "temp",
    "relativehumidity_2m (%)": "rel_humidity",
    "dewpoint_2m (°C)": "dewpoint",
    "apparent_temperature (°C)": "apparent_temp",
    "precipitation (mm)": "precip",
    "rain (mm)": "rain",
    "snowfall (cm)": "snow",
    "cloudcover (%)": "cloudcover",
    "windspeed_10m (km/h)": "windspeed",
}


def read_weather_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the timestamp and nine weather columns under their standard names, raising if a header is missing.

    Types are inferred and then widened, because precipitation columns in a dry year contain only integers.
    """
    raw_df = read_csv_by_name(spark, folder, list(EXPORT_HEADERS), infer_types=True)
    return blanks_to_null(
        cast_columns(select_renamed(raw_df, EXPORT_HEADERS), TABLES["weather_hourly"])
    )

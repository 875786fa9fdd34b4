"""Reported crime incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Years covered by the trip data that incidents are compared with.
FIRST_YEAR, LAST_YEAR = 2013, 2019


def clean_incidents(
    crimes: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return incidents in the inclusive year range that have a non-null location."""
    return crimes.filter(
        F.col("year").between(first_year, last_year) & F.col("location").isNotNull()
    )

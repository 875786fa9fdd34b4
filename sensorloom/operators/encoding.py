"""Categorical encoding and feature scaling for model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.ordering import NumberedRows, number_rows
from sensorloom.sources import storage


def build_category_index(df: DataFrame, column: str, output_col: str) -> NumberedRows:
    """Assign a zero-based index to each distinct non-null value of a column, in sorted order.

    The index is the position of the 1 in the value's one-hot vector. It is used instead of the full
    encoding, which would need one column per category.
    """
    index_df, total = number_rows(
        df.select(column).dropna().distinct(), [column], output_col
    )
    return NumberedRows(
        index_df.withColumn(output_col, F.col(output_col).cast("int")), total
    )


def one_hot_encode(
    df: DataFrame, column: str, categories: Sequence[str], prefix: str = "is_"
) -> DataFrame:
    """Add a 0/1 indicator column per category. Null and unknown values are encoded as all zeros."""
    flags = (
        F.col(column).eqNullSafe(category).cast("int").alias(prefix + category)
        for category in categories
    )
    return df.select("*", *flags)


def fit_classes(df: DataFrame, label_col: str, most: int = 10_000) -> list[str]:
    """Return the sorted distinct labels. Raise if there are more than ``most``, too many for a class label."""
    label_rows = (
        df.select(label_col)
        .dropna()
        .distinct()
        .orderBy(label_col)
        .limit(most + 1)
        .collect()
    )
    if len(label_rows) > most:
        raise ValueError(f"{label_col} has more than {most} classes")
    return [row[0] for row in label_rows]


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scaler that maps each column's training range to [-1, 1]. Out-of-range values are not clipped."""

    limits: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> RangeScaler:
        """Compute each column's minimum and maximum from the training data, ignoring nulls."""
        ranges = df.agg(
            *(F.array(F.min(name), F.max(name)) for name in columns)
        ).first()
        return cls({name: tuple(limits) for name, limits in zip(columns, ranges)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RangeScaler:
        """Read limits written by :meth:`save`."""
        return cls(
            {
                name: tuple(limits)
                for name, limits in storage.read_json(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the limits as one JSON document."""
        storage.write_json(spark, path, self.limits)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the columns. Those constant in training map to -1, and those with no training values to null."""
        return df.withColumns({name: self._scaled(name) for name in self.limits})

    def _scaled(self, name: str) -> Column:
        low, high = self.limits[name]
        if low is None:
            return F.lit(None).cast("double")
        if low == high:
            return F.when(F.col(name).isNotNull(), -1.0)
        return 2 * (F.col(name) - low) / (high - low) - 1

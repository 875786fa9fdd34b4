"""Deterministic sampling and train/test splits.

Randomness comes from hashing the seed and the row key rather than from a random number generator,
so results are stable across input orderings, partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.ordering import number_rows

DEFAULT_SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def uniform_hash(key: Sequence[str], seed: int) -> Column:
    """Hash the seed and key to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *key), 11
    ) / float(2**53)


def sample_rows(
    df: DataFrame, key: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows, or all rows if there are fewer."""
    return df.orderBy(uniform_hash(key, seed), *key).limit(n)


def split_randomly(
    df: DataFrame, key: Sequence[str], test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: test with probability ``test_fraction``, otherwise train. Equal keys get the same split."""
    return df.withColumn(
        "split", F.when(uniform_hash(key, seed) < test_fraction, TEST).otherwise(TRAIN)
    )


def split_groups_in_half(
    df: DataFrame, group_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per group with its ``split``: test for half (rounded down) and validation for the rest."""
    groups_df = (
        df.select(group_col)
        .distinct()
        .withColumn("_draw", uniform_hash([group_col], seed))
    )
    shuffled_df, total = number_rows(groups_df, ["_draw", group_col], "_place")
    return shuffled_df.select(
        group_col,
        F.when(F.col("_place") < total // 2, TEST).otherwise(VALIDATION).alias("split"),
    )


def split_sequentially(
    df: DataFrame,
    order_by: Sequence[str],
    train_fraction: Fraction = Fraction(7, 10),
    validation_fraction: Fraction = Fraction(2, 10),
) -> DataFrame:
    """Add ``row_position`` and ``split``, dividing ordered rows into consecutive train, validation and test sets."""
    numbered_df, total = number_rows(df, order_by, "row_position")
    position = F.col("row_position")
    split = (
        F.when(position < int(total * train_fraction), TRAIN)
        .when(
            position < int(total * (train_fraction + validation_fraction)), VALIDATION
        )
        .otherwise(TEST)
    )
    return numbered_df.withColumn("split", split)

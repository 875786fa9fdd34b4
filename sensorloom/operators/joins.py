"""Joins between large, skewed fact tables and dimension tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKey = str | Sequence[str] | Mapping[str, str]


def _normalize_join_keys(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Join a dimension's non-key columns onto a fact table. Null join keys never match.

    ``on`` names the shared join keys, or maps fact column names to dimension column names.

    There is no broadcast hint: Spark broadcasts the dimension only if its size is under the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions across tasks. AQE does this only if neither shuffle is shared with another operator.
    Null-safe equality guarantees that, because no upstream or downstream aggregation partitions by
    the same expression.
    """
    join_keys = _normalize_join_keys(on)
    aliases = {dim_key: f"_lookup_{i}" for i, dim_key in enumerate(join_keys.values())}
    lookup_df = dim_df.withColumnsRenamed(aliases).dropna(subset=list(aliases.values()))
    conditions = [
        F.col(fact_key).eqNullSafe(F.col(aliases[dim_key]))
        for fact_key, dim_key in join_keys.items()
    ]
    return fact_df.join(lookup_df, conditions, how).drop(*aliases.values())


def semi_join(fact_df: DataFrame, keys_df: DataFrame, on: JoinKey) -> DataFrame:
    """Return fact rows whose join key appears in ``keys_df``, without duplicating any."""
    return join_dimension(
        fact_df,
        keys_df.select(*_normalize_join_keys(on).values()).distinct(),
        on,
        "left_semi",
    )


def anti_join(fact_df: DataFrame, keys_df: DataFrame, on: JoinKey) -> DataFrame:
    """Return fact rows whose join key does not appear in ``keys_df``."""
    return join_dimension(
        fact_df,
        keys_df.select(*_normalize_join_keys(on).values()).distinct(),
        on,
        "left_anti",
    )


def apply_overrides(
    df: DataFrame, overrides_df: DataFrame | None, key: str
) -> DataFrame:
    """Apply manual overrides, given as one row per key with matching column names.

    A null override keeps the original value, and overrides for unmatched keys add no rows. Duplicate
    overrides for a key fail the job instead of duplicating rows.
    """
    if overrides_df is None:
        return df
    value_cols = [name for name in overrides_df.columns if name != key]
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"Several fixes for {key} "), F.col(key).cast("string"))
    )
    override = F.when(F.count("*") == 1, F.first(F.struct(*value_cols))).otherwise(
        duplicate_error
    )
    joined_df = join_dimension(
        df, overrides_df.groupBy(key).agg(override.alias("_fix")), key
    )
    return joined_df.withColumns(
        {name: F.coalesce(F.col("_fix")[name], name) for name in value_cols}
    ).drop("_fix")

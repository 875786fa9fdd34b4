"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Every document of a source expects the same number of copies: the source's target over its size. Those expectations
are laid end to end, shifted by one random offset per source, and a document is taken once for each whole number that
its stretch crosses. As the documents lie in order of size, a source misses its target by less than its longest text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.words import WORD_PATTERN
from sensorloom.operators.joins import join_dimension
from sensorloom.operators.ordering import number_rows
from sensorloom.sources.scratch import materialize

# Weights by source name, or a cycle of weights that is dealt to the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        names = F.array(*(_source_key(F.lit(name)) for name in weights))
        placed = sources.withColumn(
            "place", F.array_position(names, F.col("source_key")) - 1
        )
    else:
        placed = number_rows(sources, ["source_key"], "place").rows.withColumn(
            "place", F.col("place") % len(values)
        )
    weight = F.get(
        F.lit([float(value) for value in values]), F.col("place").cast("int")
    )
    return placed.withColumn("weight", F.coalesce(weight, F.lit(0.0))).drop("place")


def _source_key(source: Column) -> Column:
    """A key that is never null and sorts as the sources do, the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Share the budget by weight. What exceeds a source's ceiling is shared again, until no source is above its own."""
    ceiling = F.col("source_size") * max_repeats
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        is_full = ceiling <= weight * per_weight
        total, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, ceiling)),
            F.sum(F.when(~is_full, weight.cast("decimal(38,18)"))),
        ).first()
        raised = (
            (total * budget - (settled or 0)) / float(open_weight)
            if open_weight
            else per_weight
        )
        if raised <= per_weight:
            return sources.withColumn(
                "target", F.least(ceiling.cast("double"), weight * per_weight)
            )
        per_weight = raised


def _row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", _source_key(F.col("source")), "text")


def _rank_within_source(
    docs: DataFrame, weights: Weights, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    """One narrow row per document with its ``place`` in its source, and that source's size and target.

    Places come from a range sort over all sources, so a large source spans many tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    key = _source_key(F.col("source"))
    sized = docs.select(
        "doc_id",
        key.alias("source_key"),
        size.alias("size"),
        _row_key(seed).alias("row_key"),
    )
    lined = number_rows(
        materialize(sized), ["source_key", "size", "row_key"], "position"
    ).rows
    sources = lined.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    targets = _with_targets(
        _with_weights(materialize(sources), weights), budget, max_repeats
    )
    return join_dimension(lined, targets, "source_key", "inner").withColumn(
        "place", F.col("position") - F.col("first")
    )


def _copy_count(place: Column, seed: int) -> Column:
    """The whole numbers between the expected copies of all earlier documents, and of those and this one."""
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(2**32)) / 2**32
    # Summing only the fractions keeps rounding from ever adding a copy beyond the ceiling.
    fraction = expected - F.floor(expected)
    crosses = F.floor(offset + (place + 1) * fraction) > F.floor(
        offset + place * fraction
    )
    return (F.floor(expected) + crosses.cast("int")).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Sizes count words. The sources share ``budget`` times all words by weight, but none gets over ``max_repeats``
    times its own size. A null text has no words, the null source is a source like any other, and a source without
    words or without a weight gets nothing. Repeated rows and rows without an id each count as a document. Equal
    sizes are ordered by a hash, so the result depends on ``seed`` and not on partitioning. Other columns are ignored.
    """
    planned = _rank_within_source(docs, weights, budget, max_repeats, seed).withColumn(
        "copies", _copy_count(F.col("place"), seed)
    )
    taken = F.col("size") * F.col("copies")
    return planned.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as many times as :func:`plan_mix` says."""
    shared = (
        F.first(name).alias(name) for name in ("source_key", "source_size", "target")
    )
    lined = _rank_within_source(docs, weights, budget, max_repeats, seed)
    places = lined.groupBy("row_key").agg(F.min("place").alias("place"), *shared)
    # Repeats of one row lie side by side, and so take successive places.
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")) - 1
    return (
        docs.select(F.struct("*").alias("row"), _row_key(seed).alias("row_key"))
        .join(places, "row_key")
        .withColumn("place", F.col("place") + repeat)
        .select(
            "row",
            F.explode(F.array_repeat(F.lit(0), _copy_count(F.col("place"), seed))),
        )
        .select("row.*")
    )

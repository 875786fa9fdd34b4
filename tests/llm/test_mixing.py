"""Tests for source mixing: targets against exact rational arithmetic, and systematic sampling guarantees."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from sensorloom.llm import mixing
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"


def build_corpus():
    rng = random.Random(4)
    counts = {
        "B": 2,
        "a": 300,
        "b": 40,
        "": 5,
        "null": 20,
        "é": 60,
        "￿": 9,
        "🙂": 30,
        None: 25,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w w \t" * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (900, "blank", None), (901, "blank", " \n"), (902, "a", "")]


def compute_exact_targets(sizes, weights, budget=1):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = Fraction(budget) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize("budget", [1, 2.5, 4])
def test_sampled_sizes_are_within_one_document_of_redistributed_targets(spark, budget):
    rows = build_corpus()
    plan = mixing.plan_mix(
        spark.createDataFrame(rows, SCHEMA), (5, 2, 1), budget=budget
    ).collect()
    source_by_doc_id = {row[0]: row[1] for row in rows}
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    assert sorted(row.doc_id for row in plan) == sorted(source_by_doc_id)
    for source, target in compute_exact_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), budget
    ).items():
        source_rows = [row for row in plan if source_by_doc_id[row.doc_id] == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.createDataFrame(build_corpus(), SCHEMA)
    plans = [
        sorted(
            mixing.plan_mix(
                docs_df.repartition(num_partitions), (5, 2, 1), seed=seed
            ).collect()
        )
        for num_partitions, seed in ((1, 0), (7, 0), (7, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_mix_replicates_rows_according_to_plan(spark):
    rows = (
        build_corpus()
        + [(None, "b", "no id"), (None, "b", "none either")]
        + [(950, "b", "sent again")] * 7
    )
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    weights = {"a": 3, "b": 1, None: 0.5}
    planned_copies = Counter()
    for row in mixing.plan_mix(docs_df, weights).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mixing.mix(docs_df, weights)
    assert mixed_df.columns == docs_df.columns
    sampled_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in sampled_rows) == planned_copies
    assert {row.source for row in sampled_rows} == set(weights)
    assert {row[:3] for row in sampled_rows} <= set(rows)


@pytest.mark.parametrize(
    ("rows", "taken"),
    [([], []), ([(1, "a", None)], [0]), ([(1, None, "w " * 10**6)], [10**6])],
)
def test_handles_empty_input_null_text_and_very_long_text(spark, rows, taken):
    assert [
        row.taken
        for row in mixing.plan_mix(
            spark.createDataFrame(rows, SCHEMA), (5, 2, 1)
        ).collect()
    ] == taken

"""Tests for the generic operators on small DataFrames that include edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorloom.operators import (
    aggregates,
    columns,
    encoding,
    filters,
    joins,
    ordering,
    profiling,
    splits,
)
from sensorloom.operators.lifetimes import remaining_life
from sensorloom.operators.series import fill_missing_hours
from tests.building import create_df, settings
from tests.comparing import to_sorted_tuples

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_across_partitions_in_code_point_order(spark):
    texts = ["", "Z", "a", "\uffff", "😀", *map(str, range(500))]
    with settings(spark, MANY_PARTITIONS):
        numbered_df, row_count = ordering.number_rows(
            create_df(spark, "text string", zip(texts)), ["text"], "place"
        )
    assert row_count == len(texts)
    assert dict(numbered_df.collect()) == {
        text: i for i, text in enumerate(sorted(texts))
    }


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(3)
    rows = [
        (key, i * 3 - 40, rng.choice([None, *range(-5, 9)]))
        for key in ("a", "b", None)
        for i in range(60)
    ]
    result_df = ordering.with_preceding_aggregates(
        create_df(spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
        F.floor(F.col("at") / 10),
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    assert result_df.count() == len(rows)
    for key, position, _, total, peak in result_df.collect():
        preceding = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position < position and value is not None
        ]
        assert (total, peak) == (sum(preceding), max(preceding, default=None))


def test_first_and_last_per_key_return_entire_rows(spark):
    df = create_df(
        spark,
        "id int, at int, note string",
        [(1, None, "x"), (1, 2, None), (1, 3, "z"), (2, None, "y")],
    )
    assert to_sorted_tuples(
        aggregates.first_per_key(df, ["id"], ["at"], F.count("*").alias("rows"))
    ) == [
        (1, 2, None, 3),
        (2, None, "y", 1),
    ]
    assert to_sorted_tuples(aggregates.last_per_key(df, ["id"], ["at"])) == [
        (1, 3, "z"),
        (2, None, "y"),
    ]


def test_null_join_keys_never_match(spark):
    facts = create_df(spark, "key int", [(0,), (1,), (1,), (None,)])
    dimension = create_df(spark, "id int, name string", [(1, "one"), (None, "unknown")])
    assert to_sorted_tuples(joins.join_dimension(facts, dimension, {"key": "id"})) == [
        (0, None),
        (1, "one"),
        (1, "one"),
        (None, None),
    ]
    assert to_sorted_tuples(
        joins.semi_join(facts, dimension.union(dimension), {"key": "id"})
    ) == [(1,), (1,)]
    assert to_sorted_tuples(joins.anti_join(facts, dimension, {"key": "id"})) == [
        (0,),
        (None,),
    ]


def test_overrides_update_values_without_adding_rows(spark):
    schema = "id int, name string, zip string"
    df = create_df(spark, schema, [(1, "a", None), (2, "b", "2")])
    overrides = create_df(spark, schema, [(1, None, "1"), (3, "c", "3")])
    assert to_sorted_tuples(joins.apply_overrides(df, overrides, "id")) == [
        (1, "a", "1"),
        (2, "b", "2"),
    ]
    with pytest.raises(PySparkException, match="Several fixes for id"):
        joins.apply_overrides(df, overrides.union(overrides), "id").collect()


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match=r"\['b', 'c'\]"):
        columns.select_features(create_df(spark, "a int", []), ["a", "b", "c"])


def test_union_by_name_preserves_all_columns(spark):
    union_df = columns.union_by_name(
        [
            create_df(spark, "a int, b int", [(1, 2)]),
            create_df(spark, "c int, a int", [(3, 4)]),
        ]
    )
    assert to_sorted_tuples(union_df) == [(1, 2, None), (4, None, 3)]
    assert columns.find_non_null_columns(union_df, ["a", "b", "c"]) == ["a"]
    assert to_sorted_tuples(filters.find_rows_with_nulls(union_df, ["a", "b"])) == [
        (4, None, 3, ["b"])
    ]
    assert to_sorted_tuples(profiling.null_counts(union_df)) == [
        ("a", 2, 0),
        ("b", 1, 1),
        ("c", 1, 1),
    ]


def test_trailing_days_are_relative_to_latest_date(spark):
    days = [(date(2018, 3, day),) for day in (1, 7, 8, 10)]
    assert (
        sorted(
            to_sorted_tuples(
                filters.filter_trailing_days(
                    create_df(spark, "day date", days), "day", 3
                )
            )
        )
        == days[2:]
    )


def test_remaining_life_ends_at_last_report_even_after_failure(spark):
    reports = [
        ("a", 1, False),
        ("a", 3, True),
        ("a", 4, True),
        ("a", 6, None),
        ("b", 1, False),
        ("c", 2, None),
    ]
    df = create_df(
        spark,
        "id string, day date, failed boolean",
        [(key, date(2018, 1, day), failed) for key, day, failed in reports],
    )
    result_df = remaining_life(df, "id", "day", F.col("failed")).select(
        "id", "useful_life"
    )
    assert to_sorted_tuples(result_df) == [("a", 0), ("a", 2), ("a", 3), ("a", 5)]


def test_long_gaps_are_filled_hourly(spark):
    start = datetime(2018, 3, 1)
    rows = [
        ("long", start, 1),
        ("long", start + timedelta(hours=2048), 2),
        ("single", start, 3),
    ]
    filled_df = fill_missing_hours(
        create_df(spark, "key string, hour timestamp_ntz, value int", rows),
        ["key"],
        "hour",
    )
    values = {0: 1, 2048: 2}
    long_series = [
        ("long", start + timedelta(hours=i), i, values.get(i), i not in values)
        for i in range(2049)
    ]
    assert to_sorted_tuples(filled_df) == to_sorted_tuples(
        [*long_series, ("single", start, 0, 3, False)]
    )


def test_scaler_uses_range_of_training_data_only(spark, tmp_path):
    schema = "varied double, constant double, absent double"
    train_df = create_df(
        spark, schema, [(0.0, 5.0, None), (10.0, 5.0, None), (None, None, None)]
    )
    encoding.RangeScaler.fit(train_df, train_df.columns).save(
        spark, f"{tmp_path}/limits.json"
    )
    scaler = encoding.RangeScaler.load(spark, f"{tmp_path}/limits.json")
    test_df = create_df(spark, schema, [(20.0, 7.0, 1.0), (2.5, None, None)])
    assert to_sorted_tuples(scaler.transform(test_df)) == [
        (-0.5, None, None),
        (3.0, -1.0, None),
    ]


def test_categories_are_encoded_in_lexicographic_order(spark):
    df = create_df(spark, "zip string", [("9",), ("01.2",), ("9",), (None,)])
    assert to_sorted_tuples(encoding.build_category_index(df, "zip", "place").rows) == [
        ("01.2", 0),
        ("9", 1),
    ]
    encoded_df = encoding.one_hot_encode(df.distinct(), "zip", ["01.2", "5"])
    assert encoded_df.columns == ["zip", "is_01.2", "is_5"]
    assert to_sorted_tuples(encoded_df) == [("01.2", 1, 0), ("9", 0, 0), (None, 0, 0)]
    with pytest.raises(ValueError, match="more than 1 classes"):
        encoding.fit_classes(df, "zip", most=1)


def test_single_nonconforming_value_widens_inferred_type(spark):
    column_names = ["whole", "fraction", "day", "mixed", "empty"]
    rows = [
        ("-1", "1", "2018-01-01", "1", None),
        ("+2", "2.5", None, "2018-01-01", None),
    ]
    schema = profiling.infer_schema(
        create_df(spark, ", ".join(f"{name} string" for name in column_names), rows)
    )
    assert (
        schema.simpleString()
        == "struct<whole:bigint,fraction:double,day:date,mixed:string,empty:string>"
    )
    assert [field.nullable for field in schema] == [False, False, True, False, True]


def test_distinct_estimates_are_accurate_and_ignore_duplicates_and_partitioning(spark):
    df = spark.range(300_000).selectExpr(
        "id", "string(nullif(id % 11, 0)) AS few", "int(NULL) AS none"
    )
    estimates = to_sorted_tuples(
        profiling.estimate_distinct_counts(df.coalesce(1), df.columns)
    )
    assert estimates == [
        ("few", 27_273, 10),
        ("id", 0, pytest.approx(300_000, rel=0.03)),
        ("none", 300_000, 0),
    ]
    estimates_with_duplicates = profiling.estimate_distinct_counts(
        df.union(df).repartition(5), df.columns
    )
    assert [row[2] for row in to_sorted_tuples(estimates_with_duplicates)] == [
        row[2] for row in estimates
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (9, (6, 2, 1)), (30, (21, 6, 3))],
)
def test_sequential_split_has_exact_boundaries(spark, rows, sizes):
    split_rows = (
        splits.split_sequentially(spark.range(rows), ["id"]).orderBy("id").collect()
    )
    assert [row.split for row in split_rows] == ["train"] * sizes[0] + [
        "validation"
    ] * sizes[1] + ["test"] * sizes[2]


def test_random_splits_and_samples_depend_on_seed_not_partitioning(spark):
    df = spark.range(2001)
    for transform in (
        lambda df, seed: splits.split_randomly(df, ["id"], 0.3, seed),
        lambda df, seed: splits.split_groups_in_half(df, "id", seed),
        lambda df, seed: splits.sample_rows(df, ["id"], 10, seed),
    ):
        assert (
            to_sorted_tuples(transform(df.repartition(3), 1))
            == to_sorted_tuples(transform(df, 1))
            != to_sorted_tuples(transform(df, 2))
        )


def test_uniform_hash_is_unbiased_across_seeds(spark):
    num_seeds, num_keys = 200, 8
    hash_rows = (
        spark.range(num_keys)
        .select(
            "id",
            F.array(*(splits.uniform_hash(["id"], seed) for seed in range(num_seeds))),
        )
        .collect()
    )
    min_hash_counts = Counter(
        min(hash_rows, key=lambda row: row[1][seed]).id for seed in range(num_seeds)
    )
    stddev = math.sqrt(num_seeds / num_keys * (1 - 1 / num_keys))
    assert all(
        abs(min_hash_counts[key] - num_seeds / num_keys) < 4 * stddev
        for key in range(num_keys)
    )

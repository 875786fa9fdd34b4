"""Tests for candidate pair selection within buckets, using synthetic items that match on equal content."""

from __future__ import annotations

import numpy as np

from sensorloom.llm.linking import PairMatcher, link_groups


def run_linking(spark, rows, block_size):
    """Link (bucket, id, tier, content) rows and return their connected components and the number of pairs compared."""
    comparison_count = spark.sparkContext.accumulator(0)

    def build_verifier(contents):
        values = np.array(contents.to_pylist())

        def verify_pairs(left_indices, right_indices):
            comparison_count.add(len(left_indices))
            return values[left_indices] == values[right_indices]

        return verify_pairs

    input_df = spark.createDataFrame(
        rows, "bucket bigint, id bigint, tier bigint, content string"
    )
    members_df = input_df.selectExpr("bucket", "id", "2 AS crowd")
    items_df = input_df.selectExpr(
        "id", "tier", "binary(content) AS content", "X'00' AS sketch"
    )
    matcher = PairMatcher(
        lambda left, right: np.ones((len(left), len(right)), bool), build_verifier
    )
    return (
        dict(
            link_groups(members_df, items_df, matcher, block_size=block_size).collect()
        ),
        comparison_count.value,
    )


def test_large_bucket_compares_only_same_or_adjacent_tiers(spark):
    components, comparison_count = run_linking(
        spark, [(0, i, i // 5, str(i // 2)) for i in range(300)], block_size=4
    )
    assert components == {i: i - 1 for i in range(1, 300, 2)}
    assert comparison_count < 300 * 8


def test_false_positive_candidate_pairs_are_compared_once(spark):
    assert run_linking(
        spark, [(i // 2, i, 0, str(i)) for i in range(100)], block_size=256
    ) == ({}, 50)

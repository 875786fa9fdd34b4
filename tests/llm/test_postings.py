"""Tests for packed postings against reference key counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorloom.llm.arrays import GOLDEN_GAMMA, group_indices, stable_argsort
from sensorloom.llm.holdings import build_shared_key_index, build_posting_lists
from sensorloom.llm.postings import HOT_KEY_THRESHOLD, map_reduce_shared_postings
from sensorloom.session import get_shuffle_partitions


def test_shared_keys_are_colocated_and_hot_key_is_split_across_partitions(spark):
    input_df = spark.range(12_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, xxhash64(id % 9001)) AS key", "-id AS id"
    )

    def emit_postings(batches):
        return (np.stack([column.to_numpy() for column in batch]) for batch in batches)

    def add_key_counts(postings):
        _, inverse, counts = np.unique(
            postings[0], return_inverse=True, return_counts=True
        )
        return pa.table(
            {"key": postings[0], "id": postings[1], "seen": counts[inverse]}
        )

    results = map_reduce_shared_postings(
        input_df,
        emit_postings,
        add_key_counts,
        "key bigint, id bigint, seen bigint",
        fields=2,
        expected=0,
    ).collect()
    input_rows = input_df.collect()
    key_counts = Counter(row.key for row in input_rows)
    assert sorted(row[:2] for row in results) == sorted(
        tuple(row) for row in input_rows if key_counts[row.key] > 1
    )
    assert all(
        (
            row.seen == key_counts[row.key]
            if row.key
            else HOT_KEY_THRESHOLD < row.seen < key_counts[0] / 2
        )
        for row in results
    )


def test_small_input_produces_one_balanced_partition_per_task(spark):
    def emit_postings(batches):
        return (batch["id"].to_numpy()[None] // 2 for batch in batches)

    def count_postings(postings):
        return pa.table({"postings": [postings.shape[1]]})

    result_df = map_reduce_shared_postings(
        spark.range(20_000),
        emit_postings,
        count_postings,
        "postings bigint",
        fields=1,
        expected=20_000,
    )
    partition_sizes = [row.postings for row in result_df.collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        get_shuffle_partitions(spark),
        20_000,
    )
    assert max(partition_sizes) < 1.2 * min(partition_sizes)


def test_shared_key_index_packs_all_shared_postings_into_few_rows(spark):
    input_df = spark.range(12_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, xxhash64(id % 9001)) AS key", "-id AS id"
    )

    def emit_postings(batches):
        return (np.stack([column.to_numpy() for column in batch]) for batch in batches)

    index_df, num_postings = build_shared_key_index(
        input_df, emit_postings, fields=2, expected=12_000, turns=2
    )
    input_rows = input_df.collect()
    key_counts = Counter(row.key for row in input_rows)
    min_id_by_key = dict(sorted(input_rows, reverse=True))
    expected = sorted(
        (key, min_id_by_key[key], key_counts[key], doc_id)
        for key, doc_id in input_rows
        if key_counts[key] > 1
    )
    assert (
        sorted(
            (*row[:3], doc_id)
            for row in build_posting_lists(index_df).collect()
            for doc_id in row.holders
        )
        == expected
    )
    assert num_postings == len(expected) > 100 * index_df.count()


@pytest.mark.parametrize("other", [7, pow(int(GOLDEN_GAMMA), -1, 2**64)])
def test_keys_are_grouped_correctly_despite_hash_collisions(other):
    indices, offsets = group_indices(
        np.array([0, other, 5, 0, other, 0], np.uint64).view(np.int64), singles=False
    )
    assert sorted(group.tolist() for group in np.split(indices, offsets[1:-1])) == [
        [0, 3, 5],
        [1, 4],
    ]


@pytest.mark.parametrize("large", [9, 1 << 62])
def test_argsort_is_stable_for_small_and_large_values(large):
    assert stable_argsort(np.array([large, 0, large, 3, 0])).tolist() == [1, 4, 3, 0, 2]

"""Tests for Spearman footrule distance and nearest-neighbour search against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sensorloom.llm.neighbours import (
    PermutationIndex,
    footrule_distances,
    build_inverted_index,
)
from sensorloom.llm.queries import nearest_embeddings
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results, ids, vectors):
    """Return recall@10 against brute-force search, asserting that the reported scores and ranks are exact."""
    position_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = np.linalg.norm(vectors - vectors[position_by_id[query_id]], axis=1)
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert all(
            score == pytest.approx(distances[position_by_id[vec_id]], abs=1e-12)
            for _, vec_id, score in neighbours
        )
        ground_truth = [
            vec_id
            for vec_id in ids[np.lexsort([ids, distances])[:11]]
            if vec_id != query_id
        ][:10]
        hits += [vec_id in ground_truth for _, vec_id, _ in neighbours]
    return np.mean(hits)


def test_inverted_index_computes_footrule_distance_of_truncated_permutations():
    rng = np.random.default_rng(16)
    query, *permutations = (rng.permutation(20)[:6] for _ in range(40))

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 6
                for pivot in range(20)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(query) - get_pivot_ranks(permutation)).sum()
        for permutation in permutations
    ]
    assert (
        footrule_distances(
            query, *build_inverted_index(np.array(permutations), 20)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("noise", [0, 0.001])
def test_recall_across_shards_with_one_third_near_duplicate_vectors(spark, noise):
    ids = np.arange(12_000)
    vectors = np.random.default_rng(17).normal(size=(len(ids), 64))
    vectors[::3] = vectors[0] + noise * vectors[::3]
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )
    embeddings_df = spark.createDataFrame(zip(ids.tolist(), vectors.tolist()), SCHEMA)
    assert (
        compute_recall(
            PermutationIndex.build(embeddings_df)
            .search(embeddings_df.filter("vec_id % 100 = 0"))
            .collect(),
            ids,
            vectors,
        )
        >= 0.9
    )


def test_query_meets_recall_target(spark, large_tables):
    ids, vectors = zip(
        *spark.read.parquet(f"{large_tables}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        compute_recall(
            nearest_embeddings(spark, large_tables).collect(),
            np.array(ids),
            np.array(vectors),
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_duplicates_and_mismatched_dimensions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (5, [1.0, 0.0]),
        (9, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
        )
    )
    index = PermutationIndex.build(embeddings_df, shard_size=2)
    results = index.search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 9"), block_size=1
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 5, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
    ]
    assert index.search(embeddings_df.limit(0)).collect() == []
    assert (
        PermutationIndex.build(embeddings_df.limit(0)).search(embeddings_df).collect()
        == []
    )

"""Tests for set sketch properties, and for near-duplicate clustering against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from sensorloom.llm import near_dedup
from sensorloom.llm.components import connected_components
from sensorloom.llm.queries import near_duplicates, read_documents
from sensorloom.llm.set_sketch import estimate_similarity, sketch_sets
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    generate_random_words,
    with_clashing_columns,
)


def reference_near_dedup(rows):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in dict(rows).items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        pair
        for pair, count in intersection_sizes.items()
        if 100 * count >= 75 * (sum(len(shingle_sets[i]) for i in pair) - count)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def sketch(elements, num_registers=128):
    return sketch_sets(elements, np.array([0, len(elements)]), num_registers)[0]


@pytest.mark.parametrize("size", [2, 50, 100_000])
def test_sketches_merge_by_maximum_and_are_independent_within_a_batch(size):
    elements = np.random.default_rng(6).integers(2**64, size=size, dtype=np.uint64)
    empty, first, second = sketch_sets(elements, np.array([0, 0, size // 2, size]), 128)
    assert not empty.any()
    assert (first == sketch(elements[: size // 2])).all()
    assert (np.maximum(first, second) == sketch(elements)).all()


@pytest.mark.parametrize(
    ("own", "shared", "other"),
    [(0, 9, 0), (1, 6, 1), (0, 300, 100), (900, 500, 100), (50, 0, 70)],
)
def test_likelihood_estimate_approximates_jaccard_similarity(own, shared, other):
    elements = np.random.default_rng(7).integers(
        2**64, size=own + shared + other, dtype=np.uint64
    )
    first = sketch(elements[: own + shared], 4096)
    second = sketch(elements[own:], 4096)
    size_fraction = np.array((own + shared) / (own + 2 * shared + other))
    estimate = estimate_similarity(
        (first > second).sum(), (first < second).sum(), 4096, size_fraction
    )
    assert estimate == pytest.approx(shared / len(elements), abs=0.025)


def test_connected_components_with_chains_and_hub_split_across_tasks(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:250]),
    ]
    edges += [tuple(rng.choices(nodes[250:], k=2)) for _ in range(70)]
    edges_df = spark.createDataFrame(edges * 2, "one bigint, other bigint").repartition(
        16
    )
    expected = {
        node: component_id
        for node, component_id in reference_connected_components(nodes, edges).items()
        if node != component_id
    }
    assert sorted(
        connected_components(edges_df, links_per_task=20).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("block_size", [7, 256])
def test_clusters_match_all_pairs_reference(spark, block_size):
    rng = random.Random(9)
    original, passage, long_text = (
        generate_random_words(rng, count) for count in (120, 60, 150_000)
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(150)]
    texts += [
        passage + generate_random_words(rng, rng.randint(5, 30)) for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:80_000] + generate_random_words(rng, 70_000),
    ]
    texts.append(generate_random_words(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    # Boundary cases: Jaccard similarity exactly at the 0.75 threshold, and just below it.
    at_threshold = generate_random_words(rng, 104)
    below_threshold = generate_random_words(rng, 104)
    texts = list(
        map(
            " ".join,
            [
                *texts,
                at_threshold,
                at_threshold[:79],
                below_threshold,
                below_threshold[:78],
            ],
        )
    )
    texts += [texts[0]] * 100 + [
        None,
        "",
        " \n",
        "",
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "a " * 4,
        "a " * 5,
        "a " * 6,
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    result_df = near_dedup.find_near_duplicates(
        create_documents_df(spark, rows + rows[:5]), block_size=block_size
    )
    assert sorted(map(tuple, result_df.collect())) == reference_near_dedup(
        rows + rows[:5]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rows = [(2, "A b"), (1, "a b"), (1, "a b"), (3, None), (4, None), (None, "a b")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert (
        near_dedup.find_near_duplicates(create_documents_df(spark, [])).collect() == []
    )


def test_query_matches_all_pairs_reference(spark, tables):
    rows = read_documents(spark, tables).select("doc_id", "text").collect()
    assert sorted(
        map(tuple, near_duplicates(spark, tables).collect())
    ) == reference_near_dedup(rows)

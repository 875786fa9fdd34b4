"""Test tree-merge exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sensorloom.llm import exact_dedup
from sensorloom.llm.queries import exact_duplicates, read_documents
from tests.llm.corpus import create_documents_df, with_clashing_columns


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (11, 2), (17, 4)])
def test_matches_reference_for_any_partition_count_and_fan_in(
    spark, partitions, fan_in
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abé \t\n\v A", k=rng.randint(0, 7))) for _ in range(3000)
    ]
    texts += ["one third of all"] * 1500 + [
        None,
        "",
        "x " * 2_000_000,
        "x" * 2_000_000,
        "x" * 1_999_999 + "y",
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    rows += rows[:20]
    actual = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, rows, partitions), fan_in=fan_in
    ).collect()
    assert sorted(
        (*row[:4], row.digest.hex()) for row in actual
    ) == reference_exact_dedup(rows)


def test_drop_exact_duplicates_preserves_columns_without_join_fan_out(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (3, "c"),
        (4, None),
        (5, ""),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows).select("text", "doc_id")
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows[2:5] + rows[6:])


def test_hash_collision_raises_error(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_key", lambda normalised: bytes(48))
    with pytest.raises(ValueError, match="different text"):
        exact_dedup.find_exact_duplicates(
            create_documents_df(spark, [(1, "one"), (2, "other")])
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference(spark, tables):
    rows = read_documents(spark, tables).select("doc_id", "text").collect()
    assert sorted(
        map(tuple, exact_duplicates(spark, tables).collect())
    ) == reference_exact_dedup(rows)

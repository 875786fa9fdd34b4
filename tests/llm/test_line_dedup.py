"""Tests for fingerprints, edit distance and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorloom.llm import edit_distance, line_dedup
from sensorloom.llm.arrays import lengths_to_offsets
from sensorloom.llm.edit_distance import LineComparer
from sensorloom.llm.queries import read_documents, repeated_lines
from sensorloom.sources import scratch
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    generate_random_words,
    with_clashing_columns,
)

LINES = st.lists(
    st.sampled_from(["a", "b", "ab", "éa", "abba"]), min_size=1, max_size=12
)


@cache
def table_distance(first, second):
    code_points = np.array(list(map(ord, second)))
    row = positions = np.arange(len(second) + 1)
    for i, char in enumerate(first, 1):
        from_previous_row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(from_previous_row - positions) + positions
    return row[-1]


def assert_similarity_matches_reference(lines, percent):
    left_indices, right_indices = np.indices([len(lines)] * 2).reshape(2, -1)
    expected = [
        100 * table_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
        for left in lines
        for right in lines
    ]
    assert (
        LineComparer(lines, percent).are_similar(left_indices, right_indices).tolist()
        == expected
    )


def reference_simhash(features):
    votes = [
        sum(2 * (feature >> bit & 1) - 1 for feature in features) for bit in range(64)
    ]
    return sum(
        (vote > 0 or vote == 0 and features[0] >> bit & 1) << bit
        for bit, vote in enumerate(votes)
    )


def normalise_line(line):
    return " ".join(re.findall("[a-z0-9\x80-\U0010ffff]+", line.lower()))


def reference_line_dedup(rows, rule):
    line_by_position = {
        (doc_id, i): normalise_line(line)
        for doc_id, text in rows
        for i, line in enumerate((text or "").split("\n"))
    }
    lines = set(line_by_position.values()) - {""}

    def is_similar(left, right):
        max_distance = (100 - rule.percent) * max(len(left), len(right)) // 100
        return (
            abs(len(left) - len(right)) <= max_distance
            and table_distance(left, right) <= max_distance
        )

    components = reference_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair))
    )
    first_seen = {}
    retained_positions = {
        position
        for position, line in sorted(line_by_position.items())
        if not line or first_seen.setdefault(components[line], position) == position
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) in retained_positions
        )
        for doc_id, text in rows
    }


@settings(deadline=None)
@given(LINES, st.lists(LINES, min_size=1), st.integers(0, 100))
def test_edit_similarity_matches_reference(words, other_words, percent):
    assert_similarity_matches_reference(
        ["", *map(" ".join, [words, *other_words])], percent
    )


@pytest.mark.parametrize("percent", [70, 85, 88, 90, 92, 95, 100])
def test_edit_similarity_of_long_and_repetitive_lines(percent):
    rng = random.Random(13)
    words = generate_random_words(rng, 200)
    lines = [
        " ".join(replace_random_words(rng, words, num_changes)[num_changes % 3 :])
        for num_changes in (0, 1, 10, 20, 25, 40)
    ]
    assert_similarity_matches_reference(
        [*lines, lines[0].replace("a", "é"), "ab" * 700, "ba" * 650 + "c" * 70], percent
    )


def test_prefilter_rejects_lines_sharing_only_a_phrase(monkeypatch):
    rng = random.Random(26)
    phrase = generate_random_words(rng, 10)
    lines = [
        " ".join(
            generate_random_words(rng, 30) + phrase + generate_random_words(rng, 30)
        )
        for _ in range(20)
    ]
    monkeypatch.delattr(LineComparer, "_are_within")
    assert (
        not LineComparer(lines, 90).are_similar(*np.triu_indices(len(lines), 1)).any()
    )


def test_prefilter_rejects_repetitive_lines_with_different_word_frequencies(
    monkeypatch,
):
    lines = ["the " * count + "and " * (200 - count) for count in range(10, 200, 40)]
    monkeypatch.delattr(LineComparer, "_are_within")
    assert (
        not LineComparer(lines, 90).are_similar(*np.triu_indices(len(lines), 1)).any()
    )


def test_long_lines_differing_in_short_middle_section_skip_diagonal_algorithm(
    monkeypatch,
):
    rng = random.Random(32)
    middles = [
        "".join(rng.choices("abcdé ", k=length))
        for length in (60, 100, 125, 130, 135, 140, 145, 170, 200)
    ]
    monkeypatch.delattr(LineComparer, "_are_within")
    assert_similarity_matches_reference(
        ["la " * 200 + middle + " ha" * 50 for middle in middles], 90
    )


@given(st.text("abé ", max_size=80), st.text("abé ", min_size=1, max_size=80))
def test_bit_parallel_distance_matches_reference(first, second):
    assert edit_distance._bit_parallel_distance(first, second) == table_distance(
        first, second
    )


def test_non_candidate_lines_are_freed_from_scratch_storage_before_linking(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(34)
    link_groups = line_dedup.link_groups
    scratch_bytes = []
    texts = [" ".join(generate_random_words(rng, 500)) for _ in range(300)]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())

    def link_groups_spy(*args, **kwargs):
        scratch_bytes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return link_groups(*args, **kwargs)

    monkeypatch.setattr(line_dedup, "link_groups", link_groups_spy)
    duplicates = line_dedup.find_duplicate_lines(
        create_documents_df(spark, enumerate([*texts, f"{texts[7]} more"]))
    ).collect()
    assert duplicates == [(300, 0, 7, 0)]
    assert 0 < scratch_bytes[0] < sum(map(len, texts)) / 10


@pytest.mark.parametrize("percent", [0, 50, 90, 100])
def test_compatible_lengths_are_at_most_one_tier_apart(spark, percent):
    rule = line_dedup.LineSimilarityRule(percent)
    min_length = F.greatest(F.ceil(F.col("id") * percent / 100), F.lit(1))
    assert (
        spark.range(1, 100_000)
        .filter(rule.tier(F.col("id")) - rule.tier(min_length) <= 1)
        .count()
        == 99_999
    )


def test_bands_cover_all_compatible_lengths_with_bounded_block_counts():
    lengths = np.arange(1, 2000)
    line_counts = (50 * lengths * np.exp(-lengths / 180)).astype(np.int64)
    bands = line_dedup.LineSimilarityRule().bands(lengths, line_counts)
    block_counts = line_counts * np.where(lengths < 48, 384, 128)
    for length in lengths.tolist():
        assert any(
            low <= length - length // 10 and length <= high for low, high, _ in bands
        )
    assert all(
        num_blocks == block_counts[low - 1 : high].sum() < block_counts.sum() / 4
        for low, high, num_blocks in bands
    )


def test_removes_near_duplicates_across_band_boundaries(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_FEWEST_BAND_BLOCKS", 12_000)
    rng = random.Random(27)
    originals = [
        " ".join(generate_random_words(rng, length))[: length - 1] + "s"
        for length in range(50, 400, 4)
    ]
    near_duplicates = [
        line + "".join(rng.choices("0123456789", k=len(line) // 9))
        for line in originals
    ]
    assert (
        len(
            line_dedup.LineSimilarityRule().bands(
                *np.unique(
                    list(map(len, originals + near_duplicates)), return_counts=True
                )
            )
        )
        > 1
    )
    deduped_df = line_dedup.drop_duplicate_lines(
        create_documents_df(
            spark, [(1, "\n".join(originals)), (2, "\n".join(near_duplicates))]
        )
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "\n".join(originals),
        2: "",
    }


def test_simhash_matches_bitwise_majority_vote():
    offsets = lengths_to_offsets([1, 2, 7, 255, 256, 900])
    features = np.random.default_rng(10).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    ) | np.uint64(1)
    expected = [
        reference_simhash(segment.tolist())
        for segment in np.split(features, offsets[1:-1])
    ]
    assert line_dedup.simhash(features, offsets).view(np.uint64).tolist() == expected


@pytest.mark.parametrize("length", [10, 30, 200])
def test_fingerprint_screen_accepts_near_duplicates_and_rejects_unrelated_lines(length):
    rng = random.Random(length)
    originals = [generate_random_words(rng, length) for _ in range(400)]
    sides = originals, [
        replace_random_words(rng, words, length // 10) for words in originals
    ]
    fingerprints = (
        line_dedup.fingerprint(list(map(" ".join, side))).view(np.uint8)
        for side in sides
    )
    candidate_mask = line_dedup.LineSimilarityRule().screen(*fingerprints)
    assert candidate_mask.sum() == candidate_mask.trace() >= 0.9 * len(originals)


def test_near_duplicates_share_one_bucket_and_shifted_phrases_are_excluded():
    rng = random.Random(24)
    rule = line_dedup.LineSimilarityRule()
    words = generate_random_words(rng, 60)
    lines = list(
        map(
            " ".join,
            [words, replace_random_words(rng, words, 2)[1:], words[30:] + words[:30]],
        )
    )
    postings = np.hstack(
        list(line_dedup.select_min_blocks(lines, rule.voters, rule.blocks))
    )
    assert set(postings[0, postings[1] == 0]) & set(postings[0, postings[1] == 2])
    candidates = rule.meetings(postings[:, postings[0].argsort()]).to_pydict()
    assert (set(candidates["id"]), len(set(candidates["bucket"]))) == ({0, 1}, 1)


@pytest.mark.parametrize("block_size", [5, 256])
def test_line_dedup_matches_all_pairs_reference(spark, block_size):
    rng = random.Random(11)
    rule = line_dedup.LineSimilarityRule()
    originals = [
        generate_random_words(rng, count) for count in (3, 12, 30, 60, 60, 120)
    ]
    lines = [
        " ".join(replace_random_words(rng, words, rng.randint(0, 3)))
        for words in originals
        for _ in range(25)
    ]
    lines += [" ".join(rng.sample(originals[3], 60)) for _ in range(5)]
    lines += [
        "Read MORE!",
        "read  more\r",
        "ÉTÉ 2020",
        "été, 2020",
        "été 2021",
        "",
        "* * *",
    ] * 15
    rng.shuffle(lines)
    rows = [(50 - i, "\n".join(lines[i::40])) for i in range(40)]
    rows += [(60, None), (61, ""), (62, "\n"), (63, "x\nx\n")]
    deduped_df = line_dedup.drop_duplicate_lines(
        create_documents_df(spark, rows), rule, block_size=block_size
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == reference_line_dedup(
        rows, rule
    )


def test_removes_near_duplicates_with_character_level_edits(spark):
    # Synthetic data: random CJK ideographs, and words with a typo at every tenth character.
    rng = random.Random(16)
    pairs = [("All rights reserved", "All rights reserve"), ("newsletter", "newsleter")]
    for length in (10, 25, 80, 600):
        cjk_line = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(length))
        spaced_line = " ".join(generate_random_words(rng, length))[: length - 1] + "s"
        pairs.append((cjk_line, cjk_line[:5] + "的" + cjk_line[6:]))
        pairs.append(
            (
                spaced_line,
                "".join(
                    "0" if i % 10 == 9 else char for i, char in enumerate(spaced_line)
                ),
            )
        )
    originals, near_duplicates = map("\n".join, zip(*pairs))
    deduped_df = line_dedup.drop_duplicate_lines(
        create_documents_df(spark, [(1, originals), (2, near_duplicates)])
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {1: originals, 2: ""}


def test_handles_long_lines_duplicate_rows_null_ids_and_clashing_columns(spark):
    rng = random.Random(12)
    words = generate_random_words(rng, 100_000)
    long_line = " ".join(words)
    near_duplicate = " ".join(replace_random_words(rng, words, 30)[5:])
    rows = [
        (1, long_line + "\nend"),
        (2, "own\nend"),
        (2, "own\nend"),
        (3, near_duplicate),
        (None, "end"),
        (4, "end\n" * 50_000),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = line_dedup.drop_duplicate_lines(docs_df)
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)
    actual = sorted(
        (row.doc_id or 0, row.text, len(row.removed_lines))
        for row in deduped_df.collect()
    )
    assert actual == [
        (0, "end", 0),
        (1, rows[0][1], 0),
        (2, "own", 1),
        (2, "own", 1),
        (3, "", 1),
        (4, "", 50_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        line_dedup.drop_duplicate_lines(create_documents_df(spark, [])).collect() == []
    )


def test_query_removes_all_exact_and_some_near_duplicate_lines(spark, tables):
    before, after = (
        [
            normalise_line(line)
            for row in docs_df.collect()
            for line in row.text.split("\n")
            if normalise_line(line)
        ]
        for docs_df in (read_documents(spark, tables), repeated_lines(spark, tables))
    )
    assert 0.9 * len(set(before)) < len(set(after)) == len(after) < len(set(before))

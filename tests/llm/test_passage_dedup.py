"""Tests for compact window properties, and for passage deduplication against a brute-force scan of 50-word n-grams."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sensorloom.llm import passage_dedup
from sensorloom.llm.alignment import SourceIndex
from sensorloom.llm.arrays import lengths_to_offsets
from sensorloom.llm.queries import read_documents, repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
)


def exact_repeats(rows, ngram_size=50):
    """Yield the document ID and byte span of every word n-gram that also occurs in a document with a lower ID."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"\S+", text.encode().lower()))
        words = [match[0] for match in matches]
        for i in range(len(matches) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(words[i : i + ngram_size]), doc_id
                )
                != doc_id
            ):
                yield doc_id, matches[i].start(), matches[i + ngram_size - 1].end()


def assert_all_removed(duplicate_spans, deduped_rows):
    removed_offsets = {
        row.doc_id: {
            offset
            for passage in row.passages
            for offset in range(passage.start, passage.end)
        }
        for row in deduped_rows
    }
    assert duplicate_spans
    assert [
        span
        for span in duplicate_spans
        if not removed_offsets[span[0]].issuperset(range(*span[1:]))
    ] == []


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_compact_windows_cover_each_long_span_once_with_its_minimum(texts, min_length):
    values = np.array(sum(texts, []), np.uint64) << np.uint64(32)
    offsets = lengths_to_offsets(list(map(len, texts)))
    covered_spans = [
        (start, stop, values[centre])
        for left, centre, right in passage_dedup.compact_windows(
            values, offsets, min_length
        )
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + min_length), right + 1)
    ]
    assert sorted(covered_spans) == [
        (start, stop, values[start:stop].min())
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high)
        for stop in range(start + min_length, high + 1)
    ]


@given(st.text("ab", max_size=60), st.text("ab", max_size=60))
def test_alignment_covers_all_exact_duplicates_in_repetitive_texts(source, excerpt):
    source = " ".join(source)
    excerpt = " ".join(excerpt)
    passages = list(SourceIndex(source.encode(), 2).passages(excerpt.encode(), 6, 75))
    for _, start, end in exact_repeats([(0, source), (1, excerpt)], 6):
        assert any(low <= start and end <= high for low, high, _ in passages)


def get_probed_keys(keys, key_frequencies, rule=passage_dedup.PassageRule()):
    """Return the keys used to look up a text's candidate sources. Keys in `key_frequencies` occur in earlier documents."""
    shared_keys = [
        {
            "at": i,
            "key": key,
            "crowd": key_frequencies.get(key, 2),
            "is_seen": key in key_frequencies,
        }
        for i, key in enumerate(keys)
        if key in key_frequencies or keys.count(key) > 1
    ]
    (batch,) = rule.probes(
        iter(
            [pa.record_batch({"doc_id": [1], "shared": [shared_keys], "cuts": [None]})]
        )
    )
    return set(batch.filter(batch["is_probe"])["key"].to_pylist())


def test_repeated_word_is_probed_only_if_its_run_reaches_passage_length():
    key_frequencies = {1: 20_000, 2: 4, 3: 4, 4: 4, 5: 4, 6: 9_000}
    assert get_probed_keys([1] * 36 + [2, 3, 4, 5] + [6] * 36, key_frequencies) == {
        2,
        3,
        4,
        5,
    }
    assert get_probed_keys([1] * 46 + [2, 3, 4, 5] + [6] * 36, key_frequencies) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_every_possible_passage_source_contains_a_probe_key():
    rng = random.Random(23)
    rule = passage_dedup.PassageRule(min_words=8, shingle_words=1)
    for _ in range(1000):
        keys = [
            key
            for _ in range(12)
            for key in [rng.randrange(25)] * rng.choice([1, 1, 1, 5])
        ]
        key_frequencies = {
            key: 2 ** rng.randint(1, 6) for key in keys if rng.random() < 0.8
        }
        unprobed_keys = set(key_frequencies) - get_probed_keys(
            keys, key_frequencies, rule
        )
        for low, high in combinations(range(len(keys) + 1), 2):
            span_keys = set(keys[low:high])
            if high - low >= 8 and {keys[low], keys[high - 1]} <= unprobed_keys:
                assert 4 * len(span_keys & unprobed_keys) < 3 * len(span_keys)


def test_any_three_quarters_of_passage_shingles_meet_source_weight_threshold():
    rng = random.Random(30)
    rule = passage_dedup.PassageRule(min_words=8, shingle_words=1)
    for _ in range(300):
        keys = [
            key
            for _ in range(12)
            for key in [rng.randrange(25)] * rng.choice([1, 1, 1, 5, 9])
        ]
        weight_overrides = dict(
            rule.heavy_shingles(np.arange(len(keys)), np.array(keys)).tolist()
        )
        for low, high in combinations(range(len(keys) + 1), 2):
            if high - low >= 8:
                span_keys = set(keys[low:high])
                assert (
                    min(weight_overrides.get(key) or rule.weight() for key in span_keys)
                    * len(span_keys)
                    >= passage_dedup._PASSAGE_WEIGHT
                )


def test_documents_sharing_only_a_common_line_are_not_compared(spark):
    rng = random.Random(31)
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingPassageRule(passage_dedup.PassageRule):
        def further_passages(self, tile):
            comparison_count.add(len(tile["firsts"].drop_null()))
            return super().further_passages(tile)

    lines = [generate_random_words(rng, 22) for _ in range(3)]
    fragments = lines * 40 + [
        lines[0] + lines[1] + lines[2],
        lines[2] + lines[1] + lines[0],
    ]
    texts = [
        " ".join(
            generate_random_words(rng, 30) + fragment + generate_random_words(rng, 30)
        )
        for fragment in fragments
    ]
    duplicates = passage_dedup.find_duplicate_passages(
        create_documents_df(spark, enumerate(texts)), CountingPassageRule()
    ).collect()
    assert [(row.doc_id, row.source_id) for row in duplicates] == [(121, 120)]
    assert comparison_count.value <= 2


def test_each_text_is_indexed_once_across_comparisons(monkeypatch):
    words = generate_random_words(random.Random(25), 120)
    indexed_texts = []
    original_init = SourceIndex.__init__
    texts = [
        " ".join([*words[: 40 + i], "changed", *words[41 + i :]]).encode()
        for i in range(20)
    ]
    pairs = [
        {
            "doc_id": doc_id,
            "source_id": source_id,
            "own": texts[doc_id],
            "text": texts[source_id],
        }
        for doc_id in range(20)
        for source_id in range(doc_id)
    ]

    def init_spy(self, text, *args):
        indexed_texts.append(text)
        original_init(self, text, *args)

    monkeypatch.setattr(SourceIndex, "__init__", init_spy)
    (batch,) = passage_dedup.PassageRule().verify(
        iter([pa.RecordBatch.from_pylist(pairs)])
    )
    assert [
        (row["doc_id"], row["source_id"], row["start"], row["end"])
        for row in batch.to_pylist()
    ] == [(pair["doc_id"], pair["source_id"], 0, len(pair["own"])) for pair in pairs]
    assert sorted(indexed_texts) == sorted(texts)


def test_removes_injected_duplicate_passages_and_preserves_other_text(spark):
    rng, rows, expected = random.Random(13), [], {}

    def add_document(passage, is_removed):
        prefix, suffix = (
            " ".join(generate_random_words(rng, rng.randint(1, 80))) for _ in range(2)
        )
        rows.append((len(rows), f"{prefix} {' '.join(passage)}\n{suffix}"))
        expected[len(rows) - 1] = f"{prefix} \n{suffix}" if is_removed else rows[-1][1]

    shared_passage = generate_random_words(rng, 50)
    short_passage = generate_random_words(rng, 49)
    for copy_index in range(150):
        add_document(
            (
                [word.replace("a", "A") for word in shared_passage]
                if copy_index % 2
                else shared_passage
            ),
            copy_index > 0,
        )
    for _ in range(20):
        add_document(short_passage, False)
        original = generate_random_words(rng, 160)
        add_document(original, False)
        add_document(
            [
                *original[:40],
                "changed",
                *original[41:80],
                "inserted",
                *original[80:120],
                *original[121:],
            ],
            True,
        )
        add_document(
            [word if i % 8 else f"other{i}" for i, word in enumerate(original)], False
        )
    deduped_rows = passage_dedup.drop_duplicate_passages(
        create_documents_df(spark, rows)
    ).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == expected
    assert all(
        passage.source_id < row.doc_id and passage.similarity >= 0.75
        for row in deduped_rows
        for passage in row.passages
    )


def test_detects_duplicate_passage_when_its_phrases_occur_in_earlier_documents(spark):
    rng, texts = random.Random(14), []
    for step in [10] * 5 + [25] * 25:
        passage = generate_random_words(rng, 52)
        fragments = [passage[i : i + 14] for i in range(0, 52, step)] + [
            passage,
            passage,
        ]
        texts += [
            " ".join(
                generate_random_words(rng, 60)
                + fragment
                + generate_random_words(rng, 60)
            )
            for fragment in fragments
        ]
    rows = list(enumerate(texts))
    deduped_rows = passage_dedup.drop_duplicate_passages(
        create_documents_df(spark, rows)
    ).collect()
    assert_all_removed(list(exact_repeats(rows)), deduped_rows)
    assert sum(bool(row.passages) for row in deduped_rows) == 30


def test_detects_near_duplicate_despite_earlier_partial_quotes(spark):
    rng, texts, expected = random.Random(17), [], []
    for num_quotes in [1] * 20 + [40]:
        passage = generate_random_words(rng, 60)
        near_duplicate = [*passage[:30], "changed", *passage[31:]]
        for fragment in [passage[:35], passage[-35:]] * num_quotes + [
            passage,
            near_duplicate,
        ]:
            prefix, suffix = (
                " ".join(generate_random_words(rng, 60)) for _ in range(2)
            )
            texts.append(" ".join([prefix, *fragment, suffix]))
            expected.append(
                f"{prefix}  {suffix}" if fragment is near_duplicate else texts[-1]
            )
    deduped_df = passage_dedup.drop_duplicate_passages(
        create_documents_df(spark, enumerate(texts))
    )
    assert [
        row.doc_id for row in deduped_df.collect() if row.text != expected[row.doc_id]
    ] == []


def test_near_duplicate_cluster_yields_no_nested_passages(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(passage_dedup, "_HOLDER_BYTES", 40_000)
    words = generate_random_words(random.Random(28), 150)
    # The last third retains over 75% of its shingles but has too many gaps to match, so every candidate is compared.
    edited_positions = {*range(60, 100), 117, 133}
    near_duplicates = [
        [
            f"own{copy_index}-{i}" if i in edited_positions else word
            for i, word in enumerate(words)
        ]
        for copy_index in range(20)
    ]
    originals = [[*words, f"end{i}"] for i in range(40)]
    docs_df = create_documents_df(
        spark, enumerate(map(" ".join, originals + near_duplicates))
    )
    duplicates = passage_dedup.find_duplicate_passages(docs_df).collect()
    full_length, prefix_length = (
        len(" ".join(fragment).encode()) for fragment in (words, words[:60])
    )
    assert sorted(duplicates) == [
        (doc_id, 0, full_length if doc_id < 40 else prefix_length, 0, 1.0)
        for doc_id in range(1, 60)
    ]


def test_handles_long_texts_duplicate_rows_null_ids_and_clashing_columns(spark):
    long_text = " ".join(generate_random_words(random.Random(15), 200_000))
    repetitive_text = "la " * 20_000
    tail = long_text[-2000:].partition(" ")[2]
    rows = [
        (1, long_text),
        (2, f"own {tail}"),
        (2, f"own {tail}"),
        (None, tail),
        (3, None),
        (4, ""),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = passage_dedup.drop_duplicate_passages(docs_df)
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)
    actual = sorted((row.doc_id or 0, row.text) for row in deduped_df.collect())
    assert actual == [
        (0, tail),
        (1, long_text),
        (2, "own "),
        (2, "own "),
        (3, None),
        (4, ""),
        (5, repetitive_text),
        (6, " "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        passage_dedup.drop_duplicate_passages(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_removes_all_exact_duplicates_and_modifies_few_other_documents(
    spark, tables
):
    duplicate_spans = list(
        exact_repeats(read_documents(spark, tables).select("doc_id", "text").collect())
    )
    deduped_rows = repeated_passages(spark, tables).collect()
    assert_all_removed(duplicate_spans, deduped_rows)
    assert sum(row.n_passages > 0 for row in deduped_rows) <= 1.15 * len(
        {doc_id for doc_id, _, _ in duplicate_spans}
    )

"""Test passage alignment, based solely on shingle Jaccard similarity, against a brute-force search of span pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from sensorloom.llm.alignment import ExcerptBatch, SourceIndex
from tests.llm.corpus import generate_random_words


def passages(source, target, shingle_size=5, min_words=50):
    return list(
        SourceIndex(" ".join(source).encode(), shingle_size).passages(
            " ".join(target).encode(), min_words, 75
        )
    )


@pytest.mark.parametrize(
    ("edit", "similarity"),
    [("inserted", 82 / 103), ("deleted", 82 / 103), ("swapped", 72 / 80)],
)
def test_long_edits_and_reordering_do_not_split_passage(edit, similarity):
    rng = random.Random(18)
    words = generate_random_words(rng, 90)
    with_insertion = words[:45] + generate_random_words(rng, 13) + words[45:]
    swapped = words[40:80] + words[:40]
    cases = {
        "inserted": (words, with_insertion),
        "deleted": (with_insertion, words),
        "swapped": (words[:80], swapped),
    }
    source, target = cases[edit]
    actual = passages(
        generate_random_words(rng, 70) + source + generate_random_words(rng, 70), target
    )
    assert actual == [(0, len(" ".join(target).encode()), similarity)]


def test_distant_source_phrase_is_treated_as_insertion():
    source = generate_random_words(random.Random(22), 3000)
    target = source[1000:1045] + source[2500:2506] + source[1045:1090]
    assert passages(source, target) == [(0, len(" ".join(target).encode()), 82 / 96)]


def test_passage_coverage_matches_brute_force():
    rng = random.Random(19)
    for _ in range(150):
        unique_words = (f"{number:03}" for number in range(1000))
        source = [next(unique_words) for _ in range(26)]
        target = source.copy()
        for _ in range(rng.randint(1, 4)):
            edit_pos = rng.randrange(len(target))
            insert_pos = rng.randrange(len(target))
            edit_slice = slice(edit_pos, edit_pos + rng.randint(0, 6))
            moved, target[edit_slice] = target[edit_slice], [
                next(unique_words) for _ in range(rng.randint(0, 2))
            ]
            target[insert_pos:insert_pos] = moved * rng.randint(0, 2)
        target_shingles, source_shingles = list(zip(target, target[1:])), list(
            zip(source, source[1:])
        )
        source_spans = [
            set(source_shingles[low:high])
            for low, high in combinations(range(len(source)), 2)
        ]
        expected = set()
        for low, high in combinations(range(len(target)), 2):
            span, endpoints = set(target_shingles[low:high]), {
                target_shingles[low],
                target_shingles[high - 1],
            }
            if high - low >= 9 and any(
                endpoints <= other and 4 * len(span & other) >= 3 * len(span | other)
                for other in source_spans
            ):
                expected.update(range(low, high + 1))
        actual = passages(source, target, 2, 10)
        assert {
            i for start, end, _ in actual for i in range(start // 4, end // 4 + 1)
        } == expected


@pytest.mark.parametrize("vocabulary", [2, 5, 12, 10_000])
def test_pruning_keeps_texts_with_new_passage_or_lower_source_id(vocabulary):
    rng = random.Random(vocabulary)

    def build_mutated_index(words):
        mutated = words.copy()
        for _ in range(rng.randint(0, 6)):
            edit_pos = rng.randrange(len(mutated))
            insert_pos = rng.randrange(len(mutated))
            edit_slice = slice(edit_pos, edit_pos + rng.randint(0, 4))
            moved, mutated[edit_slice] = mutated[edit_slice], rng.choices(
                range(vocabulary), k=rng.randint(0, 2)
            )
            mutated[insert_pos:insert_pos] = moved * rng.randint(0, 2)
        return SourceIndex(" ".join(map(str, mutated)).encode(), 2)

    def find_spans(source, text):
        return [
            text.in_bytes(start, stop)
            for start, stop, _ in source.spans_in(text, 10, 75)
        ]

    def is_strictly_contained(span, others):
        return any(
            other != span and other[0] <= span[0] and span[1] <= other[1]
            for other in others
        )

    for _ in range(60):
        words = rng.choices(range(vocabulary), k=50)
        known_source, new_source, *texts = (
            build_mutated_index(words) for _ in range(10)
        )
        known_spans = [
            sorted(
                {
                    span
                    for span in find_spans(known_source, text)
                    if not is_strictly_contained(span, find_spans(known_source, text))
                }
            )
            for text in texts
        ]
        excerpts = ExcerptBatch(
            texts, [[(*span, 5) for span in spans] for spans in known_spans], 10, 75
        )
        for source_id in (4, 6):
            required_indices = {
                i
                for i, text in enumerate(texts)
                for span in find_spans(new_source, text)
                if not is_strictly_contained(span, known_spans[i])
                and (source_id < 5 or span not in known_spans[i])
            }
            assert required_indices <= set(
                excerpts.may_gain(np.arange(len(texts)), new_source, source_id)
            )


def test_pruning_skips_higher_id_source_with_only_known_passage():
    rng = random.Random(29)
    words = generate_random_words(rng, 80)
    text, source = (
        SourceIndex(" ".join(words + generate_random_words(rng, 30)).encode(), 5)
        for _ in range(2)
    )
    excerpts = ExcerptBatch(
        [text, text], [[(0, len(" ".join(words).encode()), 5)], []], 50, 75
    )
    assert [
        excerpts.may_gain(np.arange(2), source, source_id).tolist()
        for source_id in (4, 6)
    ] == [[0, 1], [1]]

"""Test cross-parsing against naive substring search, and language identification accuracy on held-out documents."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorloom.llm import language
from sensorloom.llm.queries import document_languages, is_held_out, read_documents
from tests.llm.corpus import create_documents_df, with_clashing_columns

LABELLED_TEXTS = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen im Garten"),
    ("el", "ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο"),
    ("twin", "the weather is fine and the children are playing in the garden"),
    ("digits", "12345"),
    ("nothing", None),
    (None, "this has no label"),
]


@pytest.fixture(scope="module")
def references(spark):
    return language.fit_languages(
        with_clashing_columns(
            spark.createDataFrame(LABELLED_TEXTS * 2, "lang string, text string")
        )
    )


def reference_phrases(text, reference):
    phrase_count = 0
    for chunk in (
        text[i : i + language.LANE_BYTES]
        for i in range(0, len(text), language.LANE_BYTES)
    ):
        while chunk:
            match_length = max(
                size for size in range(len(chunk) + 1) if chunk[:size] in reference
            )
            chunk, phrase_count = chunk[max(match_length, 1) :], phrase_count + 1
    return phrase_count


@settings(deadline=None, max_examples=50)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.integers(1, 20),
)
def test_automaton_finds_longest_matches(reference, texts, repeats):
    texts = [text * repeats for text in texts]
    phrase_counts = language.count_phrases(
        *language.normalise(pa.array(texts)),
        [language.compile_language_model("x", reference)],
    )
    assert phrase_counts[:, 0].tolist() == [
        reference_phrases(text, reference) for text in texts
    ]


def test_fit_uses_only_labelled_texts_with_letters(references):
    assert [model.language for model in references] == ["de", "el", "en", "twin"]


def test_handles_edge_cases_and_ties_and_scores_long_text_in_full(spark, references):
    expected = {
        None: "und",
        "": "und",
        "12 !? \n🙂": "und",
        "THE CHILDREN ARE FINE": "en",
        "τα παιδιά": "el",
        "the garden " * 5_000 + "die Kinder spielen " * 300_000: "de",
    }
    rows = [*enumerate(expected), (3, "THE CHILDREN ARE FINE"), (None, "τα παιδιά")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    predictions = language.identify_languages(docs_df, references).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred == expected[dict(rows)[row.doc_id]]
        assert row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
    filtered_df = language.filter_by_language_score(docs_df, references)
    assert (filtered_df.columns, filtered_df.count()) == (docs_df.columns, 5)
    assert (
        language.filter_by_language_score(docs_df, references, min_score=0.6).count()
        == 3
    )


def test_fit_and_predict_handle_empty_input(spark, references):
    assert (
        language.fit_languages(spark.createDataFrame([], "lang string, text string"))
        == []
    )
    assert tuple(
        language.identify_languages(
            create_documents_df(spark, [(1, "words")]), []
        ).first()
    ) == (1, "und", 0.0)
    assert (
        language.identify_languages(
            create_documents_df(spark, []), references
        ).collect()
        == []
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path
):
    docs_df = read_documents(spark, tables)
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "leak").otherwise(F.col("lang"))
    )
    masked_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = sorted(document_languages(spark, str(tmp_path)).collect())
    assert predictions == sorted(document_languages(spark, tables).collect())
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100

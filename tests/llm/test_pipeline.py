"""End-to-end tests for the corpus pipeline, using documents with known expected outcomes."""

from __future__ import annotations

import random

import corpus_pipeline
from sensorloom.sources.scratch import materialize
from tests.llm.corpus import (
    replace_random_words,
    generate_random_words,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(20)
    originals = [generate_random_words(rng, 100) for _ in range(60)]
    rows = [
        (i, " ".join(words), "xx" if i % 4 else None, ("a", "b", None)[i % 3], None)
        for i, words in enumerate(originals)
    ]
    texts_to_drop = {
        100: None,
        101: "",
        102: "1 2 3",
        103: rows[0][1],
        104: " ".join(replace_random_words(rng, originals[1], 1)),
    }
    rows += [(doc_id, text, "xx", "a", 0) for doc_id, text in texts_to_drop.items()] + [
        rows[2]
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))

    ids_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == sorted([*range(60), 2, 103, 104])
    assert ids_by_stage["exact_dedup"] == [*range(60), 104]
    assert ids_by_stage["near_dedup"] == [*range(60)]
    for source_index, weight in enumerate((5, 2, 1)):
        assert (
            abs(
                sum(doc_id % 3 == source_index for doc_id in ids_by_stage["source_mix"])
                - 60 * weight / 8
            )
            < 1
        )
    assert ids_by_stage["bpe_tokens"] == ids_by_stage["source_mix"]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 100
        for row in docs_df.collect()
    )


def test_language_filter_drops_texts_in_unknown_languages(spark):
    # Synthetic data: a language with a 200-word vocabulary, and random-letter noise.
    rng = random.Random(25)
    vocabulary = generate_random_words(rng, 200)
    texts = [
        " ".join(rng.choices(vocabulary, k=count))
        for count in [120] * 60 + [1, 3, 10, 2000]
    ]
    unknown_language_texts = [
        " ".join(generate_random_words(rng, 120)),
        "ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο",
    ]
    rows = [
        (i, text, "xx" if i < 50 else None, "a", None)
        for i, text in enumerate(texts + unknown_language_texts)
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, spark.createDataFrame(rows, SCHEMA), "unused"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(len(texts))]


def test_run_tokenizes_retained_documents(spark, tmp_path):
    rng = random.Random(21)
    texts = [" ".join(generate_random_words(rng, 40)) for _ in range(5)]
    rows = [
        (i, text, "xx", "a", None) for i, text in enumerate([*texts, texts[0], None])
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenized_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "round_trips"
    )
    assert sorted(map(tuple, tokenized_df.collect())) == [(i, True) for i in range(5)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

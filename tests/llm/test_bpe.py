"""Test the BPE transducer against tiktoken and check that encoding and decoding round-trip exactly."""

from __future__ import annotations

import codecs
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorloom.llm import bpe
from sensorloom.llm.queries import bpe_round_trip, read_documents
from tests.llm.corpus import (
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  we'll\n\n 'tis   x \t y  z  w\x1c \x85",
    "<|endoftext|> 12345678901234567890",
    "日本語のテキスト 🙂🙂 naïve Ünïcödé \x00",
    "a" * 3001,
    " " * 700 + "x" + "-" * 999 + "\n" * 65,
]


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.load_ranks(spark)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_transducer(transducer, texts):
    encoded = bpe.encode_texts(
        pa.array([text.encode() for text in texts], pa.binary()), transducer
    )
    return [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded.to_pylist()
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("max_moves", [2_000, 400_000])
def test_transducer_matches_tiktoken_despite_cache_eviction(
    spark, vocabulary, max_moves
):
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(tokens, k=40)) for _ in range(50)]
    texts += [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "the ", "0.", " \n'sé")
    ]
    assert encode_with_transducer(bpe.BpeTransducer(ranks, max_moves), texts) == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc ", max_size=90)),
)
def test_arbitrary_ranks_match_tiktoken_including_unreachable_tokens(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    texts = ["", *texts, *tokens]
    assert encode_with_transducer(bpe.BpeTransducer(ranks), texts) == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@given(
    st.lists(
        st.one_of(st.binary(max_size=3), st.characters(codec="utf-8").map(str.encode))
    ),
    st.integers(1, 7),
)
def test_stream_decoder_handles_arbitrary_bytes_and_chunk_sizes(parts, chunk_size):
    content = b"".join(parts)
    decoder = bpe.Utf8StreamDecoder()
    decoded = "".join(
        decoder.feed(content[i : i + chunk_size])
        for i in range(0, len(content), chunk_size)
    )
    assert decoded + decoder.close() == content.decode(errors="replace")


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = bpe.Utf8StreamDecoder()
    reference_decoder = codecs.getincrementaldecoder("utf-8")()
    for byte in "aé日🙂z".encode():
        assert decoder.feed(bytes([byte])) == reference_decoder.decode(bytes([byte]))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_and_preserve_columns(spark, ranks, packed):
    long_text = " ".join(generate_random_words(random.Random(2), 3_000) * 250)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
        (22, long_text),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    two_step_df = bpe.decode(bpe.encode(docs_df, ranks, packed=packed), ranks)
    for result_df in (two_step_df, bpe.round_trip(docs_df, ranks, packed=packed)):
        assert result_df.columns == docs_df.columns
        checks = result_df.select(
            F.col("decoded") == F.coalesce("text", F.lit("")), "key"
        ).collect()
        assert list(map(tuple, checks)) == [(True, "mine")] * len(rows)


def test_unknown_ids_and_truncated_utf8_decode_to_replacement_character(spark, ranks):
    rows = [
        ([ranks[b"a"], 10**6, None, -1],),
        ([ranks[b"\xe6"]],),
        (None,),
        ([ranks[b"b"]],),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == ["a���", "�", "", "b"]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.round_trip(create_documents_df(spark, []), ranks).collect() == []


def test_query_digests_match_tiktoken(spark, ranks, tables):
    encoding = build_tiktoken_encoding(ranks)
    expected = {}
    for doc in read_documents(spark, tables).collect():
        token_ids = np.array(encoding.encode_ordinary(doc.text), "<u4")
        expected[doc.doc_id] = (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
    assert {
        row.doc_id: row[1:] for row in bpe_round_trip(spark, tables).collect()
    } == expected

"""Tests for PII detection against a Python regex reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from sensorloom.llm import pii
from sensorloom.llm.queries import personal_data, read_documents
from tests.llm.corpus import create_documents_df, with_clashing_columns


def extract_digits(match):
    return [int(char) for char in match if char in "0123456789"]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_pii_kinds_match_regex_reference(spark):
    rng = random.Random(3)
    fragments = [
        *"@.-+ _()\n🙂é٣a",
        "a.b",
        "x@y.z",
        "1",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    for row in pii.detect_pii(create_documents_df(spark, enumerate(texts))).collect():
        assert [
            span[:3] for span in row.pii if span.kind in REFERENCE_DETECTORS
        ] == reference_pii_spans(row.text), row.text


def test_very_long_texts_do_not_overflow_or_hang(spark):
    expected_counts = {
        "1 " * 200_000: 0,
        "x" * 500_000 + "@": 0,
        "a@" + "b." * 100_000 + "c": 1,
        "1.2.3.4, " * 30_000: 30_000,
    }
    for row in pii.detect_pii(
        create_documents_df(spark, enumerate(expected_counts))
    ).collect():
        assert len(row.pii) == expected_counts[row.text]
        assert all(
            row.text[span.start : span.end] in ("1.2.3.4", row.text) for span in row.pii
        )


def test_checksums_and_context_words_determine_matches_and_scores(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "4111111111111111": [("card", "4111111111111111", 0.65)],
        "my Visa: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "my Visa: 4111111111111112": [],
        "discarded 4111111111111111": [("card", "4111111111111111", 0.65)],
        "4111111111111112 4111111111111111": [("listed_card", "4111111111111111", 0.5)],
        "part 123-45-6789": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "SSN 000-45-6789": [],
        "(202) 555-0100 is my phone": [("local_phone", "(202) 555-0100", 0.6)],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 0.95)],
    }
    for row in pii.detect_pii(
        create_documents_df(spark, enumerate(expected))
    ).collect():
        actual = [
            (kind, row.text[start:end], round(score, 2))
            for kind, start, end, score in row.pii
        ]
        assert actual == expected[row.text]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(1, "x@y.z"), (1, "x@y.z"), (None, "x@y.z")])
    )
    result_df = pii.detect_pii(docs_df)
    assert result_df.columns == docs_df.columns
    assert [(len(row.pii), row.start) for row in result_df.collect()] == [
        (1, "mine")
    ] * 3
    assert pii.detect_pii(docs_df.limit(0)).collect() == []


def test_query_hashes_base_spans_without_python_udfs_or_shuffle(spark, tables, capsys):
    texts = dict(read_documents(spark, tables).select("doc_id", "text").collect())
    result_df = personal_data(spark, tables)
    for row in result_df.collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_DETECTORS
        ]
    assert not texts
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)

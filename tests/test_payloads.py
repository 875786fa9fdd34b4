"""Tests for payload decoding, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from sensorloom.functions import payloads
from sensorloom.streaming.records import decode, decoding_error
from tests.building import encode, create_df

# These documents and the corrupted variants generated below are synthetic test data.
DOCUMENTS = [
    '{"a": "x", "b": "y z", "c": ""}',
    '{"a": 1.0, "b": -4.00078E+12, "c": true, "d": null, "": 0}',
    '{"a": {"b": {"c": "deep", "e": {}}, "f": [1, {"g": 2}]}, "a.b": "flat"}',
    '{"a": "{\\"b\\": 1}", "b": "tab\\t \\\\", "c": "\\u00e9 = $1", "t\\"": "f"}',
    ' {\n"a" :\t"=" , "b":false}\r\n',
    '[{"a": "x"}, 2]',
    '"[{\\"a\\": 1}]"',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "x",}',
    '{"a": "x"} {"a": "y"}',
    '{"a": "x"}, {"a": "y"}',
    '{"a": "x"}],"closed":true}',
    '{"a": "x"}],"other":["y"',
    '1],"value":[{"a": "x"}',
    "{'a': 'x'}",
    "null",
    "-0.5e3",
    "{}",
    "",
]


def generate_corrupted_documents(count):
    rng = random.Random(1)
    for _ in range(count):
        chars = list(rng.choice(DOCUMENTS))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[]:, 01.e-tx\n']
            )
        yield "".join(chars)


def parse_strictly(text):
    """Return a document's error code and, if it is an object, its fields. Numbers keep their original text."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
            object_pairs_hook=tuple,
        )
    except ValueError:
        return "bad_json", ()
    return (None, value) if isinstance(value, tuple) else ("not_object", ())


def scalar_text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def leaves_of(fields, path=()):
    for name, value in fields:
        if isinstance(value, tuple):
            yield from leaves_of(value, (*path, name))
        else:
            yield ".".join((*path, name)), scalar_text(value)


def records(spark):
    documents = dict.fromkeys([*DOCUMENTS, *generate_corrupted_documents(4000)])
    return create_df(
        spark,
        "sent string, data string",
        [(text, encode(text.encode())) for text in documents],
    )


def test_flattened_fields_match_strict_parser(spark):
    leaves = F.transform(
        payloads.flatten_fields("fields"),
        lambda leaf: F.array(leaf.key, payloads.parsed_scalar_text(leaf.value)),
    )
    for document, error, actual in (
        decode(records(spark)).select("sent", decoding_error(), leaves).collect()
    ):
        expected_error, fields = parse_strictly(document)
        assert (error, [tuple(leaf) for leaf in actual or []]) == (
            expected_error,
            list(leaves_of(fields)),
        ), document


def test_named_fields_match_strict_parser(spark):
    names = ["a", "B", "a.b", "c"]
    field_values = F.array(*(payloads.field_text("fields", name) for name in names))
    for document, error, actual in (
        decode(records(spark), names)
        .select("sent", decoding_error(), field_values)
        .collect()
    ):
        expected_error, fields = parse_strictly(document)
        assert error == expected_error, document
        assert actual == [
            scalar_text(dict(fields).get(name)) or None for name in names
        ], document


def test_decode_requires_padded_standard_base64_of_utf8(spark):
    expected_errors = {
        "e30=": None,
        "e30": "bad_base64",
        "e30=\n": "bad_base64",
        "e3=0": "bad_base64",
        "e===": "bad_base64",
        "-_-_": "bad_base64",
        "ü==": "bad_base64",
        encode(b'{"a": "\xff"}'): "bad_json",
        encode(b"\xef\xbb\xbf{}"): "bad_json",
    }
    df = create_df(spark, "data string", [(data,) for data in expected_errors])
    assert (
        dict(decode(df).select("data", decoding_error()).collect()) == expected_errors
    )

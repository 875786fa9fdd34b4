"""Strict decoding of base64 JSON payloads whose schema is not known in advance.

On its own, ``from_json`` ignores trailing content, reformats unquoted numbers and cannot distinguish
a nested object from a string that looks like one. To avoid this, a payload is first *marked*: every
string, number and boolean value becomes a string prefixed with ``=``. Parsing a marked payload yields
``=text`` for a scalar, null for null, and marked JSON text for an object or array.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.values import ColumnOrName, as_column, quoted

_FIELDS_TYPE = "map<string,string>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SCALAR_MARKER = "="

# List the characters explicitly: Java regex matches them with one table lookup, but checks ranges one by one.
_BASE64 = rf"\A[{string.ascii_letters}{string.digits}+/]*+={{0,2}}\z"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_BARE_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false"
# Each match starts where the previous one ended, skips punctuation, nulls and field names, and captures one scalar.
_UP_TO_VALUE = rf'(?:[^"{string.digits}tf-]++|"{_STRING_BODY}"\s*+:)*+'
_NEXT_SCALAR = rf'\G({_UP_TO_VALUE})(?:"({_STRING_BODY})"|({_BARE_SCALAR}))(?!\s*+:)'


def is_base64(data: ColumnOrName) -> Column:
    """Check whether the text is padded standard base64."""
    data = as_column(data)
    return (F.octet_length(data) % 4 == 0) & data.rlike(_BASE64)


def decode_base64_text(data: ColumnOrName) -> Column:
    """Decode base64 data to UTF-8 text, returning null if either encoding is invalid."""
    return F.when(
        is_base64(data), F.try_validate_utf8(F.unbase64(as_column(data)).cast("string"))
    )


def mark_scalars(text: ColumnOrName) -> Column:
    """Rewrite each JSON scalar as a string prefixed with the scalar marker. Invalid JSON stays invalid."""
    return F.regexp_replace(as_column(text), _NEXT_SCALAR, f'$1"{_SCALAR_MARKER}$2$3"')


def _parse(
    marked_json: ColumnOrName,
    data_type: str,
    sentinel: str,
    get_flag: Callable[[Column], Column],
) -> Column:
    """Parse marked JSON into a single-element array, or null unless it is exactly one value of ``data_type``.

    The input is parsed between two copies of a ``sentinel`` of the same type, from which ``get_flag`` extracts an
    unquoted ``true``. Marked JSON never contains one, so input that escapes its array position is always detected.
    """

    def is_valid(result: Column) -> Column:
        first_ok, last_ok = (
            get_flag(F.get(result["listed"], index)) == "true" for index in (0, 2)
        )
        return (
            result["fault"].isNull()
            & (F.size(result["listed"]) == 3)
            & first_ok
            & last_ok
        )

    wrapped_json = F.concat(
        F.lit(f'{{"listed":[{sentinel},'),
        as_column(marked_json),
        F.lit(f",{sentinel}]}}"),
    )
    parsed = F.from_json(
        wrapped_json, f"listed array<{data_type}>, fault string", _STRICT_JSON
    )
    # The filter predicate can reference the parsed value several times without re-parsing it.
    return F.slice(F.get(F.filter(F.array(parsed), is_valid), 0)["listed"], 2, 1)


def _parse_any(marked_json: ColumnOrName) -> Column:
    return _parse(marked_json, "string", "true", lambda sentinel: sentinel)


def is_json(marked_json: ColumnOrName) -> Column:
    """Check whether marked text is exactly one JSON value."""
    return _parse_any(marked_json).isNotNull()


def object_fields(marked_json: ColumnOrName, field_names: Sequence[str] = ()) -> Column:
    """Return the top-level fields of a marked JSON object, or null for any other input.

    If ``field_names`` is given, return a struct of those fields, which is cheaper to read than a map of all fields.
    """
    fields_ddl = ", ".join(
        f"{quoted(name)}: string" for name in dict.fromkeys(field_names)
    )
    data_type, flag_key = (
        (f"struct<{fields_ddl}>", field_names[0])
        if field_names
        else (_FIELDS_TYPE, "flag")
    )
    return F.get(
        _parse(
            marked_json,
            data_type,
            json.dumps({flag_key: True}),
            lambda sentinel: sentinel[flag_key],
        ),
        0,
    )


def first_element(marked_json: ColumnOrName) -> Column:
    """Return the first element of a marked JSON array, or null for any other input."""
    return F.get(
        F.get(
            _parse(
                marked_json,
                "array<string>",
                "[true]",
                lambda sentinel: F.get(sentinel, 0),
            ),
            0,
        ),
        0,
    )


def parsed_scalar_text(value: Column) -> Column:
    """Strip the marker from a parsed string, number or boolean, returning null for any other value."""
    return F.when(value.startswith(_SCALAR_MARKER), F.substr(value, F.lit(2)))


def parse_scalar_document(marked_json: ColumnOrName) -> Column:
    """Return the text of a marked JSON document that is a single scalar, or null for any other input."""
    return parsed_scalar_text(F.get(_parse_any(marked_json), 0))


def is_missing(value: Column) -> Column:
    """Check whether a parsed field is absent, null or an empty string."""
    return F.coalesce(value == _SCALAR_MARKER, F.lit(True))


def non_empty_text(value: Column) -> Column:
    """Return the text of a parsed field, or null if it is absent, null, empty, an object or an array."""
    return F.when(value != _SCALAR_MARKER, parsed_scalar_text(value))


def field_text(fields: ColumnOrName, name: str) -> Column:
    """Return the :func:`non_empty_text` of a top-level field."""
    return non_empty_text(as_column(fields)[name])


def flatten_fields(fields: ColumnOrName, separator: str = ".") -> Column:
    """Flatten nested objects into an ``array<struct<key, value>>`` of all non-object fields.

    ``key`` is the field path joined by ``separator``. Use :func:`parsed_scalar_text` to read ``value``.
    """

    def is_object(entry: Column) -> Column:
        return entry["value"].startswith("{")

    def get_children(entry: Column) -> Column:
        child_entries = F.map_entries(F.from_json(entry["value"], _FIELDS_TYPE))
        return F.transform(
            child_entries,
            lambda child: child.withField(
                "key", F.concat(entry["key"], F.lit(separator), child["key"])
            ),
        )

    def flatten_one_level(entries: Column, _: Column) -> Column:
        return F.flatten(
            F.transform(
                entries,
                lambda entry: F.when(is_object(entry), get_children(entry)).otherwise(
                    F.array(entry)
                ),
            )
        )

    root_entries = F.map_entries(as_column(fields)).cast(
        "array<struct<key:string,value:string>>"
    )
    # The number of opening braces is an upper bound on an object's nesting depth.
    brace_counts = F.transform(
        F.filter(root_entries, is_object),
        lambda entry: F.regexp_count(entry["value"], F.lit(r"\{")),
    )
    levels = F.array_repeat(F.lit(0), F.coalesce(F.array_max(brace_counts), F.lit(0)))
    return F.aggregate(levels, root_entries, flatten_one_level)

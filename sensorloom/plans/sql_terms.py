"""Shared DuckDB SQL fragments for the reference queries that the jobs are tested against."""

from __future__ import annotations

from collections.abc import Iterable

from sensorloom.sources.schemas import WEATHER_VALUES


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def text(value: str) -> str:
    """Return SQL that replaces an empty string with null."""
    return f"nullif({value}, '')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _read(value: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS {sql_type}) END"


def integer(value: str) -> str:
    """Return SQL that parses a string of 1 to 18 digits as an integer."""
    return _read(value, r"\d{1,18}", "BIGINT")


def number(value: str) -> str:
    """Return SQL that parses a string as a finite double."""
    return finite_or_null(_read(value, r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", "DOUBLE"))


_DATE_PATTERN = r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"


def date(value: str) -> str:
    """Return SQL that parses a string as a date."""
    return _read(value, _DATE_PATTERN, "DATE")


def time(value: str) -> str:
    """Return SQL that parses a string as a timestamp."""
    return _read(
        value,
        _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TIMESTAMP",
    )


WEATHER = f"SELECT time, {expand_template(finite_or_null('@') + ' AS @', WEATHER_VALUES)} FROM weather_hourly"

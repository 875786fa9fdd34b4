"""Strict parsers for string columns. Values that do not match the expected format become null."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
DATE_PATTERN = rf"\A{_DAY}\z"
TIME_PATTERN = rf"\A{_DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinity with null."""
    # x % inf is x for finite values and NaN otherwise, and it evaluates the input expression only once.
    return F.nanvl(as_column(number) % math.inf, F.lit(None))


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def read_integer(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    return _read(text, INTEGER_PATTERN, "bigint")


def read_number(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, fraction and exponent as a finite double."""
    return finite_or_null(_read(text, NUMBER_PATTERN, "double"))


def read_number_with_separators(text: ColumnOrName) -> Column:
    """Parse a number that may contain thousands separators, such as ``1,234.0``."""
    return read_number(F.replace(as_column(text), F.lit(",")))


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _read(text, DATE_PATTERN, "date")


def read_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as a ``timestamp_ntz``."""
    return _read(text, TIME_PATTERN, "timestamp_ntz")


_READERS = {
    "string": as_column,
    "bigint": read_integer,
    "double": read_number,
    "date": read_date,
    "timestamp_ntz": read_time,
}


def read_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``string``, ``bigint``, ``double``, ``date`` or ``timestamp_ntz``."""
    if data_type not in _READERS:
        raise ValueError(
            f"Cannot read text as {data_type!r}; choose from {list(_READERS)}"
        )
    return _READERS[data_type](text)


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact even where a double would lose precision."""
    dividend_col = as_column(dividend)
    divisor_col = F.lit(divisor)
    return F.call_function(
        "div", dividend_col - F.pmod(dividend_col, divisor_col), divisor_col
    )

"""Expressions for small numeric vectors stored as separate columns or as one array column."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.values import ColumnOrName, as_column


def magnitude(components: Sequence[ColumnOrName]) -> Column:
    """Return the Euclidean norm, or null if any component is null."""
    columns = [as_column(component) for component in components]
    return F.sqrt(reduce(operator.add, (column * column for column in columns)))


def one_hot(index: ColumnOrName, length: int, data_type: str = "int") -> Column:
    """One-hot encode ``index`` as an array of size ``length``. A null or out-of-range index yields all zeros."""
    index = as_column(index).cast("int")
    zero = F.lit(0).cast(data_type)
    one = F.lit(1).cast(data_type)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(one),
        F.array_repeat(zero, length - 1 - index),
    )
    return F.when(index.between(0, length - 1), encoded).otherwise(
        F.array_repeat(zero, length)
    )


def _text_array(classes: Sequence[str]) -> Column:
    return F.lit(list(classes)).cast("array<string>")


def class_index(label: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a label in ``classes``, or null for an unknown label."""
    position = F.array_position(_text_array(classes), as_column(label))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def class_name(index: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the class label at a zero-based index. Inverse of :func:`class_index`."""
    return F.get(_text_array(classes), as_column(index).cast("int"))


def argmax_class(scores: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the class with the highest score, breaking ties by lowest index."""
    scores = as_column(scores)
    return class_name(F.array_position(scores, F.array_max(scores)) - 1, classes)

"""Column reference helpers and shared rules for missing values and valid labels."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

ColumnLike = Column | str


def col(column: ColumnLike) -> Column:
    """Reference a column by its literal name, including dots and spaces. A ``Column`` is returned unchanged."""
    return (
        F.col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def cols(columns: Iterable[ColumnLike]) -> list[Column]:
    return [col(column) for column in columns]


def alias_columns(expressions: Mapping[str, ColumnLike]) -> list[Column]:
    return [col(expression).alias(name) for name, expression in expressions.items()]


def comparison_key(columns: Iterable[ColumnLike]) -> Column:
    """Build a struct that compares the columns lexicographically. Nulls sort first and compare equal."""
    return struct(
        *[col(column).alias(f"c{index}") for index, column in enumerate(columns)]
    )


def total(terms: Iterable[Column]) -> Column:
    """Sum one or more expressions. The result is null if any term is null."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[ColumnLike]) -> Column:
    return all_of(col(column).isNotNull() for column in columns)


def finite(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(column)
    return when(F.abs(value.cast("double")) < math.inf, value)


def null_outside_range(
    column: ColumnLike, lowest: float, highest: float = math.inf
) -> Column:
    """Replace values outside the inclusive range ``[lowest, highest]`` with null."""
    value = col(column)
    return when(value.between(lowest, highest), value)


def binary_label(column: ColumnLike) -> Column:
    """Return the label if it is 0 or 1. Any other value is treated as unlabelled and becomes null."""
    value = col(column)
    return when(value.isin(0, 1), value)

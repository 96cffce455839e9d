"""Recoding, feature crosses and indicator encoding for categorical columns and delimited tag lists."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    split,
    substring,
    to_json,
)

from featureworks.functions.columns import ColumnLike, col
from featureworks.functions.numbers import flag, set_where


def recode(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Replace values found in ``mapping`` and leave the rest unchanged. Use a ``Lookup`` for large mappings."""
    return set_where(
        column, [(col(column) == old, new) for old, new in mapping.items()]
    )


def slice_string(column: ColumnLike, start: int, stop: int) -> Column:
    """Return the substring ``[start, stop)``, using 0-based indices."""
    return substring(col(column), start + 1, stop - start)


def cross_columns(*columns: ColumnLike) -> Column:
    """Build a unique string key per combination of values. Null counts as a value, and (1, 23) differs from (12, 3)."""
    return to_json(array(*[col(column).cast("string") for column in columns]))


def tags(column: ColumnLike, sep: str) -> Column:
    """Split a string on a literal separator, keeping empty and duplicate tags."""
    return split(col(column), re.escape(sep))


def tag_count(column: ColumnLike, sep: str) -> Column:
    return array_size(tags(column, sep))


def one_hot(column: str, levels: Sequence[Any]) -> dict[str, Column]:
    """Return a 0/1 indicator ``<column>_<level>`` per level. Nulls and unlisted values encode as all zeros."""
    value = col(column)
    return {f"{column}_{level}": flag(value.eqNullSafe(level)) for level in levels}


def multi_hot(column: str, levels: Sequence[str], sep: str) -> dict[str, Column]:
    """Return a 0/1 indicator ``<column>_<level>`` per level, set when any tag matches the level exactly."""
    tag_array = coalesce(tags(column, sep), array())
    return {
        f"{column}_{level}": flag(array_contains(tag_array, level)) for level in levels
    }

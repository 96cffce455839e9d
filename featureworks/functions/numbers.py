"""Numeric expressions for ratios, clipping, bucketing and post-processing. Null inputs produce null results."""

from collections.abc import Sequence
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    bround,
    exp,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from featureworks.functions.columns import ColumnLike, col, null_outside_range


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return try_divide(col(numerator), col(denominator))


def relative_drop(before: ColumnLike, after: ColumnLike) -> Column:
    """Return ``(before - after) / before``, such as the discount from a list price."""
    return safe_divide(col(before) - col(after), before)


def flag(condition: Column) -> Column:
    return condition.cast("int")


def clip(
    column: ColumnLike, lowest: float | None = None, highest: float | None = None
) -> Column:
    """Clip a value to optional lower and upper bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = col(column)
    return when(value.isNotNull(), least(greatest(value, lit(lowest)), lit(highest)))


def set_where(column: ColumnLike, rules: Sequence[tuple[Column, Any]]) -> Column:
    """Apply ``(condition, replacement)`` rules to a column. The last matching rule takes precedence."""
    value = col(column)
    for condition, replacement in rules:
        value = when(condition, replacement).otherwise(value)
    return value


def bucketize(
    column: ColumnLike, edges: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of a value's bucket. Edges must be ascending, and each bucket includes its upper edge."""
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more label than edges")
    value = col(column)
    result = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        result = result.when(value <= edge, label)
    return result.otherwise(labels[-1])


def bucket_index(column: ColumnLike, edges: Sequence[float]) -> Column:
    """Return a value's bucket index: the number of edges strictly below it. Edges must be ascending."""
    return bucketize(column, edges, range(len(edges) + 1))


def literal_at(values: Sequence[Any], index: Column) -> Column:
    """Look up a literal in ``values`` by 0-based index."""
    return get(lit(list(values)), index)


def log_scale(column: ColumnLike) -> Column:
    """Return ``ln(1 + x)`` for a count or amount, or null if it is negative."""
    return log1p(null_outside_range(column, 0))


def from_log_scale(column: ColumnLike) -> Column:
    """Invert ``log_scale``, clipping negative predictions to 0 first."""
    return expm1(clip(column, 0.0))


def sigmoid(log_odds: ColumnLike) -> Column:
    return 1 / (1 + exp(-col(log_odds)))


def undo_class_weight(probability: ColumnLike, positive_weight: float) -> Column:
    """Correct a predicted probability for the positive-class weight used in training."""
    p = col(probability)
    return p / (p + positive_weight * (1 - p))


def threshold(
    score: ColumnLike, cutoff: float = 0.5, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds ``cutoff`` (or equals it when ``inclusive``), otherwise 0."""
    return flag(col(score) >= cutoff if inclusive else col(score) > cutoff)


def to_counts(
    column: ColumnLike, rounding: Literal["down", "nearest"] = "down"
) -> Column:
    """Round a prediction to a non-negative integer. ``nearest`` rounds half to even."""
    round_fn = {"down": floor, "nearest": bround}[rounding]
    return round_fn(clip(column, 0)).cast("bigint")


def argmax_label(scores: ColumnLike, labels: Sequence[Any]) -> Column:
    """Return the label for the highest score in an array. Ties resolve to the first occurrence."""
    position = array_position(col(scores), array_max(col(scores)))
    return literal_at(labels, position.cast("int") - 1)

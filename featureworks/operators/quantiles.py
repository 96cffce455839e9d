"""Exact quantiles without a global sort or collecting all values on one node.

Each pass builds a histogram with a bounded number of bins and keeps only the bin containing a target rank.
The first pass uses logarithmic bins to handle any numeric range; each later pass narrows the selected bin
by a factor of 4,096. Two passes usually suffice, and duplicate values add no cost.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    floor,
    lit,
    log2,
    posexplode,
    signum,
)

from featureworks.functions.columns import ColumnLike, any_of, col, finite
from featureworks.sources.workspace import create_small_dataframe

_BINS_PER_DOUBLING = 256
_EXPONENT_LOWER_BOUND = -1076
_BINS_PER_REFINEMENT = 4096


class _Bracket(NamedTuple):
    """Search interval for the value with 0-based ``rank`` among the ``rows`` values in ``[lo, hi]``."""

    lo: float
    hi: float
    rows: int
    rank: int

    @classmethod
    def inside(cls, bin_row: Row, rank: int) -> "_Bracket":
        return cls(bin_row.lo, bin_row.hi, bin_row.rows, rank - bin_row.below)

    @property
    def value(self) -> float | None:
        if self.rank == 0 or self.lo == self.hi:
            return self.lo
        return self.hi if self.rank == self.rows - 1 else None


def finite_values(df: DataFrame, columns: Sequence[ColumnLike]) -> DataFrame:
    """Unpivot to one row per finite ``value``, cast to double, with its 0-based ``column`` index."""
    values = array(*[col(column).cast("double") for column in columns]).cast(
        "array<double>"
    )
    return df.select(posexplode(values).alias("column", "value")).where(
        finite("value").isNotNull()
    )


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, ColumnLike] | Sequence[str],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's finite values, interpolating linearly at rank ``probability * (n - 1)``."""
    expressions = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    values = finite_values(df, list(expressions.values()))
    sizes, brackets = _init_brackets(values, probabilities)
    while unresolved := {
        target: bracket for target, bracket in brackets.items() if bracket.value is None
    }:
        brackets |= _refine_brackets(values, unresolved)

    def interpolate(column: int, probability: float) -> float | None:
        if column not in sizes:
            return None
        lower, upper = (
            brackets[column, rank].value
            for rank in _interpolation_ranks(probability, sizes[column])
        )
        return lower + (upper - lower) * (probability * (sizes[column] - 1) % 1)

    return {
        name: [interpolate(column, p) for p in probabilities]
        for column, name in enumerate(expressions)
    }


def medians(
    df: DataFrame, columns: Mapping[str, ColumnLike] | Sequence[str]
) -> dict[str, float | None]:
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(df, columns, [0.5]).items()
    }


def _interpolation_ranks(probability: float, size: int) -> tuple[int, int]:
    position = probability * (size - 1)
    return math.floor(position), math.ceil(position)


def _count_bins(values: DataFrame, by: list[str], bin_number: Column) -> DataFrame:
    bins = values.groupBy(*by, bin_number.alias("bin")).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), count("*").alias("rows")
    )
    window = Window.partitionBy(*by)
    rows_below = F.sum("rows").over(window.orderBy("bin")) - F.col("rows")
    return bins.withColumns({"below": rows_below, "size": F.sum("rows").over(window)})


def _init_brackets(
    values: DataFrame, probabilities: Sequence[float]
) -> tuple[dict[int, int], dict[tuple[int, int], _Bracket]]:
    """Return each column's value count and an initial bracket for each target ``(column, rank)``."""
    magnitude = floor(
        (log2(F.abs("value")) - _EXPONENT_LOWER_BOUND) * _BINS_PER_DOUBLING
    )
    bins = _count_bins(
        values, ["column"], coalesce(signum("value").cast("int") * magnitude, lit(0))
    )
    first = F.col("below")
    last = F.col("below") + F.col("rows") - 1
    positions = [p * (F.col("size") - 1) for p in probabilities]
    target_bins = bins.where(
        any_of((first <= ceil(pos)) & (floor(pos) <= last) for pos in positions)
    ).collect()
    brackets = {
        (row.column, rank): _Bracket.inside(row, rank)
        for row in target_bins
        for p in probabilities
        for rank in _interpolation_ranks(p, row.size)
        if row.below <= rank < row.below + row.rows
    }
    return {row.column: row.size for row in target_bins}, brackets


def _refine_brackets(
    values: DataFrame, brackets: dict[tuple[int, int], _Bracket]
) -> dict[tuple[int, int], _Bracket]:
    brackets_df = create_small_dataframe(
        values.sparkSession,
        [
            {"column": column, "target": rank, **bracket._asdict()}
            for (column, rank), bracket in brackets.items()
        ],
        "column int, target bigint, lo double, hi double, rank bigint",
    )
    value = F.col("value")
    lo = F.col("lo")
    hi = F.col("hi")
    candidates = values.join(broadcast(brackets_df), "column").where(
        value.between(lo, hi)
    )
    bin_number = floor((value - lo) / (hi - lo) * _BINS_PER_REFINEMENT)
    bins = _count_bins(candidates, ["column", "target", "rank"], bin_number)
    target_bins = bins.where(
        (F.col("rank") - F.col("below")).between(0, F.col("rows") - 1)
    ).collect()
    return {
        (row.column, row.target): _Bracket.inside(row, row.rank) for row in target_bins
    }

"""Ranks, running sums and previous/next values over tables and groups of any size.

A standard window processes each group in one task, or the whole table if there is no grouping. This module
splits the sort order into ranges of roughly equal size, applies the window within each range, and propagates
values across range boundaries using a summary of at most two rows per range. Sorting is ascending with nulls
first; negate a numeric column to sort descending.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc,
    broadcast,
    coalesce,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from featureworks.functions.columns import (
    ColumnLike,
    col,
    cols,
    alias_columns,
    comparison_key,
)
from featureworks.sources.workspace import checkpoint, shuffle_partitions

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 20_000
_SAMPLED_KEYS_PER_RANGE = 20

# Columns for a row's range ID and, if its group touches a boundary and may span ranges, its group key.
_RANGE, _CUT_GROUP = "_range", "_cut_group"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``by`` and sorted by ``order_by``. Chained operations share one shuffle."""

    _frame: DataFrame
    _order_by: list[Column]
    _by: list[Column]
    _chained: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[ColumnLike],
        by: Sequence[ColumnLike] = (),
        chained: bool = False,
    ) -> "OrderedRows":
        """Partition ``df`` into ranges. It is scanned several times, so materialize it if it is expensive to compute.

        Tied rows fall in the same range, so end ``order_by`` with an ID as a tiebreaker, or aggregate duplicates
        first. Set ``chained`` if several operations will follow.
        """
        group_key = comparison_key(by or [lit(0)])
        sort_key = struct(
            group_key.alias("group"), comparison_key(order_by).alias("order")
        )
        bounds, max_bounds = _sample_range_bounds(df.select(sort_key.alias("key")))
        ranged = _with_range_id(df, sort_key, bounds, max_bounds)
        lower = get(bounds, F.col(_RANGE) - 1)
        upper = get(bounds, F.col(_RANGE))
        on_boundary = (lower["group"] == group_key) | (upper["group"] == group_key)
        return cls(
            ranged.withColumn(_CUT_GROUP, when(on_boundary, group_key)),
            cols(order_by),
            cols(by),
            chained,
        )

    @property
    def rows(self) -> DataFrame:
        return self._frame.drop(_RANGE, _CUT_GROUP)

    def sum_before(self, values: Mapping[str, ColumnLike]) -> "OrderedRows":
        """Add the running sum of each value over the group's preceding rows; 0 for the first row."""

        def add(local_sum: Column, offset: Column) -> Column:
            return coalesce(local_sum, lit(0)) + coalesce(offset, lit(0))

        return self._scan(values, F.sum, F.sum, add, asc)

    def previous(self, values: Mapping[str, ColumnLike]) -> "OrderedRows":
        """Add the previous non-null value within the group."""
        return self._nearest(values, max_by, asc)

    def following(self, values: Mapping[str, ColumnLike]) -> "OrderedRows":
        """Add the next non-null value within the group."""
        return self._nearest(values, min_by, desc)

    def _nearest(
        self, values: Mapping[str, ColumnLike], agg_fn: Callable, direction: Callable
    ) -> "OrderedRows":
        def get_last_non_null(value: Column) -> Column:
            return agg_fn(
                value, when(value.isNotNull(), comparison_key(self._order_by))
            )

        return self._scan(
            values,
            get_last_non_null,
            lambda value: last(value, True),
            coalesce,
            direction,
        )

    def _scan(
        self,
        values: Mapping[str, ColumnLike],
        summarise: Callable[[Column], Column],
        accumulate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[ColumnLike], Column],
    ) -> "OrderedRows":
        preceding = (Window.unboundedPreceding, -1)
        # Partitioning by _CUT_GROUP too lets later steps compute their carry-over values by evaluating this window
        # only for the few rows in boundary groups.
        partition_keys = (
            [*self._by, _RANGE, _CUT_GROUP] if self._chained else [*self._by, _RANGE]
        )
        local_window = Window.partitionBy(*partition_keys).orderBy(
            *map(direction, self._order_by)
        )
        cross_range_window = (
            Window.partitionBy(_CUT_GROUP)
            .orderBy(direction(_RANGE))
            .rowsBetween(*preceding)
        )
        aliases = {name: f"_carried{i}" for i, name in enumerate(values)}

        carry_over = (
            self._frame.where(F.col(_CUT_GROUP).isNotNull())
            .groupBy(_RANGE, _CUT_GROUP)
            .agg(
                *[
                    summarise(col(values[name])).alias(alias)
                    for name, alias in aliases.items()
                ]
            )
            .withColumns(
                {
                    alias: accumulate(F.col(alias)).over(cross_range_window)
                    for alias in aliases.values()
                }
            )
        )
        # Checkpoint so that the next step does not recompute these values and all earlier steps.
        carry_over = checkpoint(carry_over) if self._chained else carry_over
        partials = {
            name: accumulate(col(values[name])).over(
                local_window.rowsBetween(*preceding)
            )
            for name in aliases
        }
        scanned = (
            self._frame.withColumns(partials)
            .join(broadcast(carry_over), [_RANGE, _CUT_GROUP], "left")
            .withColumns(
                {
                    name: combine(col(name), F.col(alias))
                    for name, alias in aliases.items()
                }
            )
        )
        return replace(self, _frame=scanned.drop(*aliases.values()))


def _sample_range_bounds(keys: DataFrame) -> tuple[Column, int]:
    """Return a constant, sorted array of range boundaries that split the rows evenly, and its maximum length.

    Sampling only affects load balancing: any sorted boundaries give the same results.
    """
    num_ranges = min(
        _RANGES_PER_PARTITION * shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, num_ranges * _SAMPLED_KEYS_PER_RANGE / max(keys.count(), 1))
    sample = keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    bounds = transform(
        sequence(lit(1), lit(num_ranges - 1)),
        lambda i: get("keys", (i / num_ranges * array_size("keys")).cast("int")),
    )
    bounds_json = sample.select(to_json(array_compact(bounds))).first()[0]
    return (
        sort_array(from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType))),
        num_ranges - 1,
    )


def _with_range_id(
    df: DataFrame, key: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add the range ID (the number of boundaries below the key) by binary search, with one codegen step per bit."""
    range_id = F.col(_RANGE)
    ranged = df.withColumns({"_key": key, _RANGE: lit(0)})
    for step in (1 << bit for bit in reversed(range(max_bounds.bit_length()))):
        exceeds_bound = get(bounds, range_id + (step - 1)) < F.col("_key")
        ranged = ranged.withColumn(
            _RANGE, range_id + when(exceeds_bound, step).otherwise(0)
        )
    # Exploding a single-element array prevents the optimizer from inlining all the steps into later filters.
    return ranged.withColumn(_RANGE, explode(array(range_id))).drop("_key")


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[ColumnLike] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``. Ties are broken arbitrarily."""
    ranked = OrderedRows.of(df, order_by, by).sum_before({name: lit(1)}).rows
    return ranked.withColumn(name, col(name) + start)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnLike],
    by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Fill nulls with the column's previous non-null value. Leading nulls are left unchanged."""
    temp_cols = {f"_earlier{i}": name for i, name in enumerate(columns)}
    with_previous = OrderedRows.of(df, order_by, by).previous(temp_cols).rows
    filled = {
        name: coalesce(col(name), F.col(alias)) for alias, name in temp_cols.items()
    }
    return with_previous.withColumns(filled).drop(*temp_cols)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key with all its columns, plus any ``aggregates`` over all of the key's rows."""
    non_key_struct = struct(*cols(name for name in df.columns if name not in keys))
    first_row = min_by(non_key_struct, comparison_key(order_by)).alias("_first")
    aggregated = df.groupBy(*cols(keys)).agg(first_row, *alias_columns(aggregates))
    return aggregated.select(*cols(keys), "_first.*", *cols(aggregates))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    If ``k`` is within the window group limit threshold, Spark keeps only ``k`` rows per group in each task
    before the shuffle.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*cols(by)).orderBy(*cols(order_by))
        ranked = df.withColumn(name, row_number().over(window))
    else:
        ranked = with_rank(df, name, order_by, by, start=1)
    return ranked.where(col(name) <= k)

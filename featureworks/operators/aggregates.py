"""Statistics per entity, group and row.

Group statistics are aggregated first and joined back through ``enrich`` to avoid skew. A window over the same keys
would send all rows of a hot key to one task.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    coalesce,
    collect_list,
    count_if,
    covar_pop,
    grouping_id,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from featureworks.functions.columns import (
    ColumnLike,
    all_not_null,
    col,
    cols,
    alias_columns,
    comparison_key,
)
from featureworks.functions.numbers import flag, safe_divide
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import measured, materialize_partitions


def aggregate(
    df: DataFrame, keys: Sequence[ColumnLike], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute named aggregates per key, or over the whole table if ``keys`` is empty."""
    return df.groupBy(*cols(keys)).agg(*alias_columns(aggregates))


def aggregate_grouping_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], aggregates: Mapping[str, Column]
) -> list[DataFrame]:
    """Compute the aggregates for several distinct grouping sets in one scan. Each result has size statistics."""
    keys = list(dict.fromkeys(key for key_set in key_sets for key in key_set))
    grouped = df.groupingSets([cols(key_set) for key_set in key_sets], *cols(keys))
    # A grouping ID has one bit set for each key excluded from the grouping set.
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set)
        for key_set in key_sets
    ]
    partitions = materialize_partitions(
        grouped.agg(grouping_id().alias("key_set"), *alias_columns(aggregates)),
        "key_set",
        grouping_ids,
    )
    return [
        partition.select(*cols([*key_set, *aggregates]))
        for partition, key_set in zip(partitions, key_sets)
    ]


def group_lookup(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    null_safe: bool = False,
) -> Lookup:
    """Build a lookup table of aggregates per key. Null keys form a group only if ``null_safe`` is set."""
    filtered_df = df if null_safe else df.where(all_not_null(keys))
    return Lookup(
        measured(aggregate(filtered_df, keys, aggregates)), keys, null_safe=null_safe
    )


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    null_safe: bool = False,
) -> DataFrame:
    """Compute aggregates per key and join them back to each row."""
    return enrich(df, group_lookup(df, keys, aggregates, null_safe))


def add_leave_one_out_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Add the mean of ``value_col`` over the other rows with the same key, so that a row's own label cannot leak.

    ``extra_aggs`` are regular aggregates over all rows with that key, computed in the same pass.
    """
    value = col(value_col)
    joined_df = add_group_aggregates(
        df, keys, {"_sum": F.sum(value), "_count": F.count(value), **extra_aggs}
    )
    mean = safe_divide(
        F.col("_sum") - coalesce(value, lit(0)),
        F.col("_count") - flag(value.isNotNull()),
    )
    return joined_df.withColumn(output_col, mean).drop("_sum", "_count")


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable as a column of any table."""
    return df.agg(agg_expr).scalar()


def value_shares(
    column: ColumnLike, values: Mapping[str, Any], scale: float = 1.0
) -> dict[str, Column]:
    """Build aggregates for one row of a contingency table: each named value's proportion of the non-null values."""
    return {
        name: safe_divide(scale * count_if(col(column) == value), F.count(col(column)))
        for name, value in values.items()
    }


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` per group and non-null value."""
    return aggregate(
        df.where(col(column).isNotNull()), [*by, column], {"n": F.count("*")}
    )


def most_frequent_value(column: str) -> Column:
    """Build an aggregate that selects the mode from ``value_counts`` output, breaking ties by smallest value."""
    return min_by(col(column), comparison_key([-F.col("n"), column]))


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> Lookup:
    """Build a lookup of the non-null mode per key. Counting first avoids holding a group's values in memory."""
    return group_lookup(
        value_counts(df, column, keys), keys, {output_col: most_frequent_value(column)}
    )


def ranked_list(item: ColumnLike, order_by: Sequence[ColumnLike]) -> Column:
    """Build an aggregate that collects items into a sorted array. Use on groups already bounded by a top-k step."""
    entries = collect_list(
        struct(comparison_key(order_by).alias("order"), col(item).alias("item"))
    )
    return sort_array(entries)["item"]


def top_rows(df: DataFrame, order_by: Sequence[ColumnLike], k: int) -> DataFrame:
    """Return the top ``k`` rows of the whole table, with their 1-based rank in ``place``."""
    top_df = (
        df.orderBy(*cols(order_by))
        .limit(k)
        .agg(ranked_list(struct("*"), order_by).alias("rows"))
    )
    ranked_df = top_df.select(posexplode("rows").alias("index", "row"))
    return ranked_df.select((F.col("index") + 1).alias("place"), "row.*")


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with ``place`` and ``n``, breaking ties by smallest value."""
    return top_rows(value_counts(df, column), [-F.col("n"), column], k)


def distinct_levels(
    df: DataFrame, column: ColumnLike, at_most: int = 10_000
) -> list[Any]:
    """Return the sorted distinct non-null values of a column.

    Cardinality must not exceed ``at_most``, since each value gets its own column, model or batch.
    """
    distinct_df = (
        df.select(col(column).alias("level"))
        .where(F.col("level").isNotNull())
        .distinct()
    )
    levels = sorted(row.level for row in distinct_df.take(at_most + 1))
    if len(levels) > at_most:
        raise ValueError(
            f"{column} has more than {at_most} values, too many to treat one by one"
        )
    return levels


def has_multiple_values(column: ColumnLike) -> Column:
    """Build an aggregate that checks for at least two distinct values. Unlike variance, it has no rounding error."""
    return F.min(col(column)) < F.max(col(column))


def trend_line(x: ColumnLike, y: ColumnLike) -> dict[str, Column]:
    """Build aggregates for the least-squares fit of ``y`` on ``x``, over the ``n`` rows where both are non-null."""
    both_not_null = all_not_null([x, y])
    x = when(both_not_null, col(x))
    y = when(both_not_null, col(y))
    covariance = covar_pop(x, y)
    slope = when(has_multiple_values(x), safe_divide(covariance, var_pop(x)))
    return {
        "n": F.count(x),
        "slope": slope,
        "intercept": avg(y) - slope * avg(x),
        "r2": when(has_multiple_values(y), slope * safe_divide(covariance, var_pop(y))),
    }


def add_row_stats(df: DataFrame, array_col: str) -> DataFrame:
    """Add the count, sum, mean, sample variance and sample standard deviation of an array's non-null elements."""
    non_null_values = F.col("_known")
    count = F.col("n_known")
    mean = F.col("row_mean")
    is_integral = isinstance(df.schema[array_col].dataType.elementType, IntegralType)
    row_sum = F.aggregate(
        non_null_values,
        lit(0).cast("bigint" if is_integral else "double"),
        lambda acc, x: acc + x,
    )
    sum_of_squares = F.aggregate(
        non_null_values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return (
        df.withColumn("_known", array_compact(col(array_col)))
        .withColumn("n_known", array_size(non_null_values))
        .withColumn("row_sum", when(count > 0, row_sum))
        .withColumn("row_mean", safe_divide("row_sum", count))
        .withColumn("row_var", when(count > 1, sum_of_squares / (count - 1)))
        .withColumn("row_std", sqrt("row_var"))
        .drop("_known")
    )

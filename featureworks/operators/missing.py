"""Missing value detection and imputation. Values are left unchanged if the fill statistic is undefined."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnotnull, lit, when

from featureworks.functions.columns import all_not_null, col, finite
from featureworks.functions.numbers import flag, safe_divide
from featureworks.operators.aggregates import (
    most_frequent_value,
    group_lookup,
    group_mode,
    value_counts,
)
from featureworks.operators.joins import enrich
from featureworks.operators.quantiles import medians


def nullify(df: DataFrame, sentinels: Mapping[str, Any] | None = None) -> DataFrame:
    """Replace NaN, infinities and any per-column sentinel values with null."""
    cleaned = {
        name: finite(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    for name, sentinel in (sentinels or {}).items():
        cleaned[name] = when(col(name) != sentinel, cleaned.get(name, col(name)))
    return df.withColumns(cleaned)


def fill_constants(
    df: DataFrame, values: Mapping[str, Any], indicate: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with a constant per column. Columns in ``indicate`` also get a 0/1 ``<name>_missing`` indicator."""
    indicators = {f"{name}_missing": flag(col(name).isNull()) for name in indicate}
    filled = {name: coalesce(col(name), lit(value)) for name, value in values.items()}
    return df.withColumns(indicators | filled)


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: Literal["mean", "median", "mode"]
) -> dict[str, Any]:
    """Compute each column's fill value for ``fill_constants``. Medians are exact; mode ties use the smallest value."""
    if strategy == "mean":
        return (
            df.agg(*[avg(col(name)).alias(name) for name in columns]).first().asDict()
        )
    if strategy == "median":
        return medians(df, columns)
    if strategy == "mode":
        modes = [
            value_counts(df, name).agg(most_frequent_value(name)).scalar().alias(name)
            for name in columns
        ]
        return df.sparkSession.range(1, numPartitions=1).select(*modes).first().asDict()
    raise ValueError(f"unknown strategy {strategy!r}")


def replace_with_median(
    df: DataFrame,
    columns: Sequence[str],
    replaced: Callable[[Column], Column],
    counted: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Replace values matching the ``replaced`` predicate with the median of those matching ``counted``."""
    median_by_column = medians(
        df, {name: when(counted(col(name)), col(name)) for name in columns}
    )
    return df.withColumns(
        {
            name: coalesce(when(replaced(col(name)), median_by_column[name]), col(name))
            for name in columns
        }
    )


def impute_by_group(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Fill numeric nulls with the group mean from ``fit_on`` (default ``df``). Rows with null keys are not imputed."""
    temp_cols = {f"_mean{i}": name for i, name in enumerate(columns)}
    means = {alias: avg(col(name)) for alias, name in temp_cols.items()}
    joined = enrich(df, group_lookup(fit_on or df, keys, means))
    return joined.withColumns(
        {name: coalesce(col(name), alias) for alias, name in temp_cols.items()}
    ).drop(*temp_cols)


def impute_category(
    df: DataFrame, column: str, keys: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Like ``impute_by_group``, but fill nulls with the group mode."""
    joined = enrich(df, group_mode(fit_on or df, keys, column, "_mode"))
    return joined.withColumn(column, coalesce(col(column), "_mode")).drop("_mode")


def impute_by_regression(df: DataFrame, y: str, x: str) -> DataFrame:
    """Fill nulls in ``y`` with ``slope * x``, using a least-squares fit through the origin."""
    complete_rows = df.where(all_not_null([x, y]))
    predictor = col(x).cast("double")
    slope = complete_rows.agg(
        safe_divide(F.sum(predictor * col(y)), F.sum(predictor * predictor))
    ).first()[0]
    return df.withColumn(y, coalesce(col(y), predictor * lit(slope)))

"""Data profiling: missing and distinct counts, summary statistics, correlations and distributions."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    collect_list,
    count_if,
    exp,
    explode,
    get,
    isnan,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from featureworks.functions.columns import ColumnLike, col, cols, finite, alias_columns
from featureworks.functions.numbers import clip, flag, literal_at, safe_divide
from featureworks.kernels.moments import PairMoments
from featureworks.operators.aggregates import (
    aggregate,
    group_lookup,
    has_multiple_values,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import with_rank
from featureworks.operators.quantiles import exact_quantiles, finite_values
from featureworks.operators.scaling import equal_width_edges, fit_scales
from featureworks.sources.workspace import (
    materialize,
    measured,
    create_small_dataframe,
    repartition_if_small,
)

# Any column value can be stored in one of these typed slots while preserving ordering and equality.
_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def _slot_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, (FloatType, DoubleType)) else "text"


def _nan_to_null(df: DataFrame, name: str) -> Column:
    value = col(name)
    return (
        when(~isnan(value), value)
        if _slot_for_type(df.schema[name].dataType) == "real"
        else value
    )


def _unpivot_cells(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot to one row per cell, with its ``column`` index and its value in a typed slot. NaN becomes null."""

    def to_struct(name: str) -> Column:
        target_slot = _slot_for_type(df.schema[name].dataType)
        values = {
            slot: _nan_to_null(df, name) if slot == target_slot else lit(None)
            for slot in _SLOT_TYPES
        }
        return struct(
            *[
                value.cast(_SLOT_TYPES[slot]).alias(slot)
                for slot, value in values.items()
            ]
        )

    cells = df.select(
        *passthrough_cols,
        posexplode(array(*map(to_struct, columns))).alias("column", "cell"),
    )
    return cells.select("*", "cell.*").drop("cell")


def _cell_text() -> Column:
    return coalesce(*[F.col(slot).cast("string") for slot in _SLOT_TYPES])


def missing_counts(df: DataFrame) -> dict[str, int]:
    """Count the null or NaN values in each column in a single pass."""
    counts = [
        count_if(_nan_to_null(df, name).isNull()).alias(name) for name in df.columns
    ]
    return df.agg(*counts).first().asDict()


def profile_columns(
    df: DataFrame, splits: Mapping[str, Column], max_categories: int = 100
) -> DataFrame:
    """Compute row, missing and exact distinct counts per column and split. Splits may overlap.

    A column is ``continuous`` if it is floating-point or has more than ``max_categories`` distinct integers.
    """
    split_cols = {split: f"_in{i}" for i, split in enumerate(splits)}
    cells = _unpivot_cells(
        df,
        df.columns,
        *[splits[split].alias(name) for split, name in split_cols.items()],
    )
    value_counts = aggregate(
        cells,
        ["column", *_SLOT_TYPES],
        {name: count_if(name) for name in split_cols.values()},
    )
    has_value = _cell_text().isNotNull()

    def summarise_split(count: Column) -> Column:
        return array(
            F.sum(count),
            F.sum(count * flag(~has_value)),
            count_if(has_value & (count > 0)),
        )

    stats = aggregate(
        value_counts,
        ["column"],
        {name: summarise_split(F.col(name)) for name in split_cols.values()},
    )
    fields = create_small_dataframe(
        df.sparkSession,
        [
            {"column": i, "column_name": f.name, "slot": _slot_for_type(f.dataType)}
            for i, f in enumerate(df.schema)
        ],
        "column int, column_name string, slot string",
    )
    by_split = map_from_arrays(lit(list(split_cols)), array(*split_cols.values()))
    split_stats = fields.join(stats, "column", "left").select(
        "*", explode(by_split).alias("split", "counts")
    )
    n_rows, n_missing, n_distinct = (
        coalesce(get("counts", i), lit(0)) for i in range(3)
    )
    is_continuous = (F.col("slot") == "real") | (
        (F.col("slot") == "whole") & (n_distinct > max_categories)
    )
    profile = {
        "n_rows": n_rows,
        "n_missing": n_missing,
        "n_distinct": n_distinct,
        "total_missing": F.sum(n_missing).over(Window.partitionBy("split")),
        "column_role": when(is_continuous, "continuous").otherwise("categorical"),
    }
    return split_stats.select("column_name", "split", *alias_columns(profile))


def ranked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their count, share and frequency rank.

    Ties are broken by ascending value, compared in the column's own type.
    """
    counts = aggregate(
        _unpivot_cells(df, columns), ["column", *_SLOT_TYPES], {"n": F.count("*")}
    )
    counts = materialize(counts.where(_cell_text().isNotNull()))
    totals = group_lookup(
        counts, ["column"], {"known": F.sum("n"), "n_distinct": F.count("*")}
    )
    ranked = with_rank(
        counts, "place", [-F.col("n"), *_SLOT_TYPES], by=["column"], start=1
    )
    return enrich(ranked, totals).select(
        literal_at(columns, F.col("column")).alias("column_name"),
        _cell_text().alias("value_text"),
        "n",
        safe_divide("n", "known").alias("share"),
        "place",
        "n_distinct",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each column's finite values: count, mean, sample standard deviation, min, max and exact quartiles."""
    probabilities = {
        "minimum": 0.0,
        "q25": 0.25,
        "q50": 0.5,
        "q75": 0.75,
        "maximum": 1.0,
    }
    quantiles = exact_quantiles(df, columns, list(probabilities.values()))
    quantiles_df = create_small_dataframe(
        df.sparkSession,
        [
            {"column": i, "column_name": c, **dict(zip(probabilities, quantiles[c]))}
            for i, c in enumerate(columns)
        ],
        "column int, column_name string, "
        + ", ".join(f"{name} double" for name in probabilities),
    )
    moments = {"n": F.count("*"), "mean": avg("value"), "std": stddev_samp("value")}
    summary = quantiles_df.join(
        aggregate(finite_values(df, columns), ["column"], moments), "column", "left"
    )
    return summary.fillna({"n": 0}).select("column_name", *moments, *probabilities)


def column_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Compute the absolute Pearson correlation of each column pair over the rows where both are finite.

    ``drop_later`` flags a column whose correlation with any earlier column exceeds ``threshold``. The correlation is
    null if either column is constant. Each task reduces its rows to one set of moment matrices using matrix products,
    and only those matrices are shuffled, so this scales to hundreds of columns.
    """
    n = F.col("n")
    pair_window = Window.partitionBy("first", "second")
    deltas = {
        f"gap_{axis}": F.col(f"mean_{axis}")
        - _weighted_mean(f"mean_{axis}", pair_window)
        for axis in "xy"
    }
    delta_x, delta_y = cols(deltas)
    sum_sq = [
        F.sum(F.col(f"squares_{axis}") + n * F.col(f"gap_{axis}") ** 2) for axis in "xy"
    ]
    pearson = safe_divide(
        F.sum(F.col("products") + n * delta_x * delta_y),
        sqrt(finite(sum_sq[0] * sum_sq[1])),
    )
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    agg_exprs = {
        "n": F.sum(n).cast("bigint"),
        "abs_corr": when(both_vary, clip(F.abs(finite(pearson)), 0, 1)),
    }
    correlations = aggregate(
        _pair_moments(df, columns).withColumns(deltas), ["first", "second"], agg_exprs
    )

    indices = df.sparkSession.range(1, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("second")
    )
    pairs = indices.withColumn("first", explode(sequence(lit(0), F.col("second") - 1)))
    max_corr = F.max("abs_corr").over(Window.partitionBy("second"))
    return pairs.join(correlations, ["first", "second"], "left").select(
        literal_at(columns, F.col("first")).alias("earlier_column"),
        literal_at(columns, F.col("second")).alias("later_column"),
        coalesce("n", lit(0)).alias("n"),
        "abs_corr",
        coalesce(max_corr > threshold, lit(False)).alias("drop_later"),
    )


def _weighted_mean(mean_col: str, window: WindowSpec) -> Column:
    return F.sum(F.col("n") * F.col(mean_col)).over(window) / F.sum("n").over(window)


def _pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-partition ``PairMoments`` for each column ``first`` (x) and each later column ``second`` (y)."""
    n_columns = len(columns)
    axis_stats = ["mean", "squares", "low", "high"]

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = PairMoments(n_columns)
        for batch in filter(len, batches):
            moments.add(
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                ).T
            )
        first, second = np.array(np.triu(moments.n, 1).nonzero(), np.int32)
        matrices = {"n": moments.n, "products": moments.products}
        for name in axis_stats:
            matrices |= {
                f"{name}_x": getattr(moments, name),
                f"{name}_y": getattr(moments, name).T,
            }
        entries = {name: matrix[first, second] for name, matrix in matrices.items()}
        yield pa.record_batch({"first": first, "second": second, **entries})

    stats = [
        "n",
        "products",
        *(f"{name}_{axis}" for name in axis_stats for axis in "xy"),
    ]
    values = df.select(
        *[col(name).cast("double").alias(f"c{i}") for i, name in enumerate(columns)]
    )
    return values.mapInArrow(
        summarise_partition,
        ", ".join(["first int", "second int", *(f"{s} double" for s in stats)]),
    )


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values per group in equal-width bins shared by all groups, including empty bins.

    Bins are left-closed, and the last is closed on both sides. A constant column gets a range of width 1.
    """
    value = col(column)
    finite_df = df.where(finite(value).isNotNull())
    scale = fit_scales(finite_df, [column])[column]
    margin = 0.5 if scale.minimum == scale.maximum else 0.0
    edges = equal_width_edges(
        (scale.minimum or 0.0) - margin, (scale.maximum or 0.0) + margin, bins
    )

    # Floating-point division can be off by one bin at a boundary, so correct the estimate against the edges.
    estimate = F.col("_guess")
    position = safe_divide(value - edges[0], lit(edges[-1] - edges[0])) * bins
    exact_bin = (
        estimate
        - flag(value < literal_at(edges, estimate))
        + flag(value >= literal_at(edges, estimate + 1))
    )
    binned = finite_df.withColumn("_guess", least(position.cast("int"), lit(bins - 1)))
    counts = aggregate(
        binned,
        [*by, least(exact_bin, lit(bins - 1)).alias("bin_no")],
        {"n": F.count("*")},
    )

    groups = aggregate(
        counts, by, {"_counts": map_from_entries(collect_list(struct("bin_no", "n")))}
    )
    bin_no = F.col("bin_no")
    return groups.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1)))).select(
        *cols(by),
        bin_no,
        literal_at(edges, bin_no).alias("lo"),
        literal_at(edges, bin_no + 1).alias("hi"),
        coalesce(try_element_at("_counts", bin_no), lit(0)).alias("n"),
    )


def density(
    df: DataFrame, column: str, grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group at each grid point, with Scott's rule for the bandwidth.

    Groups with fewer than two distinct finite values are omitted.
    """
    value, bandwidth = col(column), F.col("bandwidth")
    finite_df = df.select(*cols(by), value).where(finite(value).isNotNull())
    scott_bandwidth = when(
        has_multiple_values(value), stddev_samp(value) * F.pow(F.count("*"), -1 / 5)
    )
    bandwidths = Lookup(
        measured(aggregate(finite_df, by, {"bandwidth": scott_bandwidth})),
        by,
        null_safe=True,
    )
    points = (
        enrich(repartition_if_small(finite_df), bandwidths)
        .where(bandwidth > 0)
        .select("*", posexplode(lit(list(grid))).alias("grid_no", "x"))
    )
    distance = (F.col("x") - value) / bandwidth
    agg_exprs = {
        "x": F.min("x"),
        "n": F.count("*"),
        "bandwidth": F.min(bandwidth),
        "density": avg(exp(-0.5 * distance * distance))
        / (F.min(bandwidth) * math.sqrt(2 * math.pi)),
    }
    return aggregate(points, [*by, "grid_no"], agg_exprs)


def approximate_distinct(
    df: DataFrame,
    column: str,
    grains: Mapping[str, ColumnLike],
    relative_error: float = 0.02,
) -> DataFrame:
    """Compute ``n_rows`` and a distinct count ``estimate`` per non-null group of each grain in a single pass.

    The estimate uses a HyperLogLog++ sketch, so duplicates and row order do not affect it.
    """
    groups = array(*[col(grain).cast("string") for grain in grains.values()])
    exploded = df.select(col(column), posexplode(groups).alias("grain", "group_value"))
    agg_exprs = {
        "n_rows": F.count("*"),
        "estimate": approx_count_distinct(col(column), relative_error),
    }
    counts = aggregate(
        exploded.where(F.col("group_value").isNotNull()),
        ["grain", "group_value"],
        agg_exprs,
    )
    return counts.withColumn("grain", literal_at(list(grains), F.col("grain")))


def approximate_percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return, per group and ``pct``, a finite input value (``cut``) within ``n / accuracy`` ranks of the percentile."""
    percentiles = percentile_approx(
        col(column), [percent / 100 for percent in percents], accuracy
    )
    summary = aggregate(
        df.where(finite(column).isNotNull()),
        by,
        {"n": F.count("*"), "cuts": percentiles},
    )
    exploded = summary.select("*", posexplode("cuts").alias("place", "cut"))
    return exploded.select(
        *cols(by), literal_at(percents, F.col("place")).alias("pct"), "n", "cut"
    )

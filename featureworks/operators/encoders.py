"""Encoders for categorical columns of any cardinality.

Each encoding is fitted on one table and stored as a distributed ``Lookup``, so it can be applied to any other
table with ``enrich``, saved and loaded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, get, lit, struct, when, zip_with

from featureworks.functions.columns import (
    ColumnLike,
    all_not_null,
    col,
    cols,
    alias_columns,
    total,
)
from featureworks.functions.numbers import safe_divide
from featureworks.operators.aggregates import (
    aggregate,
    aggregate_grouping_sets,
    group_lookup,
    global_aggregate,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import with_rank
from featureworks.parallel import parallel_map
from featureworks.sources import files
from featureworks.sources.workspace import materialize, measured


def label_encoding(
    train: DataFrame, column: str, name: str, unknown_code: int = -1
) -> Lookup:
    """Assign 0-based codes to distinct values in their type's sort order. Nulls are treated as unknown."""
    distinct_values = materialize(
        train.select(col(column)).where(col(column).isNotNull()).distinct()
    )
    return Lookup(
        measured(with_rank(distinct_values, name, [column])),
        [column],
        {name: unknown_code},
    )


def label_decoding(encoding: Lookup, name: str) -> Lookup:
    """Invert a label encoding, mapping each code to its original value in the column ``name``."""
    (column,) = encoding.keys
    return Lookup(encoding.table.withColumnRenamed(column, name), encoding.values)


def key_counts(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[DataFrame]:
    return aggregate_grouping_sets(df, key_sets, {"_rows": F.count("*")})


def count_encoding(
    df: DataFrame,
    keys: Sequence[str],
    *,
    count: str | None = None,
    frequency: str | None = None,
    relative: str | None = None,
    rank: str | None = None,
    rarest_first: bool = False,
    null_safe: bool = False,
    counted: DataFrame | None = None,
) -> Lookup:
    """Encode a key by how often it occurs. Request each output by passing its column name.

    ``count`` is the row count, ``frequency`` its fraction of all rows (including null keys) and
    ``relative`` its ratio to the largest count. ``rank`` is 0 for the most frequent key, with ties broken
    by ascending key; ``rarest_first`` reverses the ranking. Null keys are encoded only if ``null_safe``.
    To encode several keys in one scan, pass each key's ``key_counts`` result as ``counted``.
    """
    row_count = F.col("_rows")
    all_counts = counted
    if all_counts is None:
        all_counts = (materialize if rank else measured)(
            aggregate(df, keys, {"_rows": F.count("*")})
        )
    counts = all_counts if null_safe else all_counts.where(all_not_null(keys))
    candidate_outputs = [
        (count, row_count),
        (frequency, row_count / global_aggregate(all_counts, F.sum(row_count))),
        (relative, row_count / global_aggregate(counts, F.max(row_count))),
    ]
    outputs = {name: value for name, value in candidate_outputs if name}
    if not rank:
        return Lookup(
            counts.select(*cols(keys), *alias_columns(outputs)),
            keys,
            null_safe=null_safe,
        )
    frequency_rank = F.col("_place")
    outputs[rank] = (
        global_aggregate(counts, F.count("*")) - 1 - frequency_rank
        if rarest_first
        else frequency_rank
    )
    ranked = with_rank(counts, "_place", [-row_count, *keys])
    return Lookup(
        measured(ranked.select(*cols(keys), *alias_columns(outputs))),
        keys,
        null_safe=null_safe,
    )


def mean_encoding(
    train: DataFrame, column: str, target: ColumnLike, name: str
) -> Lookup:
    """Compute the unsmoothed target mean per category. ``TargetEncoder`` has less leakage for rare categories."""
    return group_lookup(train, [column], {name: avg(col(target))})


@dataclass(frozen=True)
class TargetEncoder:
    """Encode each category as its smoothed target mean, ``(sum + smoothing * prior) / (count + smoothing)``.

    The prior is the target mean over all training rows. Rows with a fold get an out-of-fold encoding,
    falling back to the prior. Rows without a fold are encoded from all folds, and get null if their
    category is null or unseen.
    """

    lookups: Mapping[str, Lookup]
    prior: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Mapping[str, str],
        target: ColumnLike,
        folds: int,
        smoothing: float = 5,
        fold: ColumnLike = "fold",
    ) -> "TargetEncoder":
        """Fit in one scan of the rows with a non-null target and fold. ``columns`` maps output to input names."""
        y = col(target)
        keys = list(dict.fromkeys(columns.values()))
        subsets = [y, *[when(col(fold) != fold_id, y) for fold_id in range(folds)]]
        agg_exprs = _sums_and_counts(subsets)
        global_stats, *key_stats = aggregate_grouping_sets(
            df.where(all_not_null([target, fold])),
            [[], *([key] for key in keys)],
            agg_exprs,
        )
        prior = next(
            (
                sums[0] / counts[0]
                for sums, counts in global_stats.collect()
                if counts[0]
            ),
            None,
        )

        weighted_prior = smoothing * lit(prior).cast("double")
        means = zip_with(
            "_sums",
            "_counts",
            lambda y_sum, n: safe_divide(y_sum + weighted_prior, n + smoothing),
        )
        encoded = struct(
            means[0].alias("all_folds"), F.slice(means, 2, folds).alias("without_fold")
        )
        tables = {
            key: table.where(col(key).isNotNull())
            for key, table in zip(keys, key_stats)
        }
        encodings = {
            name: tables[key].select(col(key), encoded.alias(name))
            for name, key in columns.items()
        }
        return cls(
            {name: Lookup(table, [columns[name]]) for name, table in encodings.items()},
            prior,
        )

    def transform(
        self,
        df: DataFrame,
        fold: ColumnLike | None = "fold",
        also: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Add the encodings and any extra lookups in ``also``. Pass ``fold=None`` to encode all rows from all folds."""
        fold = lit(None).cast("int") if fold is None else col(fold)

        def select_encoding(means: Column) -> Column:
            out_of_fold_mean = coalesce(
                get(means["without_fold"], fold), lit(self.prior)
            )
            return when(fold.isNull(), means["all_folds"]).otherwise(out_of_fold_mean)

        enriched = enrich(df, *self.lookups.values(), *also)
        return enriched.withColumns(
            {name: select_encoding(col(name)) for name in self.lookups}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        parallel_map(
            lambda name: self.lookups[name].save(f"{path}/{name}"), self.lookups
        )
        files.write_json(
            spark,
            f"{path}/encoder.json",
            {"names": list(self.lookups), "prior": self.prior},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        metadata = files.read_json(spark, f"{path}/encoder.json")
        return cls(
            {name: Lookup.load(spark, f"{path}/{name}") for name in metadata["names"]},
            metadata["prior"],
        )


@dataclass(frozen=True)
class NestedTargetEncoder:
    """Smoothed target encoder that excludes the held-out fold and each row's own fold to avoid validation leakage.

    A single aggregation computes the target's ``sums`` and ``counts`` per fold, both globally and per category.
    Statistics for any subset of folds are derived by summing these. The subset's target mean is its prior, which
    is also the fallback for null and unseen categories.
    """

    lookups: Mapping[str, Lookup]
    sums: Sequence[float]
    counts: Sequence[int]
    smoothing: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Mapping[str, str],
        target: ColumnLike,
        folds: int,
        smoothing: float = 5,
    ) -> "NestedTargetEncoder":
        """Fit in one scan of the rows with a non-null target and ``fold``. ``columns`` maps output to input names."""
        keys = list(dict.fromkeys(columns.values()))
        agg_exprs = _sums_and_counts(
            [when(F.col("fold") == fold_id, col(target)) for fold_id in range(folds)]
        )
        global_stats, *key_stats = aggregate_grouping_sets(
            df.where(all_not_null([target, "fold"])),
            [[], *([key] for key in keys)],
            agg_exprs,
        )
        sums, counts = global_stats.first() or ([0] * folds, [0] * folds)
        tables = {
            key: table.where(col(key).isNotNull())
            for key, table in zip(keys, key_stats)
        }
        lookups = {
            name: Lookup(
                tables[key].select(col(key), struct(*agg_exprs).alias(name)), [key]
            )
            for name, key in columns.items()
        }
        return cls(
            lookups, [float(fold_sum or 0) for fold_sum in sums], counts, smoothing
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each category's per-fold sums and counts under the encoding's name, for use by ``without``."""
        return enrich(df, *self.lookups.values())

    def without(self, held_out_fold: int) -> dict[str, Column]:
        """Return encoding expressions that exclude ``held_out_fold`` and each row's own fold.

        Apply them to the output of ``attach``. An encoding is null if the remaining folds are empty.
        """
        train_folds = [
            fold_id for fold_id in range(len(self.counts)) if fold_id != held_out_fold
        ]

        def sum_folds(by_fold: Sequence | Column) -> Column:
            terms = (
                when(~F.col("fold").eqNullSafe(fold_id), by_fold[fold_id])
                for fold_id in train_folds
            )
            return total(coalesce(term, lit(0)).cast("double") for term in terms)

        def encode(stats: Column) -> Column:
            mean = safe_divide(
                sum_folds(stats["_sums"]) + self.smoothing * prior,
                sum_folds(stats["_counts"]) + self.smoothing,
            )
            return coalesce(mean, prior)

        prior = safe_divide(sum_folds(self.sums), sum_folds(self.counts))
        return {name: encode(col(name)) for name in self.lookups}


def _sums_and_counts(subsets: Sequence[Column]) -> dict[str, Column]:
    return {
        "_sums": array(*map(F.sum, subsets)),
        "_counts": array(*map(F.count, subsets)),
    }

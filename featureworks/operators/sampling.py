"""Splitting, sampling and augmentation with exact sizes per class.

For splits that only need the right sizes in expectation, use the column expressions in ``functions.draws``.
Rows with a null label belong to no class.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from featureworks.functions.columns import col, cols, alias_columns
from featureworks.functions.draws import (
    Seed,
    permute_rank,
    random_key,
    random_split,
    uniform,
)
from featureworks.operators.aggregates import (
    add_group_aggregates,
    group_lookup,
    global_aggregate,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import with_rank
from featureworks.sources.workspace import materialize

# A sample count is almost always within this many standard deviations of its mean. If not, all rows are sorted.
_BAND_DEVIATIONS = 6


def class_sizes(df: DataFrame, label: str) -> Lookup:
    return group_lookup(df, [label], {"class_size": F.count("*")})


def class_weights(df: DataFrame, label: str) -> Lookup:
    """Compute two weights per class.

    ``balanced_weight`` gives each class the same total weight and preserves the overall total. ``ratio_weight``
    is 1 for every class except class 1, whose total weight is scaled to match that of the other rows.
    """
    sizes = class_sizes(df, label).table
    size = F.col("class_size")
    n_rows = global_aggregate(sizes, F.sum(size))
    n_classes = global_aggregate(sizes, F.count("*"))
    weights = {
        "balanced_weight": n_rows / (n_classes * size),
        "ratio_weight": when(col(label) == 1, (n_rows - size) / size).otherwise(1.0),
    }
    return Lookup(sizes.select(col(label), *alias_columns(weights)), [label])


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(df.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first())


def positive_weight(label: str, weight: float) -> Column:
    """Return ``weight`` for rows of class 1, and 1 for all other rows."""
    return when(col(label) == 1, float(weight)).otherwise(1.0)


def shuffle_classes(
    df: DataFrame, ids: Sequence[str], label: str, seed: Seed = "classes"
) -> DataFrame:
    """Add ``class_size`` and ``class_rank``, the row's 0-based rank in a random ordering of its class.

    This is the only sort that stratification needs: ``stratified_fold`` and ``stratified_holdouts`` are
    expressions over these two columns. Both columns are null for unlabelled rows.
    """
    labelled = df.where(col(label).isNotNull())
    ranked = with_rank(
        labelled, "class_rank", [random_key(ids, seed), *ids], by=[label]
    )
    unlabelled = df.where(col(label).isNull())
    return enrich(ranked, class_sizes(df, label)).unionByName(
        unlabelled, allowMissingColumns=True
    )


def stratified_fold(folds: int) -> Column:
    """Return a 0-based fold index. Fold sizes differ by at most 1 within a class or its non-holdout rows."""
    return (F.col("class_rank") % folds).cast("int")


def stratified_holdouts(count: int, share: float) -> list[Column]:
    """Return predicates for ``count`` different holdouts, each with ``share`` of every class to the nearest row."""
    rank = F.col("class_rank")
    size = F.col("class_size")
    holdout_ranks = [rank] + [
        permute_rank(rank, size, lit(i), count, "holdouts") for i in range(1, count)
    ]
    return [holdout_rank < F.round(size * share) for holdout_rank in holdout_ranks]


def assign_folds(
    df: DataFrame, ids: Sequence[str], folds: int, stratify: str | None = None
) -> DataFrame:
    """Add a random ``fold`` column, balanced across all rows or within each class of ``stratify``."""
    strata = df.withColumn("_stratum", col(stratify) if stratify else lit(0))
    ranked = shuffle_classes(strata, ids, "_stratum", "folds")
    return ranked.select(*cols(df.columns), stratified_fold(folds).alias("fold"))


def repeated_splits(
    df: DataFrame, ids: Sequence[str], n_repeats: int, fractions: Mapping[str, float]
) -> DataFrame:
    """Replicate each row once per 1-based ``repeat_no`` and assign each copy an independent random ``split``."""
    repeated = df.withColumn("repeat_no", explode(sequence(lit(1), lit(n_repeats))))
    return repeated.withColumn("split", random_split([*ids, "repeat_no"], fractions))


def mark_undersampled(
    df: DataFrame, ids: Sequence[str], label: str, output_col: str, ratio: float = 1
) -> DataFrame:
    """Undersample by flagging all rows of class 1 and ``ratio`` times as many random rows of class 0.

    The rows with the lowest random draws are selected. Only rows in a narrow band around the expected cutoff
    need ranking, so only that band is sorted.
    """
    n_negative, n_positive = class_counts(df, label)
    sample_size = round(n_positive * ratio)
    draw = uniform(ids, "undersample")
    is_negative = col(label).eqNullSafe(0)
    for margin in (_BAND_DEVIATIONS * (math.sqrt(sample_size) + 1), math.inf):
        low, high = (
            (sample_size + offset) / max(n_negative, 1) for offset in (-margin, margin)
        )
        below_band = is_negative & (draw < low)
        in_band = is_negative & draw.between(low, high)
        n_accepted, n_in_band = df.agg(count_if(below_band), count_if(in_band)).first()
        if n_accepted <= min(sample_size, n_negative) <= n_accepted + n_in_band:
            break
    band_df = with_rank(
        materialize(df.where(in_band)), output_col, [draw, *ids], start=n_accepted
    )
    outside_band_df = df.where(~in_band).withColumn(
        output_col, below_band | col(label).eqNullSafe(1)
    )
    return outside_band_df.unionByName(
        band_df.withColumn(output_col, col(output_col) < sample_size)
    )


def shuffled_batches(
    df: DataFrame, ids: Sequence[str], batch_size: int, seed: Seed = "batches"
) -> DataFrame:
    """Add ``row_no``, the row's 0-based position in a random ordering, and the corresponding ``batch_no``."""
    ranked = with_rank(df, "row_no", [random_key(ids, seed), *ids])
    return ranked.withColumn("batch_no", floor(F.col("row_no") / batch_size))


def shuffled_copies(
    df: DataFrame,
    ids: Sequence[str],
    label: str,
    columns: Sequence[str],
    copies: Mapping[int, int],
    by: Sequence[str] = (),
    block_rows: int = 20_000,
) -> DataFrame:
    """Generate synthetic rows by permuting each of ``columns`` independently within each class and ``by`` group.

    ``copies`` maps a class to its number of copies; each source row yields one row per 1-based ``copy_no``.
    Rows are randomly partitioned into blocks of about ``block_rows``, and each column is permuted within each
    block. A second round lets every value move independently across the whole class
    (Hastad, "The Square Lattice Shuffle", 2006), while no task holds more than one block in memory.
    """
    n_copies = coalesce(
        *[when(col(label) == value, count) for value, count in copies.items()]
    )
    agg_exprs = {"_blocks": ceil(F.count("*") / block_rows)}
    rows = add_group_aggregates(
        df.where(n_copies > 0), [label, *by], agg_exprs, null_safe=True
    )
    rows = rows.withColumn("copy_no", explode(sequence(lit(1), n_copies)))
    sort_keys = [(name, "ascending") for name in ids]

    def shuffle_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        rng = np.random.default_rng(abs(block["_draw"][0].as_py()))
        shuffled = {
            name: block[name].take(rng.permutation(block.num_rows)) for name in columns
        }
        return pa.table(
            dict(zip(block.column_names, block.columns)) | shuffled, block.schema
        )

    group_cols = cols([label, *by, "copy_no"])
    for seed in ("first deal", "second deal"):
        draw = random_key([*ids, "copy_no"], seed)
        block_no = pmod(draw, "_blocks")
        # Random keys do not compress, so recompute them after repartitioning to keep them out of the shuffle.
        rows = rows.repartition(*group_cols, block_no).withColumns(
            {"_draw": draw, "_block": block_no}
        )
        rows = rows.groupBy(*group_cols, "_block").applyInArrow(
            shuffle_block, rows.schema
        )
    return rows.select(*cols(df.columns), "copy_no")

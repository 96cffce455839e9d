"""Per-segment linear regression for any number of segments, stored as a single coefficient table.

One aggregation reduces each segment to its means and covariances, so segments can be arbitrarily large. The normal
equations are then solved in batches on the executors, and prediction joins the coefficients to the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    count,
    covar_pop,
    lit,
    struct,
)

from featureworks.functions.columns import (
    ColumnLike,
    all_not_null,
    col,
    cols,
    finite,
    alias_columns,
    total,
)
from featureworks.kernels.moments import ridge_slopes
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import Lookup, enrich

_SLOPE_PREFIX = "slope_"


@dataclass(frozen=True)
class SegmentLines:
    """Per-segment linear models: the training row count ``n``, ``intercept`` and a ``slope_<feature>`` per feature."""

    coefficients: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        target: ColumnLike,
        l2: float = 0.0,
    ) -> "SegmentLines":
        """Fit a ridge regression per segment, minimising the squared errors plus ``l2`` times the squared slopes.

        The intercept is not penalised. Rows are used only if the target and all features are finite. Null is a valid
        segment key. If the solution is not unique, the one with the smallest standardised slopes is chosen, so a
        constant feature has slope 0.
        """
        values = [col(name).cast("double") for name in [*features, target]]
        statistics = {
            "n": count("*"),
            "_means": array(*map(avg, values)),
            "_covariances": array(
                *[covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)]
            ),
        }
        stats_df = aggregate(
            df.where(all_not_null(map(finite, values))), keys, statistics
        )
        slopes_df = stats_df.withColumn(
            "_slopes",
            _solve_normal_equations(
                F.col("_covariances"), l2 / F.col("n"), len(values)
            ),
        )
        slopes = [F.col("_slopes")[i] for i in range(len(features))]
        means = F.col("_means")
        intercept = means[len(features)] - total(
            slope * means[i] for i, slope in enumerate(slopes)
        )
        terms = {"intercept": intercept} | {
            _SLOPE_PREFIX + name: slope for name, slope in zip(features, slopes)
        }
        coefs_df = slopes_df.select(
            *cols(keys),
            "n",
            *alias_columns({name: finite(term) for name, term in terms.items()})
        )
        return cls(Lookup(coefs_df, keys, {"n": 0}, null_safe=True))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the segment's ``n`` and the prediction, which is null if the model or any feature is missing."""
        lookup = self.coefficients
        coefs_df = lookup.table.select(
            *cols(lookup.keys), struct(*cols(lookup.values)).alias("_line")
        )
        coefs = F.col("_line")
        slopes = [term for term in lookup.values if term.startswith(_SLOPE_PREFIX)]
        prediction = total(
            [
                coefs["intercept"],
                *(
                    coefs[slope] * finite(slope.removeprefix(_SLOPE_PREFIX))
                    for slope in slopes
                ),
            ]
        )
        joined_df = enrich(df, Lookup(coefs_df, lookup.keys, null_safe=True))
        return joined_df.withColumns(
            {"n": coalesce(coefs["n"], lit(0)), output_col: prediction}
        ).drop("_line")

    def save(self, path: str) -> None:
        self.coefficients.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentLines":
        return cls(Lookup.load(spark, path))


def _solve_normal_equations(
    upper_triangles: Column, penalty: Column, dim: int
) -> Column:
    @arrow_udf("array<double>")
    def solve(triangles: pa.Array, penalties: pa.Array) -> pa.Array:
        covariances, (rows, columns) = np.empty(
            (len(triangles), dim, dim)
        ), np.triu_indices(dim)
        entries = (
            triangles.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(rows))
        )
        covariances[:, rows, columns] = covariances[:, columns, rows] = entries
        slopes = ridge_slopes(covariances, penalties.to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(len(slopes) + 1, dtype=np.int32) * (dim - 1), slopes.ravel()
        )

    return solve(upper_triangles, penalty)

"""Feature binning for tree models.

As in MLlib, bin edges are weighted quantiles of a bounded sample. All rows are then binned and used for training.
"""

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unwrap_udt, when

from featureworks.kernels.blocks import binned, to_matrix, to_bins
from featureworks.models.blocks import Blocks
from featureworks.models.features import category_sizes, feature_count
from featureworks.models.seeds import sample_seed

# The sample size is the number of bins squared, clamped to these bounds.
_FEWEST_SAMPLED_ROWS = 10_000
_MOST_SAMPLED_ROWS = 1 << 17


@dataclass(frozen=True)
class Binning:
    """Per-feature bin ``edges``, the binned ``sample`` they were fitted on, and training set metadata."""

    edges: list[np.ndarray]
    is_category: np.ndarray
    sample: np.ndarray
    rows: int
    weighted: bool
    binary: bool

    @classmethod
    def fit(cls, train: DataFrame, bins: int, seed: int) -> "Binning":
        """Fit up to ``bins`` bins for each numeric feature and one bin per category for categorical features."""
        summary_exprs = [
            "count(*)",
            "sum(row_weight)",
            "bool_or(row_weight <> 1)",
            "bool_and(label IN (0, 1))",
        ]
        ((row_count, total_weight, is_weighted, is_binary),) = train.selectExpr(
            *summary_exprs
        ).collect()
        if not row_count:
            raise ValueError("there are no rows to learn from")
        fraction = min(
            min(max(bins**2, _FEWEST_SAMPLED_ROWS), _MOST_SAMPLED_ROWS) / row_count, 1.0
        )
        sample = (
            (
                _sample_like_mllib(train, fraction, sample_seed(seed))
                if fraction < 1
                else train
            )
            .select(*_columns())
            .toArrow()
        )
        features = to_matrix(sample["features"].combine_chunks(), feature_count(train))
        weights = sample["row_weight"].to_numpy()
        cardinalities = category_sizes(train)
        edges = [
            (
                np.arange(cardinalities[feature_index] - 1) + 0.5
                if feature_index in cardinalities
                else _compute_bin_edges(
                    values, weights, fraction * total_weight, min(bins, row_count)
                )
            )
            for feature_index, values in enumerate(features.T)
        ]
        is_category = np.isin(np.arange(len(edges)), list(cardinalities))
        return cls(
            edges,
            is_category,
            to_bins(features, edges),
            row_count,
            is_weighted,
            is_binary,
        )

    @cached_property
    def sizes(self) -> list[int]:
        return [len(feature_edges) + 1 for feature_edges in self.edges]

    @cached_property
    def layout(self) -> np.ndarray:
        """Flat index of each (feature, bin) pair across all features, padded with -1 after a feature's last bin."""
        sizes = np.array(self.sizes)[:, None]
        bins = np.arange(max(self.sizes))
        return np.where(bins < sizes, sizes.cumsum(axis=0) - sizes + bins, -1)

    def blocks(
        self,
        df: DataFrame,
        row_count: int,
        flags: Sequence[str] = (),
        **block_options: int,
    ) -> Blocks:
        """Pack rows into blocks with ``kernels.blocks.binned``. ``flags`` are SQL boolean expressions."""
        selected_df = df.select(*_columns()).selectExpr("*", *flags)
        return Blocks(
            selected_df, partial(binned, edges=self.edges), row_count, **block_options
        )


class SharedBinning:
    """Thread-safe cache of ``Binning.fit`` results for a single training set, keyed by bin count and seed."""

    def __init__(self):
        self._lock, self._fitted = threading.Lock(), {}

    def fit(self, train: DataFrame, bins: int, seed: int) -> Binning:
        with self._lock:
            if (bins, seed) not in self._fitted:
                self._fitted[bins, seed] = Binning.fit(train, bins, seed)
            return self._fitted[bins, seed]


def _columns() -> list[Column]:
    numeric_cols = [col(name).cast("double") for name in ("label", "row_weight")]
    # Read a dense vector's values array directly to avoid deserialising it into an object.
    vector_struct = unwrap_udt("features")
    values = when(vector_struct["indices"].isNull(), vector_struct["values"]).otherwise(
        vector_to_array(col("features"))
    )
    return [values.alias("features"), *numeric_cols]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib without decoding the rest. ``DataFrame.sample`` differs for the same seed."""
    spark = df.sparkSession
    sampled_rdd = df._jdf.queryExecution().toRdd().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            sampled_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Return midpoints that split ``expected_weight`` evenly. Weight not covered by non-zero values goes to zero."""
    unique_values, inverse_indices = np.unique(values[values != 0], return_inverse=True)
    weights = np.bincount(inverse_indices, weights[values != 0]).astype(float)
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(
        inverse_indices
    ) * np.finfo(float).eps:
        zero_index = np.searchsorted(unique_values, 0)
        unique_values = np.insert(unique_values, zero_index, 0)
        weights = np.insert(weights, zero_index, zero_weight)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    split_indices = []
    target_weight = expected_weight / bins
    cumulative_weights = weights.cumsum().tolist()
    for index, (current_weight, next_weight) in enumerate(
        zip(cumulative_weights, cumulative_weights[1:])
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            split_indices.append(index)
            target_weight += expected_weight / bins
    return midpoints[split_indices]

"""Assemble feature columns into the training matrix used by all estimators.

A training matrix has a ``features`` vector, a ``label`` that is null on rows to be scored, a
``row_weight``, and any ID and passthrough columns that a job needs alongside its predictions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from featureworks.functions.columns import (
    ColumnLike,
    col,
    cols,
    finite,
    alias_columns,
    null_outside_range,
)
from featureworks.operators.encoders import label_encoding
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.scaling import Scale, fit_scales
from featureworks.parallel import parallel_map
from featureworks.sources import files
from featureworks.sources.workspace import checkpoint, repartition_if_small

# ``FeatureSpace`` inlines its category levels in the query plan, so they are capped. ``IndicatorSpace`` has no limit.
_MAX_INLINE_LEVELS = 10_000


def feature_metadata(
    num_features: int, cardinalities: Mapping[int, int] | None = None
) -> dict:
    """Build MLlib vector metadata. ``cardinalities`` maps each categorical feature's index to its number of codes."""
    nominal = [
        {"idx": idx, "num_vals": count} for idx, count in (cardinalities or {}).items()
    ]
    return {
        "ml_attr": {"num_attrs": num_features}
        | ({"attrs": {"nominal": nominal}} if nominal else {})
    }


def feature_vector(
    values: ColumnLike,
    num_features: int,
    cardinalities: Mapping[int, int] | None = None,
) -> Column:
    """Convert an array to the ``features`` vector. ``cardinalities`` marks categorical features for tree models."""
    vector = array_to_vector(col(values).cast("array<double>"))
    return vector.alias(
        "features", metadata=feature_metadata(num_features, cardinalities)
    )


def sparse_vector(
    numeric_cols: Sequence[Column], indicators: Sequence[Column], num_features: int
) -> Column:
    """Build a sparse ``features`` vector: the numeric values, then a 1 at each non-null index in ``indicators``.

    The indices must be in ascending order.
    """
    active_indices = array_compact(array(*indicators).cast("array<int>"))
    fields = {
        "type": lit(0),
        "size": lit(num_features),
        "indices": concat(lit(list(range(len(numeric_cols)))), active_indices),
        "values": concat(
            array(*numeric_cols), array_repeat(lit(1.0), F.size(active_indices))
        ),
    }
    # Parsing JSON is the only built-in way to create a sparse vector without per-feature metadata in the query plan.
    parsed = from_json(
        to_json(struct(struct(*alias_columns(fields)).alias("v"))),
        StructType().add("v", VectorUDT()),
    )
    return parsed["v"].alias("features", metadata=feature_metadata(num_features))


def category_sizes(matrix: DataFrame) -> dict[int, int]:
    """Return the cardinality of each categorical feature, keyed by feature index."""
    nominal_attrs = (
        matrix.schema["features"]
        .metadata["ml_attr"]
        .get("attrs", {})
        .get("nominal", [])
    )
    return {attr["idx"]: attr["num_vals"] for attr in nominal_attrs}


def feature_count(matrix: DataFrame) -> int:
    return matrix.schema["features"].metadata["ml_attr"]["num_attrs"]


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted imputation and encoding state that vectorises any row, so rows with missing values are not dropped.

    Missing numeric values are imputed with the column mean. Every category, however rare, gets a code starting
    from 1. Null is encoded as 0, and values unseen in training get the code after the last.
    """

    scales: Mapping[str, Scale]
    levels: Mapping[str, list[str]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> "FeatureSpace":
        return cls(
            fit_scales(train_df, numeric),
            _collect_levels(train_df, categorical) if categorical else {},
        )

    @property
    def names(self) -> list[str]:
        """Source column names, in the order of the ``for_trees`` vector."""
        return [*self.scales, *self.levels]

    def for_trees(self) -> Column:
        numeric_cols = [
            coalesce(finite(name), lit(scale.mean or 0.0))
            for name, scale in self.scales.items()
        ]
        level_counts = enumerate(
            map(len, self.levels.values()), start=len(numeric_cols)
        )
        cardinalities = {idx: count + 2 for idx, count in level_counts}
        return feature_vector(
            array(*numeric_cols, *map(self._code, self.levels)),
            len(self.names),
            cardinalities,
        )

    def standardised(self) -> Column:
        """Build a vector of z-scores and sparse one-hot encoded categories, for neural networks and linear models."""
        z_scores, indicators = _z_scores(self.scales), []
        size = len(z_scores)
        for name, levels in self.levels.items():
            indicators.append(
                null_outside_range(self._code(name), 1, len(levels)) + (size - 1)
            )
            size += len(levels)
        return (
            sparse_vector(z_scores, indicators, size)
            if indicators
            else feature_vector(array(*z_scores), size)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        scales = [vars(scale) for scale in self.scales.values()]
        files.write_json(spark, path, {"scales": scales, "levels": self.levels})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        state = files.read_json(spark, path)
        return cls(
            {scale["column"]: Scale(**scale) for scale in state["scales"]},
            state["levels"],
        )

    def _code(self, name: str) -> Column:
        known_levels = lit(self.levels[name]).cast("array<string>")
        position = nullif(
            array_position(known_levels, col(name).cast("string")), lit(0)
        )
        return when(col(name).isNull(), 0).otherwise(
            coalesce(position, lit(len(self.levels[name]) + 1))
        )


@dataclass(frozen=True)
class IndicatorSpace:
    """Like ``FeatureSpace.standardised``, but for high-cardinality IDs, encoded with distributed lookup tables."""

    scales: Mapping[str, Scale]
    codes: Sequence[Lookup]
    sizes: Sequence[int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric: Sequence[str], ids: Sequence[str]
    ) -> "IndicatorSpace":
        lookups = parallel_map(
            lambda name: label_encoding(train_df, name, f"_{name}_code"), ids
        )
        return cls(
            fit_scales(train_df, numeric),
            lookups,
            parallel_map(lambda lookup: lookup.table.count(), lookups),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``known_levels``, the number of indicators set. Null and unseen IDs set no indicator."""
        offsets = accumulate(self.sizes, initial=len(self.scales))
        indicators = [
            null_outside_range(lookup.values[0], 0) + offset
            for lookup, offset in zip(self.codes, offsets)
        ]
        features = sparse_vector(
            _z_scores(self.scales), indicators, len(self.scales) + sum(self.sizes)
        )
        known_levels = F.size(array_compact(array(*indicators))).alias("known_levels")
        return enrich(df, *self.codes).select(*cols(df.columns), features, known_levels)


def _z_scores(scales: Mapping[str, Scale]) -> list[Column]:
    return [coalesce(scale.standard, lit(0.0)) for scale in scales.values()]


def _collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    values = array(*[col(name).cast("string") for name in columns])
    rows = (
        df.select(posexplode(values).alias("column", "level"))
        .dropna()
        .distinct()
        .take(_MAX_INLINE_LEVELS + 1)
    )
    if len(rows) > _MAX_INLINE_LEVELS:
        raise ValueError(
            f"{columns} have over {_MAX_INLINE_LEVELS} values; use an IndicatorSpace or a TargetEncoder"
        )
    return {
        name: sorted(row.level for row in rows if row.column == i)
        for i, name in enumerate(columns)
    }


def label_column(label: ColumnLike, classes: int | None = None) -> Column:
    """Build the ``label`` column. Setting ``classes`` preserves classes that are absent from the training set."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    return col(label).cast("double").alias("label", metadata=metadata)


def build_training_matrix(
    df: DataFrame,
    ids: Sequence[str],
    features: Column,
    label: ColumnLike,
    *,
    classes: int | None = None,
    weight: ColumnLike | None = None,
    keep: Sequence[str] = (),
    costly: bool = False,
) -> DataFrame:
    """Build the training matrix and checkpoint it, since estimators read it many times.

    Rows are partitioned and sorted by a hash of their IDs. This balances the partitions, mixes the
    classes, and makes a seeded fit independent of input row order. A small table stays in few
    partitions, unless ``costly`` marks the estimator as expensive enough per row to use all cores.
    """
    weights = (lit(1.0) if weight is None else col(weight).cast("double")).alias(
        "row_weight"
    )
    matrix = df.select(
        *cols([*ids, *keep]), features, label_column(label, classes), weights
    )
    partitioned = matrix.repartition(*cols(ids))
    return checkpoint(
        (
            repartition_if_small(partitioned, *ids) if costly else partitioned
        ).sortWithinPartitions(xxhash64(*cols(ids)))
    )


def is_labelled() -> Column:
    return F.col("label").isNotNull().alias("labelled")


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``splits``."""
    return df.where(F.col("split").isin(*splits))

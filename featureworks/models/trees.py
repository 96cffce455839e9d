"""Tree ensemble inspection: loss curves, per-tree leaf predictions and feature importance."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit

from featureworks.functions.columns import cols
from featureworks.functions.numbers import undo_class_weight
from featureworks.models.boosting import BoostedModel
from featureworks.models.forest import GrownForest
from featureworks.parallel import parallel_map
from featureworks.sources.workspace import Scratch

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, leftChild: int, split: struct<featureIndex: int>>"""


def loss_curve(model: BoostedModel, df: DataFrame) -> list[float]:
    """Compute a regressor's RMSE or a classifier's log loss per round in one pass. Empty input gives an empty list."""
    if df.isEmpty():
        return []
    if isinstance(model, GBTRegressionModel):
        return [
            math.sqrt(loss)
            for loss in _with_weight_col(model).evaluateEachIteration(df, "squared")
        ]
    return [loss / 2 for loss in _with_weight_col(model).evaluateEachIteration(df)]


def _with_weight_col(model: BoostedModel) -> BoostedModel:
    """Copy the model and set ``weightCol``, which is unset on models assembled from individual trees."""
    return model.copy({model.weightCol: "row_weight"})


def predict_unweighted(
    forest: GrownForest | RandomForestClassificationModel,
    matrix: DataFrame,
    positive_weight: float,
) -> DataFrame:
    """Add ``score``: the trees' mean probability of class 1, each corrected for the class weight used in training."""
    if isinstance(forest, GrownForest):
        return matrix.withColumn("score", forest.mean_chance(positive_weight))
    negatives, positives = (
        coalesce(get("impurityStats", label), lit(0.0)) for label in range(2)
    )
    probability = undo_class_weight(
        positives / (positives + negatives), positive_weight
    )
    predictions_df, leaf_values, tree_offsets = _predict_leaves(
        forest, matrix, probability
    )

    @arrow_udf("double")
    def average_probabilities(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(np.intp).reshape(-1, len(tree_offsets))
            + tree_offsets
        )
        return pa.array(leaf_values[leaf_indices].mean(axis=1))

    return predictions_df.select(
        *cols(matrix.columns), average_probabilities("leaves").alias("score")
    )


def _predict_leaves(
    model: Model, df: DataFrame, leaf_value: Column
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return ``df`` with its predicted ``leaves``, a flat array of leaf values, and each tree's offset into it."""
    with Scratch(df.sparkSession) as scratch:
        leaves = (
            _node_table(model, scratch)
            .where("leftChild < 0")
            .select("treeID", "id", leaf_value.alias("value"))
        )
        leaves = leaves.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
    predictions_df = model.transform(df, {model.leafCol: "leaves"}).withColumn(
        "leaves", vector_to_array(col("leaves"))
    )
    return (
        predictions_df,
        leaves["value"].to_numpy(),
        np.unique(leaves["treeID"].to_numpy(), return_index=True)[1],
    )


def _node_table(model: Model, scratch: Scratch) -> DataFrame:
    """Save the ensemble in MLlib's format and read it back as one row per node."""
    path = scratch.new_path()
    model.save(path)
    return (
        SparkSession.active()
        .read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )


def feature_importance(model: Model, feature_names: Sequence[str]) -> list[dict]:
    """Return ``n_splits`` and ``gain_share`` for each ``feature`` of a tree ensemble, sorted by descending gain."""
    gains = dict(enumerate(model.featureImportances.toArray().tolist()))
    with Scratch(SparkSession.active()) as scratch:
        split_counts = dict(
            _node_table(model, scratch).groupBy("split.featureIndex").count().collect()
        )
    records = [
        {
            "feature": name,
            "n_splits": split_counts.get(index, 0),
            "gain_share": gains.get(index, 0.0),
        }
        for index, name in enumerate(feature_names)
    ]
    return sorted(records, key=lambda record: -record["gain_share"])


def importance_by_fold(
    models: Sequence[Model], feature_names: Sequence[str]
) -> list[dict]:
    """Return ``feature_importance`` per ``fold``, with the ``mean_gain_share`` across folds and its rank, ``place``."""
    fold_importances = parallel_map(
        lambda model: feature_importance(model, feature_names), models
    )
    records = [
        {"fold": fold, **record}
        for fold, importances in enumerate(fold_importances)
        for record in importances
    ]
    mean_gains = Counter()
    for record in records:
        mean_gains[record["feature"]] += record["gain_share"] / len(models)
    ranking = sorted(feature_names, key=lambda name: (-mean_gains[name], name))
    return [
        record
        | {
            "mean_gain_share": mean_gains[record["feature"]],
            "place": ranking.index(record["feature"]) + 1,
        }
        for record in records
    ]

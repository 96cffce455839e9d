"""MLlib estimator factories with parameter names common in boosting libraries, plus fitting and scoring helpers."""

import logging
import math
from collections.abc import Sequence
from typing import Any, Literal

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, get, lit

from featureworks.functions.columns import cols
from featureworks.models.boosting import Booster, BoostingRun, HuberRegressor
from featureworks.models.features import (
    category_sizes,
    feature_count,
    feature_metadata,
    feature_vector,
    label_column,
)
from featureworks.models.forest import EntropyForest
from featureworks.models.wide_logistic import WideLogisticRegression
from featureworks.parallel import parallel_map
from featureworks.sources.workspace import Scratch, get_checkpoint_dir

_log = logging.getLogger(__name__)
_SEED = 17
_DEFAULT_LEARNING_RATE = 0.3

# Safety limits, set well above where early stopping or convergence normally ends a fit. Reaching one is logged.
MAX_ROUNDS = 4000
MAX_STEPS = 10_000


def _tree_settings(
    max_depth: int = 4,
    leaves: int | None = None,
    min_leaf_rows: int = 20,
    row_share: float = 1.0,
    feature_share: float = 1.0,
    bins: int = 32,
    seed: int = _SEED,
) -> dict[str, Any]:
    """Map tree settings to MLlib params. MLlib grows trees level-wise, so ``leaves`` maps to the nearest depth."""
    return {
        "maxDepth": round(math.log2(leaves)) if leaves else max_depth,
        "minInstancesPerNode": min_leaf_rows,
        "subsamplingRate": row_share,
        "featureSubsetStrategy": "all" if feature_share == 1 else str(feature_share),
        "maxBins": bins,
        "seed": seed,
        "weightCol": "row_weight",
    }


def _boosting_settings(
    rounds: int = MAX_ROUNDS, learning_rate: float | None = None, **trees: Any
) -> dict[str, Any]:
    # Halve the rate because MLlib's gradients are twice the conventional ones. MLlib also doesn't shrink the first tree.
    step_params = {} if learning_rate is None else {"stepSize": learning_rate / 2}
    return {"maxIter": rounds, **step_params, **_tree_settings(**trees)}


def boosted_classifier(**settings: Any) -> GBTClassifier:
    """Create a gradient-boosted tree classifier for a 0/1 label.

    Accepts ``rounds``, ``learning_rate``, ``max_depth`` or ``leaves``, ``min_leaf_rows``, ``row_share``,
    ``feature_share``, ``bins`` and ``seed``. Any other setting raises an error. Omit ``rounds`` for early stopping.
    An explicit learning rate applies to every tree after the first. The default is 0.3 for balanced classes, and
    rises to at most 1 for imbalanced classes, where gradients are smaller.
    """
    return GBTClassifier(**_boosting_settings(**settings))


def boosted_regressor(
    loss: Literal["squared", "absolute", "huber"] = "squared",
    learning_rate: float = _DEFAULT_LEARNING_RATE,
    huber_quantile: float = 0.9,
    **settings: Any,
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor. Accepts the same settings as ``boosted_classifier``.

    With Huber loss, each round treats absolute residuals above their ``huber_quantile`` as outliers.
    """
    params = _boosting_settings(learning_rate=learning_rate, **settings)
    return (
        HuberRegressor(huber_quantile, **params)
        if loss == "huber"
        else GBTRegressor(lossType=loss, **params)
    )


def random_forest(
    trees: int, feature_share: float = 0.5, **settings: Any
) -> RandomForestRegressor:
    """Create a random forest regressor. For a 0/1 label, it predicts the probability of class 1.

    On a binary label, variance selects the same splits as Gini impurity. MLlib's classification trees would
    also merge leaves that predict the same class, losing the differences between their probabilities.
    """
    return RandomForestRegressor(
        numTrees=trees, **_tree_settings(feature_share=feature_share, **settings)
    )


def entropy_forest(
    trees: int, feature_share: float = 0.5, **settings: Any
) -> RandomForestClassifier:
    """Create a forest classifier without bootstrapping: trees use all rows and differ only in feature sampling.

    Use balanced class weights. Otherwise every leaf predicts the majority class, and MLlib prunes
    each tree down to its root.
    """
    params = _tree_settings(feature_share=feature_share, **settings)
    return EntropyForest(numTrees=trees, bootstrap=False, impurity="entropy", **params)


def logistic_regression(
    penalty: float, tolerance: float = 1e-6, standardise: bool = False
) -> LogisticRegression:
    """Create a logistic regression that minimises weighted mean log loss plus ``penalty / 2 * ||coefficients||^2``.

    With ``standardise``, the penalty applies to the coefficients of standardised features, which converges much faster.
    """
    return WideLogisticRegression(
        regParam=penalty,
        maxIter=MAX_STEPS,
        tol=tolerance,
        standardization=standardise,
        weightCol="row_weight",
    )


def neural_classifier(
    inputs: int, hidden: Sequence[int], classes: int = 2, steps: int = 12
) -> MultilayerPerceptronClassifier:
    """Create an MLP with sigmoid hidden layers. ``stopping.fit_network`` trains it ``steps`` iterations at a time."""
    return MultilayerPerceptronClassifier(
        layers=[inputs, *hidden, classes], maxIter=steps, seed=_SEED
    )


def gaussian_naive_bayes() -> NaiveBayes:
    return NaiveBayes(modelType="gaussian", weightCol="row_weight")


def fit(estimator: Estimator, matrix: DataFrame) -> Model:
    """Fit the estimator on the labelled rows of a training matrix.

    If there are no labelled rows, e.g. in a fold of a tiny table, the model predicts 0 or uniform probabilities.
    """
    if isinstance(estimator, Booster):
        return fit_concurrently([(estimator, matrix)])[0]
    estimator, train_df = prepare_fit(estimator, matrix)
    model = estimator.fit(train_df)
    if (
        estimator.hasParam("tol")
        and model.hasSummary
        and model._java_obj.summary().totalIterations() >= MAX_STEPS
    ):
        _log.warning(
            "%s has not converged after %d steps", type(estimator).__name__, MAX_STEPS
        )
    return model


def fit_concurrently(fits: Sequence[tuple[Estimator, DataFrame]]) -> list[Model]:
    """Run ``fit`` on each (estimator, matrix) pair concurrently. If all are boosted trees, they share Spark jobs."""
    if not all(isinstance(estimator, Booster) for estimator, _ in fits):
        return parallel_map(lambda args: fit(*args), fits)
    with Scratch(SparkSession.active()) as scratch:
        runs = parallel_map(
            lambda args: BoostingRun(*prepare_fit(*args), scratch, len(fits)), fits
        )
        BoostingRun.grow_together(
            runs, [estimator.getMaxIter() for estimator, _ in fits]
        )
        return parallel_map(lambda run: run.grow_to(len(run.trees)).model, runs)


def prepare_fit(estimator: Estimator, matrix: DataFrame) -> tuple[Estimator, DataFrame]:
    """Return a copy of the estimator with its data-dependent params set, and the training DataFrame."""
    get_checkpoint_dir(matrix.sparkSession)
    train_df = matrix.where(col("label").isNotNull()).select(
        "features", "label", "row_weight"
    )
    sizes = category_sizes(matrix) if estimator.hasParam("maxBins") else {}
    max_cardinality = max(sizes.values(), default=0)
    num_rows = len(train_df.select().take(max(max_cardinality, 1)))
    if not num_rows:
        _log.warning(
            "no labelled rows for %s; its predictions will be constant",
            type(estimator).__name__,
        )
        train_df = _make_placeholder_rows(matrix)
    elif num_rows < max_cardinality:
        # MLlib rejects a categorical feature whose cardinality exceeds the row count.
        valid_sizes = {idx: size for idx, size in sizes.items() if size <= num_rows}
        _log.warning(
            "features %s have more codes than the %d rows, and count as numbers",
            sizes.keys() - valid_sizes,
            num_rows,
        )
        train_df = train_df.withMetadata(
            "features", feature_metadata(feature_count(matrix), valid_sizes)
        )
    params = (
        {estimator.maxBins: max(estimator.getMaxBins(), max_cardinality)}
        if max_cardinality
        else {}
    )
    if isinstance(estimator, GBTClassifier) and not estimator.isSet("stepSize"):
        params[estimator.stepSize] = _class_adjusted_learning_rate(train_df) / 2
    return estimator.copy(params), train_df


def _class_adjusted_learning_rate(train_df: DataFrame) -> float:
    """Scale the default learning rate for class imbalance.

    MLlib's classifier takes a Newton step only when the classes are balanced; a rare class needs a larger step.
    """
    positive_rate = train_df.agg(
        F.sum(col("label") * col("row_weight")) / F.sum("row_weight")
    ).first()[0]
    return _DEFAULT_LEARNING_RATE / max(
        4 * positive_rate * (1 - positive_rate), _DEFAULT_LEARNING_RATE
    )


def _make_placeholder_rows(matrix: DataFrame) -> DataFrame:
    num_features = feature_count(matrix)
    num_classes = matrix.schema["label"].metadata.get("ml_attr", {}).get("num_vals")
    return matrix.sparkSession.range(num_classes or 1, numPartitions=1).select(
        feature_vector(array_repeat(lit(0.0), num_features), num_features),
        label_column("id", num_classes),
        lit(1.0).alias("row_weight"),
    )


def predict(model: Model, matrix: DataFrame, output_col: str = "score") -> DataFrame:
    """Add a regressor's prediction or a classifier's probability of class 1 (null for a single-class model)."""
    is_classifier = model.hasParam("probabilityCol")
    score = (
        get(vector_to_array(col("probability")), 1)
        if is_classifier
        else col("prediction")
    )
    return model.transform(matrix).select(
        *cols(matrix.columns), score.alias(output_col)
    )


def predict_classes(model: Model, matrix: DataFrame) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class."""
    probabilities = vector_to_array(col("probability")).alias("probabilities")
    return model.transform(matrix).select(*cols(matrix.columns), probabilities)

"""Train models on subsets of the data: cross-validation, bagging and per-segment models.

A holdout is a filter condition on a shared training matrix, so no split is ever copied or shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from featureworks.functions.columns import col, cols, total
from featureworks.functions.numbers import flag, safe_divide
from featureworks.models.features import is_labelled, filter_splits
from featureworks.models.learners import fit_concurrently, predict
from featureworks.models.stopping import (
    Patience,
    StoppedFits,
    make_holdout_splits,
    early_stopping_by_group,
)
from featureworks.operators.aggregates import distinct_levels, has_multiple_values
from featureworks.parallel import parallel_map
from featureworks.sources.workspace import cached

_MAX_SEGMENT_MODELS = 1000


def fold_holdouts(num_folds: int) -> list[Column]:
    return [F.col("fold") == fold for fold in range(num_folds)]


def held_out(matrix: DataFrame, holdout: Column) -> DataFrame:
    return matrix.where(is_labelled() & holdout)


def model_auc(model: Model, df: DataFrame) -> float | None:
    """Return the model's exact AUC on labelled rows, or ``None`` if either class is missing."""
    if not df.agg(has_multiple_values("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        predict(model, df)
    )


def model_rmse(model: Model, df: DataFrame) -> float | None:
    return None if df.isEmpty() else RegressionEvaluator().evaluate(model.transform(df))


def holdout_aucs(
    models: Sequence[Model], matrix: DataFrame, holdouts: Sequence[Column]
) -> list[float | None]:
    return parallel_map(
        lambda i: model_auc(models[i], held_out(matrix, holdouts[i])),
        range(len(models)),
    )


def fit_per_holdout(
    estimator: Estimator, matrix: DataFrame, holdouts: Sequence[Column]
) -> list[Model]:
    """Fit one model per holdout on the labelled rows outside that holdout."""
    return fit_concurrently(
        [(estimator, matrix.where(~holdout)) for holdout in holdouts]
    )


def fit_stopping_on(
    estimator: Estimator,
    matrix: DataFrame,
    holdouts: Sequence[Column],
    patience: Patience = Patience(),
) -> list[StoppedFits]:
    """Fit boosted trees as in ``fit_per_holdout``, with each model stopping early on its own holdout."""
    with cached(matrix):
        return early_stopping_by_group(
            estimator,
            [[split] for split in make_holdout_splits(matrix, holdouts)],
            patience,
        )


def predict_out_of_fold(
    models: Sequence[Model | None],
    matrix: DataFrame,
    holdouts: Sequence[Column],
    output_col: str = "score",
    features: Sequence[Column] = (),
) -> DataFrame:
    """Add the mean prediction of the ``n_models`` models that did not train on a row; null if there are none.

    With folds, labelled rows get their out-of-fold prediction and unlabelled rows get the mean of all models. This
    takes one scan and no shuffle, and each model is evaluated only on the rows it contributes to. Each model may have
    its own ``features``. If a model is ``None``, the rows it would contribute to get a null prediction.
    """
    oof_masks = [~is_labelled() | holdout for holdout in holdouts]
    df = matrix
    for i, model in enumerate(models):
        df = df.withColumn("features", features[i]) if features else df
        score_col = f"_model{i}"
        df = (
            df.withColumn(score_col, lit(None).cast("double"))
            if model is None
            else predict(model, df, score_col)
        )
    score_sum = total(
        when(mask, F.col(f"_model{i}")).otherwise(0.0)
        for i, mask in enumerate(oof_masks)
    )
    n_models = total(map(flag, oof_masks))
    return df.select(
        *cols(matrix.columns),
        n_models.alias("n_models"),
        safe_divide(score_sum, n_models).alias(output_col),
    )


def validate_and_refit(
    estimator: Estimator, matrix: DataFrame, output_col: str = "score"
) -> tuple[DataFrame, Model]:
    """Score ``train`` and ``valid`` rows with a model fitted on ``train``, and ``test`` rows with one fitted on both.

    Returns the scored rows and the refitted model.
    """
    validation_model, final_model = fit_concurrently(
        [(estimator, filter_splits(matrix, "train")), (estimator, matrix)]
    )
    train_valid_df = predict(
        validation_model, filter_splits(matrix, "train", "valid"), output_col
    )
    return (
        train_valid_df.unionByName(
            predict(final_model, filter_splits(matrix, "test"), output_col)
        ),
        final_model,
    )


def fit_predict_per_segment(
    df: DataFrame, segment_col: str, fit_predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a distributed fit and prediction for each of a few large segments, and union the results.

    For many segments, use ``segments.SegmentLines`` or ``map_series``.
    """
    values = distinct_levels(df, segment_col, _MAX_SEGMENT_MODELS)
    segment_dfs = [df.where(col(segment_col) == value) for value in values] or [
        df.where(lit(False))
    ]
    return reduce(DataFrame.unionByName, parallel_map(fit_predict, segment_dfs))

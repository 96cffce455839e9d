"""Stacking: a meta-model trained on the out-of-fold scores of several base models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from featureworks.functions.columns import cols
from featureworks.models.features import feature_vector
from featureworks.models.validation import fit_per_holdout, predict_out_of_fold
from featureworks.parallel import parallel_map
from featureworks.sources.workspace import checkpoint


def build_stacking_matrix(
    estimators: Mapping[str, Estimator], matrix: DataFrame, folds: Sequence[Column]
) -> DataFrame:
    """Add an out-of-fold score column per base estimator and replace ``features`` with those scores.

    Missing scores, such as those of a model trained on a single class, are filled with a neutral 0.5.
    """
    base_models = parallel_map(
        lambda estimator: fit_per_holdout(estimator, matrix, folds),
        estimators.values(),
        len(folds),
    )
    for name, fold_models in zip(estimators, base_models):
        matrix = (
            predict_out_of_fold(fold_models, matrix, folds, name)
            .drop("n_models")
            .fillna(0.5, name)
        )
    return checkpoint(
        matrix.drop("features").select(
            "*", feature_vector(array(*cols(estimators)), len(estimators))
        )
    )

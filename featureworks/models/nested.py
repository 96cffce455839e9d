"""Cross-validation in which target encodings are refitted inside every fold.

Out-of-fold encodings alone still leak: the training rows of a fold's model are encoded with that fold's labels. Here
the held-out fold is excluded from the encodings, so a fold's labels cannot affect its own scores.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from featureworks.functions.columns import ColumnLike, cols
from featureworks.models.features import (
    feature_vector,
    is_labelled,
    build_training_matrix,
)
from featureworks.models.validation import fold_holdouts, predict_out_of_fold
from featureworks.operators.encoders import NestedTargetEncoder
from featureworks.parallel import parallel_map


def predict_with_nested_encodings(
    df: DataFrame,
    id_cols: Sequence[str],
    encoder: NestedTargetEncoder,
    numeric_cols: Sequence[str],
    label: ColumnLike,
    train_fn: Callable[[DataFrame], Model | None],
    classes: int | None = None,
) -> DataFrame:
    """Return each row's ID columns, ``fold``, ``label`` and ``score``.

    Labelled rows get their out-of-fold score and unlabelled rows get the mean of all models. The features are the
    encodings followed by ``numeric_cols``, which must have no missing values.

    ``train_fn`` receives a training matrix with one fold excluded and may return ``None`` to skip that fold. A fold is
    also skipped if fewer than two other folds have rows, as there is then no data to fit their encodings on. Scores
    that depend on a missing model are null.

    The rows are joined to the encoder's lookup tables once and materialized once; each model's features are a
    projection of the result.
    """
    holdouts = fold_holdouts(len(encoder.counts))
    passthrough_cols = ["fold", *encoder.lookups, *numeric_cols]
    matrix = build_training_matrix(
        encoder.attach(df),
        id_cols,
        lit(None).alias("features"),
        label,
        classes=classes,
        keep=passthrough_cols,
    )

    def build_features(holdout_fold: int) -> Column:
        values = [*encoder.without(holdout_fold).values(), *cols(numeric_cols)]
        return feature_vector(array(*values), len(values))

    def fit_fold_model(holdout_fold: int) -> Model | None:
        if (
            sum(
                count > 0
                for fold, count in enumerate(encoder.counts)
                if fold != holdout_fold
            )
            < 2
        ):
            return None
        train_df = matrix.where(is_labelled() & ~holdouts[holdout_fold])
        return train_fn(
            train_df.select(build_features(holdout_fold), "label", "row_weight")
        )

    folds = range(len(holdouts))
    scored_df = predict_out_of_fold(
        parallel_map(fit_fold_model, folds),
        matrix,
        holdouts,
        features=list(map(build_features, folds)),
    )
    return scored_df.select(*cols(id_cols), "fold", "label", "score")

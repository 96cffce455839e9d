"""Loan default scoring with nested target encoding to prevent leakage in cross-validation."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from featureworks.models.features import is_labelled
from featureworks.models.learners import fit, logistic_regression
from featureworks.models.nested import predict_with_nested_encodings
from featureworks.operators.encoders import NestedTargetEncoder
from featureworks.operators.metrics import roc_auc
from featureworks.operators.sampling import class_counts
from featureworks.plans.loans.inputs import IDS, LABEL, read_loans
from featureworks.sources.outputs import JobOutput

_NUMERIC = ["ltv", "bureau_score", "overdue_accounts", "inquiries"]


def _fit_ridge_logistic(matrix: DataFrame) -> Model | None:
    counts = class_counts(matrix, "label")
    # A penalty of 1/n on the mean loss is equivalent to a penalty of 1 on the summed loss.
    return (
        fit(logistic_regression(penalty=1 / sum(counts), tolerance=1e-12), matrix)
        if all(counts)
        else None
    )


def nested_encoding_default_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    smoothing: float = 5,
) -> DataFrame:
    """Predict default probability with logistic regression, refitting pincode and employee target encodings per fold.

    Labelled loans are assigned to folds by ID modulo ``folds``. Missing numeric values are filled with 0. A score is
    null if a model it depends on has only one class or one fold in its training data.
    """
    out = JobOutput(spark, output_dir)
    fold = when(col(LABEL).isNotNull(), pmod("loan_id", lit(folds)).cast("int"))
    loans = (
        read_loans(spark, input_dir).fillna(0, subset=_NUMERIC).withColumn("fold", fold)
    )
    encoding_cols = {f"{name}_mean": name for name in ["pincode_id", "employee_id"]}
    encoder = NestedTargetEncoder.fit(loans, encoding_cols, LABEL, folds, smoothing)

    scored = out.scores(
        predict_with_nested_encodings(
            loans, IDS, encoder, _NUMERIC, LABEL, _fit_ridge_logistic, classes=2
        )
    )
    out.report(
        "out_of_fold_auc", roc_auc(scored.where(is_labelled()), "label", "score")
    )
    out.csv("predictions", scored.where(~is_labelled()).select(*IDS, "score"))
    return scored.select(*IDS, is_labelled(), "fold", "score")


JOBS = [nested_encoding_default_scores]

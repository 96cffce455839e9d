"""Evaluation metrics and score distributions for the external renewal models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from featureworks.functions.columns import all_not_null, binary_label
from featureworks.functions.numbers import threshold
from featureworks.operators.aggregates import aggregate
from featureworks.operators.metrics import (
    classification_metrics,
    fold_summary,
    log_loss,
    roc_auc,
    roc_curve,
)
from featureworks.operators.profiling import approximate_percentiles, density
from featureworks.plans.policies.inputs import read_scores, valid_score

_MODEL_KEYS = ["model_name"]


def auc_fold_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact AUC per fold, its mean and spread across folds, and the pooled AUC."""
    scores = read_scores(spark, input_dir, "fold", "renewal")
    return fold_summary(
        scores, partial(roc_auc, label="renewal", score="score"), "auc", by=_MODEL_KEYS
    )


def roc_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with a point for every distinct score."""
    return roc_curve(
        read_scores(spark, input_dir, "renewal"), "renewal", "score", by=_MODEL_KEYS
    )


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's confusion counts, rates and log loss for both ``score > 0.5`` and ``score >= 0.5``."""
    scores = read_scores(spark, input_dir, "renewal").where(
        all_not_null([binary_label("renewal"), valid_score()])
    )
    rules = create_map(
        lit("above"),
        threshold("score"),
        lit("at_least"),
        threshold("score", inclusive=True),
    )
    predictions = scores.select("*", explode(rules).alias("cut_rule", "predicted"))
    metrics = classification_metrics("renewal", "predicted") | {
        "log_loss": log_loss("renewal", "score")
    }
    return aggregate(predictions, [*_MODEL_KEYS, "cut_rule"], metrics)


def score_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's smoothed score density at 101 evenly spaced points from 0 to 1."""
    return density(
        read_scores(spark, input_dir),
        "score",
        [step / 100 for step in range(101)],
        by=_MODEL_KEYS,
    )


def approximate_score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate every fifth percentile of each model's scores using a quantile sketch."""
    return approximate_percentiles(
        read_scores(spark, input_dir), "score", range(5, 100, 5), by=_MODEL_KEYS
    )


JOBS = [
    auc_fold_summary,
    roc_curves,
    classification_report,
    score_density,
    approximate_score_quantiles,
]

"""Per-policy agent incentives and their revenue impact."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.functions.columns import all_not_null
from featureworks.functions.incentives import (
    IncentiveCurve,
    expected_net,
    revenue_impact,
    tiered_incentive,
)
from featureworks.operators.aggregates import aggregate
from featureworks.plans.policies.inputs import IDS, read_scores, valid_score

_INCENTIVE_COLUMNS = ["score", "premium", "incentive", "uplift"]


def _with_incentives(spark: SparkSession, input_dir: str) -> DataFrame:
    curve = IncentiveCurve()
    scores = read_scores(spark, input_dir, "premium").where(
        all_not_null([valid_score(), "premium"])
    )
    incentives = scores.withColumn(
        "incentive", curve.best_incentive("score", "premium")
    )
    return incentives.withColumn("uplift", curve.uplift("incentive"))


def best_incentives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the profit-maximising incentive per policy and model, alongside a tiered baseline."""
    return _with_incentives(spark, input_dir).select(
        *IDS,
        "model_name",
        "incentive",
        "uplift",
        expected_net(*_INCENTIVE_COLUMNS).alias("expected_net"),
        tiered_incentive("score").alias("tiered_incentive"),
    )


def incentive_revenue_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's expected revenue without incentives and with optimal incentives, net of their cost."""
    return aggregate(
        _with_incentives(spark, input_dir),
        ["model_name"],
        revenue_impact(*_INCENTIVE_COLUMNS),
    )


JOBS = [best_incentives, incentive_revenue_impact]

"""Readers for renewal scores from external models."""

from pyspark.sql import Column, DataFrame, SparkSession

from featureworks.functions.columns import null_outside_range
from featureworks.operators.missing import nullify
from featureworks.sources.tables import read_table

IDS = ["policy_id"]


def read_raw_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all scores, replacing non-finite numbers with null. May contain duplicate rows per policy and model."""
    return nullify(read_table(spark, input_dir, "policy_scores"))


def read_scores(spark: SparkSession, input_dir: str, *extra_cols: str) -> DataFrame:
    """Read the score and ``extra_cols`` for each policy and model, dropping duplicate rows."""
    return (
        read_raw_scores(spark, input_dir)
        .select(*IDS, "model_name", "score", *extra_cols)
        .distinct()
    )


def valid_score() -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    return null_outside_range("score", 0, 1)

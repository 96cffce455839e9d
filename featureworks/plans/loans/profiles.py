"""Exploratory data profiling of the loans table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureworks.operators.aggregates import aggregate, trend_line
from featureworks.operators.profiling import (
    column_correlations,
    describe,
    profile_columns,
)
from featureworks.plans.loans.inputs import (
    LABEL,
    MEASURES,
    applicant_age,
    read_labelled_loans,
)
from featureworks.sources.tables import read_table


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each column's missing values, cardinality and role for training, test and all loans."""
    splits = {
        "train": col(LABEL).isNotNull(),
        "test": col(LABEL).isNull(),
        "all": lit(True),
    }
    return profile_columns(read_table(spark, input_dir, "loans"), splits)


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric measure."""
    return describe(read_table(spark, input_dir, "loans"), MEASURES)


def correlated_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measures, flagging columns highly correlated with an earlier one."""
    return column_correlations(read_table(spark, input_dir, "loans"), MEASURES)


def default_trend_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a trend line for each numeric measure against applicant age, grouped by default status."""
    loans = read_labelled_loans(spark, input_dir).withColumn("age", applicant_age())
    unpivoted = loans.unpivot([LABEL, "age"], MEASURES, "column_name", "value")
    return aggregate(unpivoted, ["column_name", LABEL], trend_line("age", "value"))


JOBS = [column_profile, numeric_summary, correlated_columns, default_trend_lines]

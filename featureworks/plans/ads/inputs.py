"""Input readers and lookup tables shared by the ad jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from featureworks.functions.columns import binary_label
from featureworks.functions.tokens import token_count
from featureworks.operators.aggregates import (
    group_lookup,
    global_aggregate,
    value_shares,
)
from featureworks.operators.joins import Lookup
from featureworks.sources.tables import read_table

IDS = ["session_id"]
CATEGORY_CODES = [
    "product_category_1",
    "product_category_2",
    "user_group_id",
    "age_level",
    "user_depth",
    "city_development_index",
    "var_1",
]
CLICK_MEANS = {
    "user_mean": "user_id",
    "product_mean": "product",
    "campaign_mean": "campaign_id",
}
TOPIC_SEPARATOR = ":"


def read_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the impressions and add the ``click`` label, which is null for the rows to be predicted."""
    return read_table(spark, input_dir, "ad_impressions").withColumn(
        "click", binary_label("is_click")
    )


def read_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the user log rows with a non-null ``user_action``."""
    return read_table(spark, input_dir, "user_logs").where(
        col("user_action").isNotNull()
    )


def product_interest(actions: DataFrame) -> Lookup:
    """Build a lookup of each product's ``popularity`` (share of all actions) and interest and view percentages."""
    share_aggs = value_shares(
        "user_action", {"interest_pct": "interest", "view_pct": "view"}, scale=100
    )
    product_stats = group_lookup(
        actions, ["product"], {"actions": count("*"), **share_aggs}
    ).table
    popularity = col("actions") / global_aggregate(product_stats, F.sum("actions"))
    return Lookup(
        product_stats.select("product", popularity.alias("popularity"), *share_aggs),
        ["product"],
    )


def campaign_lengths(spark: SparkSession, input_dir: str, *attributes: str) -> Lookup:
    """Build a lookup of body and subject token counts, computed once per campaign, plus the given attributes."""
    campaigns = read_table(spark, input_dir, "campaigns").select(
        "campaign_id",
        *attributes,
        token_count("email_body").alias("body_tokens"),
        token_count("subject").alias("subject_tokens"),
    )
    return Lookup(campaigns, ["campaign_id"])

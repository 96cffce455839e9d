"""Streaming jobs that compute product and user statistics from the action log.

Each micro-batch is aggregated to counts that can be merged into the stored state in any order. No watermark is
needed, so late rows are never dropped, and hot user or product keys are pre-aggregated before any shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, to_date, when

from featureworks.functions.columns import comparison_key
from featureworks.operators.aggregates import aggregate, add_group_aggregates
from featureworks.sources.batch_table import (
    BatchTable,
    hash_partition_expr,
    week_partition_expr,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import Scratch, materialize
from featureworks.streaming.arrivals import process_new_files

_PRODUCT_DAYS_SCHEMA = (
    "product string, log_day date, n_actions bigint, n_interest bigint"
)
_USER_PRODUCTS_SCHEMA = """
    user_id bigint, product string, n_visits bigint, n_interest bigint,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""
_USERS_SCHEMA = """
    user_id bigint, n_visits bigint, n_interest bigint, n_products bigint, top_product string,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""


def stream_product_interest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's daily action count, interest rate and share of the day's actions."""
    output = JobOutput(spark, output_dir)
    keys = ["product", "log_day"]
    state_table = BatchTable(
        spark,
        output.state("product_days"),
        _PRODUCT_DAYS_SCHEMA,
        keys,
        partition=week_partition_expr("log_day"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions_df = batch_df.dropna(subset=["product", "user_action"]).withColumn(
            "log_day", to_date("date_time")
        )
        aggs = {
            "n_actions": count("*"),
            "n_interest": count_if(col("user_action") == "interest"),
        }
        state_table.accumulate(
            batch_id,
            aggregate(actions_df, keys, aggs),
            {name: F.sum(name) for name in aggs},
        )

    process_new_files(input_dir, "user_logs", output, upsert_batch)
    daily_df = add_group_aggregates(
        materialize(state_table.read()),
        ["log_day"],
        {"day_actions": F.sum("n_actions")},
    )
    rate_exprs = {
        "interest_pct": 100 * col("n_interest") / col("n_actions"),
        "popularity": col("n_actions") / col("day_actions"),
    }
    return daily_df.withColumns(rate_exprs).drop("day_actions")


def stream_user_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 8
) -> DataFrame:
    """Incrementally update each user's visit count, distinct product count, top product, and first and last activity.

    State has one row per user and product, so a user's history never has to fit in a single record. After each
    micro-batch, the affected users are re-aggregated from only the partitions that contain them.
    """
    output = JobOutput(spark, output_dir)
    batch_aggs = {
        "n_visits": count("*"),
        "n_interest": count_if(col("user_action") == "interest"),
        "first_seen": F.min("date_time"),
        "last_seen": F.max("date_time"),
    }
    merge_aggs = {
        "n_visits": F.sum("n_visits"),
        "n_interest": F.sum("n_interest"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    sort_key = when(
        col("product").isNotNull(), comparison_key([-col("n_visits"), "product"])
    )
    product_aggs = {
        "n_products": count("product"),
        "top_product": min_by("product", sort_key),
    }
    keys = ["user_id", "product"]
    partition = hash_partition_expr("user_id", partitions)
    visits_table = BatchTable(
        spark,
        output.state("user_products"),
        _USER_PRODUCTS_SCHEMA,
        keys,
        merge_aggs,
        partition,
    )
    users_table = BatchTable(
        spark, output.state("users"), _USERS_SCHEMA, ["user_id"], partition=partition
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            visits_df = scratch.table(
                aggregate(batch_df.dropna(subset="user_id"), keys, batch_aggs)
            )
            visits_table.write(batch_id, visits_df)
            affected_df = visits_table.read(matching=visits_df.select("user_id"))
            users_table.write(
                batch_id, aggregate(affected_df, ["user_id"], merge_aggs | product_aggs)
            )

    process_new_files(input_dir, "user_logs", output, upsert_batch)
    return users_table.read()


JOBS = [stream_product_interest, stream_user_history]

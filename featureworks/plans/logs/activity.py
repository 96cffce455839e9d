"""Product popularity, distinct user counts, recommendations and load forecasts from the activity log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from featureworks.functions.dates import date_parts, hour_start
from featureworks.functions.draws import random_fold
from featureworks.models.features import (
    FeatureSpace,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor, predict
from featureworks.models.stopping import stop_then_refit
from featureworks.models.trees import feature_importance
from featureworks.models.validation import fold_holdouts
from featureworks.operators.aggregates import (
    aggregate,
    group_mode,
    global_aggregate,
    top_rows,
)
from featureworks.operators.encoders import TargetEncoder
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import (
    class_averages,
    class_metrics,
    confusion_counts,
)
from featureworks.operators.positions import slice_rows
from featureworks.operators.profiling import approximate_distinct
from featureworks.operators.recommendations import recommend
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize


def approximate_log_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact row counts and approximate distinct user counts per product, per day and overall."""
    grains = {"product": col("product"), "day": to_date("date_time"), "all": lit("all")}
    profile = approximate_distinct(
        read_table(spark, input_dir, "user_logs"), "user_id", grains
    )
    return profile.withColumnRenamed("estimate", "approx_users")


def recent_row_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the four most frequent products in the latest 20% of events, with their first and last row numbers."""
    events = read_table(spark, input_dir, "user_logs")
    row_count = events.count()
    recent_events = slice_rows(
        events,
        ["date_time", "user_id", "product", "user_action"],
        4 * row_count // 5,
        row_count,
    )
    aggregations = {
        "n_rows": F.sum("n_rows"),
        "first_row_no": F.min("first_row_no"),
        "last_row_no": F.max("last_row_no"),
    }
    product_stats = aggregate(
        recent_events.dropna(subset="product"), ["product"], aggregations
    )
    return top_rows(product_stats, [-col("n_rows"), "product"], k=4)


def product_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend up to ten products to each user with an ad impression.

    Products come from the user's last 40 days of activity, backfilled with two popular products from the last 10 days.
    Both lookback windows end at the latest event in the log.
    """
    out = JobOutput(spark, output_dir)
    events = read_table(spark, input_dir, "user_logs")
    max_timestamp = global_aggregate(events, F.max("date_time"))

    def get_recent_events(days: int) -> DataFrame:
        return events.where(
            col("date_time") > max_timestamp - make_dt_interval(lit(days))
        )

    users = read_table(spark, input_dir, "ad_impressions")
    recommendations = recommend(
        users,
        get_recent_events(40),
        get_recent_events(10),
        "user_id",
        "product",
        k=10,
        backfill=2,
    )
    recommendations = out.table(
        "lists", recommendations.withColumnRenamed("items", "product_list")
    )
    out.csv("recommendations", recommendations.select("user_id", "product_list"))
    return recommendations


def favourite_product_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest users' favourite products against the log's last seven days and return per-product metrics.

    A favourite is the user's most frequent product before the test period, with ties broken by the smallest value.
    Events with no product and users with no favourite are excluded. Averages across products are written as a report.
    """
    out = JobOutput(spark, output_dir)
    events = read_table(spark, input_dir, "user_logs")
    is_train = datediff(global_aggregate(events, F.max("date_time")), "date_time") >= 7
    valid_events = events.dropna(subset=["user_id", "product"])
    favourites = group_mode(
        valid_events.where(is_train), ["user_id"], "product", "favourite"
    )
    predictions = enrich(
        valid_events.where(~is_train).select("user_id", "product"),
        favourites,
        how="inner",
    )
    product_metrics = class_metrics(
        confusion_counts(predictions, "product", "favourite")
    )
    product_metrics = out.table(
        "products", product_metrics.withColumnRenamed("label", "product")
    )
    out.report("averages", aggregate(product_metrics, [], class_averages()))
    return product_metrics


def hourly_load_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict hourly event counts per product for the last seven days, training on the preceding weeks.

    Features are the target-encoded product and the date parts of each hour. The number of boosting rounds is
    selected by five-fold cross-validation.
    """
    out = JobOutput(spark, output_dir)
    events = read_table(spark, input_dir, "user_logs").withColumn(
        "hour_start", hour_start("date_time")
    )
    keys = ["product", "hour_start"]
    is_train = datediff(global_aggregate(events, F.max("date_time")), "hour_start") >= 7
    split_cols = {
        "split": when(is_train, "train").otherwise("test"),
        "fold": when(is_train, random_fold(keys, 5)),
    }
    hourly_counts = materialize(
        aggregate(
            events.dropna(subset="product"), keys, {"actual": count("*")}
        ).withColumns(split_cols)
    )

    train_label = when(col("split") == "train", col("actual"))
    calendar_cols = date_parts("hour_start", ["year", "month", "day", "hour"])
    encoder = TargetEncoder.fit(
        hourly_counts, {"product_mean": "product"}, train_label, folds=5, smoothing=1
    )
    features_df = encoder.transform(hourly_counts).withColumns(calendar_cols)
    feature_space = FeatureSpace.fit(
        filter_splits(features_df, "train"), ["product_mean", *calendar_cols]
    )
    matrix = build_training_matrix(
        features_df,
        keys,
        feature_space.for_trees(),
        train_label,
        keep=["actual", "split", "fold"],
    )

    model, stopping_result = stop_then_refit(
        boosted_regressor(min_leaf_rows=100, bins=128), matrix, fold_holdouts(5)
    )
    out.report("rmse_per_round", stopping_result.record())
    out.report("feature_importance", feature_importance(model, feature_space.names))

    scored = out.scores(predict(model, matrix, "prediction"))
    out.csv("predictions", filter_splits(scored, "test").select(*keys, "prediction"))
    return scored.select(*keys, "actual", "split", "prediction")


JOBS = [
    approximate_log_profile,
    recent_row_popularity,
    product_recommendations,
    favourite_product_backtest,
    hourly_load_prediction,
]

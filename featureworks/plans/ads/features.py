"""Feature engineering, encoding and class weighting jobs for ad impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    hour,
    lit,
    pmod,
    to_date,
    weekday,
    when,
)

from featureworks.functions.categories import multi_hot, one_hot, tag_count
from featureworks.functions.columns import alias_columns
from featureworks.operators.aggregates import (
    distinct_levels,
    group_lookup,
    add_leave_one_out_mean,
)
from featureworks.operators.encoders import (
    TargetEncoder,
    label_decoding,
    label_encoding,
)
from featureworks.operators.joins import Lookup, enrich, semi_join
from featureworks.operators.ordering import first_per_key
from featureworks.operators.profiling import ranked_values
from featureworks.operators.sampling import class_weights
from featureworks.parallel import parallel_map
from featureworks.plans.ads.inputs import (
    CLICK_MEANS,
    TOPIC_SEPARATOR,
    campaign_lengths,
    product_interest,
    read_actions,
    read_impressions,
)
from featureworks.sources.outputs import JobOutput, feature_checkpoint
from featureworks.sources.tables import read_table

# Vocabulary for multi-hot encoding campaign topics.
TOPICS = [
    "travel",
    "dining",
    "cashback",
    "fuel",
    "fashion",
    "health",
    "games",
    "music",
    "home",
]


def ad_log_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute product and user features for each impression from the action log.

    The log is aggregated by product and by user before it is joined to the impressions.
    """
    actions = read_actions(spark, input_dir)
    user_aggs = {
        "user_visits": count("*"),
        "user_products": count_distinct("product"),
        "user_actions": count_distinct("user_action"),
    }
    impressions = read_impressions(spark, input_dir).select(
        "session_id", "user_id", "product"
    )
    enriched_df = enrich(
        impressions,
        group_lookup(actions, ["user_id"], user_aggs),
        product_interest(actions),
    )
    return enriched_df.select(
        "session_id", "popularity", "interest_pct", "view_pct", *user_aggs
    )


def first_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest impression and the impression count for each logged user and known campaign."""
    keys = ["user_id", "campaign_id"]
    impressions = read_impressions(spark, input_dir).select(
        *keys, "session_id", "date_time", "product", "is_click"
    )
    impressions = semi_join(
        impressions, read_table(spark, input_dir, "campaigns"), ["campaign_id"]
    )
    earliest_df = first_per_key(
        impressions, keys, ["date_time", "session_id"], n_impressions=count("*")
    )
    return semi_join(
        earliest_df, read_table(spark, input_dir, "user_logs"), ["user_id"]
    )


def target_encoding_out_of_fold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute smoothed out-of-fold target encodings for user, product, campaign and subcategory."""
    fold = when(col("click").isNotNull(), pmod("session_id", lit(5)).cast("int"))
    impressions = read_impressions(spark, input_dir).withColumn("fold", fold)
    encoding_cols = CLICK_MEANS | {"category_2_mean": "product_category_2"}
    encoder = TargetEncoder.fit(impressions, encoding_cols, "click", folds=5)
    return encoder.transform(impressions).select("session_id", "fold", *encoding_cols)


def class_balance_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weights that correct for class imbalance, along with the overall and daily click rates."""
    labelled_df = (
        read_impressions(spark, input_dir)
        .dropna(subset="click")
        .withColumn("day", to_date("date_time"))
    )
    weighted_df = enrich(
        labelled_df.select("session_id", "is_click", "day"),
        class_weights(labelled_df, "is_click"),
        group_lookup(labelled_df, [], {"click_rate": avg("click")}),
        group_lookup(labelled_df, ["day"], {"day_click_rate": avg("click")}),
    )
    return weighted_df.drop("day")


def category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count, share and rank of each value in the impressions' main categorical columns."""
    categorical_cols = [
        "user_id",
        "product",
        "campaign_id",
        "gender",
        "age_level",
        "product_category_2",
    ]
    return ranked_values(read_impressions(spark, input_dir), categorical_cols)


def campaign_indicator_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the communication type and multi-hot encode the topics of each impression's campaign."""
    campaigns = read_table(spark, input_dir, "campaigns")
    communication_types = distinct_levels(campaigns, "communication_type")
    indicators = {
        "type_flags": array(
            *one_hot("communication_type", communication_types).values()
        ).cast("array<int>"),
        "topic_count": tag_count("topics", TOPIC_SEPARATOR),
        "topic_flags": array(*multi_hot("topics", TOPICS, TOPIC_SEPARATOR).values()),
    }
    defaults = {
        "type_flags": [0] * len(communication_types),
        "topic_flags": [0] * len(TOPICS),
    }
    lookup = Lookup(
        campaigns.select("campaign_id", *alias_columns(indicators)),
        ["campaign_id"],
        defaults,
    )
    return enrich(read_impressions(spark, input_dir), lookup).select(
        "session_id", *indicators
    )


def campaign_feature_checkpoint(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checkpoint text-length, time and user-history features per impression for downstream jobs, and read them back.

    A rerun with the same output directory reuses a complete checkpoint and rebuilds an incomplete one.
    """

    def build_features() -> DataFrame:
        df = add_leave_one_out_mean(
            read_impressions(spark, input_dir), ["user_id"], "click", "user_click_rate"
        )
        lookup = campaign_lengths(spark, input_dir, "communication_type")
        time_features = {
            "day_of_week": weekday("date_time"),
            "hour_of_day": hour("date_time"),
        }
        return enrich(df, lookup).select(
            "session_id",
            *lookup.values,
            *alias_columns(time_features),
            "user_click_rate"
        )

    return feature_checkpoint(
        spark, JobOutput(spark, output_dir).state("features"), build_features
    )


def saved_label_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings on the labelled impressions, then reload them to encode all rows."""
    out = JobOutput(spark, output_dir)
    impressions = read_impressions(spark, input_dir)
    encoding_cols = {
        "user_code": "user_id",
        "product_code": "product",
        "campaign_code": "campaign_id",
        "gender_code": "gender",
    }
    train_df = impressions.dropna(subset="click")
    parallel_map(
        lambda name: label_encoding(train_df, encoding_cols[name], name).save(
            out.path(name)
        ),
        encoding_cols,
    )

    lookups = {name: Lookup.load(spark, out.path(name)) for name in encoding_cols}
    encoded_df = enrich(impressions, *lookups.values()).select(
        "session_id", *encoding_cols
    )
    return enrich(
        encoded_df, label_decoding(lookups["product_code"], "product_decoded")
    )


JOBS = [
    ad_log_features,
    first_impressions,
    target_encoding_out_of_fold,
    class_balance_weights,
    category_counts,
    campaign_indicator_features,
    campaign_feature_checkpoint,
    saved_label_codes,
]

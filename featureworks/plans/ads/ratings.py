"""Click rate prediction for user-campaign pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode

from featureworks.functions.categories import multi_hot, tag_count, tags
from featureworks.functions.draws import random_fold
from featureworks.models.features import FeatureSpace, build_training_matrix
from featureworks.models.learners import boosted_regressor, predict
from featureworks.models.stopping import stop_then_refit
from featureworks.models.trees import feature_importance
from featureworks.models.validation import fold_holdouts
from featureworks.operators.aggregates import (
    aggregate,
    distinct_levels,
    add_leave_one_out_mean,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.plans.ads.inputs import TOPIC_SEPARATOR, read_impressions
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize

_KEYS = ["user_id", "campaign_id"]
_TYPE_COLUMN = "communication_type"


def _build_campaign_features(campaigns: DataFrame) -> Lookup:
    """Build a lookup of each campaign's type, its link, image, section and topic counts, and multi-hot topic flags."""
    topics = distinct_levels(campaigns, explode(tags("topics", TOPIC_SEPARATOR)))
    topic_flags = multi_hot("topics", topics, TOPIC_SEPARATOR)
    # Add an index suffix because topics may differ only in case and column names are case-insensitive.
    flag_cols = [
        flag.alias(f"{name}_{index}")
        for index, (name, flag) in enumerate(topic_flags.items())
    ]
    count_cols = [
        "total_links",
        "no_of_internal_links",
        "no_of_images",
        "no_of_sections",
    ]
    topic_count = tag_count("topics", TOPIC_SEPARATOR).alias("topic_count")
    return Lookup(
        campaigns.select(
            "campaign_id", _TYPE_COLUMN, *count_cols, topic_count, *flag_cols
        ),
        ["campaign_id"],
    )


def user_campaign_rating(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each user's click rate on a campaign from campaign features and their history on other campaigns.

    Five-fold cross-validation selects the number of boosting rounds before the final fit.
    """
    out = JobOutput(spark, output_dir)
    impressions = read_impressions(spark, input_dir).dropna(subset=_KEYS)
    pairs = materialize(
        aggregate(impressions, _KEYS, {"shows": count("*"), "click_rate": avg("click")})
    )
    pairs = add_leave_one_out_mean(
        pairs, ["user_id"], "click_rate", "user_rate", user_shows=avg("shows")
    )
    lookup = _build_campaign_features(read_table(spark, input_dir, "campaigns"))
    df = materialize(enrich(pairs, lookup).withColumn("fold", random_fold(_KEYS, 5)))

    numeric_cols = [
        "shows",
        "user_rate",
        "user_shows",
        *[name for name in lookup.values if name != _TYPE_COLUMN],
    ]
    space = FeatureSpace.fit(
        df.dropna(subset="click_rate"), numeric_cols, [_TYPE_COLUMN]
    )
    keep_cols = ["shows", "click_rate", "user_rate", "user_shows"]
    matrix = build_training_matrix(
        df, _KEYS, space.for_trees(), "click_rate", keep=[*keep_cols, "fold"]
    )
    estimator = boosted_regressor(max_depth=3, min_leaf_rows=50)
    model, stopping_result = stop_then_refit(estimator, matrix, fold_holdouts(5))
    out.report("rmse_per_round", stopping_result.record())
    out.report("feature_importance", feature_importance(model, space.names))

    scored_df = out.scores(predict(model, matrix, "prediction"))
    out.csv(
        "predictions",
        scored_df.where(col("click_rate").isNull()).select(*_KEYS, "prediction"),
    )
    return scored_df.select(*_KEYS, *keep_cols, "prediction")


JOBS = [user_campaign_rating]

"""Streaming jobs that compute click statistics and scores from ad impressions."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from featureworks.functions.columns import binary_label
from featureworks.functions.draws import random_fold
from featureworks.models.features import FeatureSpace, build_training_matrix
from featureworks.models.learners import fit, logistic_regression, predict
from featureworks.operators.aggregates import (
    aggregate,
    distinct_levels,
    global_aggregate,
)
from featureworks.operators.encoders import TargetEncoder
from featureworks.plans.ads.inputs import CLICK_MEANS, IDS, read_impressions
from featureworks.sources.batch_table import BatchTable, hash_partition_expr
from featureworks.sources.outputs import JobOutput, write_once
from featureworks.sources.workspace import Scratch, materialize
from featureworks.streaming.arrivals import process_new_files

_SMOOTHING = 5


def encoding_table_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 4,
) -> DataFrame:
    """Upsert each day of labelled impressions into per-user click statistics, oldest day first.

    A batch is one day of data from the files added since the last run with the same output directory, so late-arriving
    rows for an already merged day are included without double counting. Only counts are stored; the smoothed mean and
    the frequency depend on global totals and are computed on read.
    """
    output = JobOutput(spark, output_dir)
    ddl = "user_id bigint, n_rows bigint, n_clicks bigint, last_day date"
    state_table = BatchTable(
        spark,
        output.state("user_clicks"),
        ddl,
        ["user_id"],
        partition=hash_partition_expr("user_id", partitions),
    )
    batch_aggs = {"n_rows": count("*"), "n_clicks": F.sum("is_click")}
    merge_aggs = {
        "n_rows": F.sum("n_rows"),
        "n_clicks": F.sum("n_clicks"),
        "last_day": F.max("last_day"),
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = batch_df.where(binary_label("is_click").isNotNull())
        with Scratch(spark) as scratch:
            daily_df = scratch.table(
                aggregate(
                    labelled_df,
                    [to_date("date_time").alias("last_day"), "user_id"],
                    batch_aggs,
                )
            )
            for day in distinct_levels(daily_df, "last_day"):
                state_table.accumulate(
                    [batch_id, day.isoformat()],
                    daily_df.where(col("last_day") == day),
                    merge_aggs,
                )

    process_new_files(
        input_dir, "ad_impressions", output, upsert_batch, least_batches=1
    )
    users_df = materialize(state_table.read())
    prior = global_aggregate(users_df, F.sum("n_clicks") / F.sum("n_rows"))
    rate_exprs = {
        "click_mean": (col("n_clicks") + _SMOOTHING * prior)
        / (col("n_rows") + _SMOOTHING),
        "frequency": col("n_rows") / global_aggregate(users_df, F.sum("n_rows")),
    }
    return users_df.dropna(subset="user_id").withColumns(rate_exprs)


def _fit_click_model(impressions_df: DataFrame, path: str) -> None:
    spark = impressions_df.sparkSession
    labelled_df = impressions_df.dropna(subset="click").withColumn(
        "fold", random_fold(IDS, 5)
    )
    TargetEncoder.fit(
        labelled_df, CLICK_MEANS, "click", folds=5, smoothing=_SMOOTHING
    ).save(spark, f"{path}/encoder")
    encoded_df = TargetEncoder.load(spark, f"{path}/encoder").transform(labelled_df)
    encoded_df = materialize(encoded_df.select(*IDS, "click", *CLICK_MEANS))
    feature_space = FeatureSpace.fit(encoded_df, list(CLICK_MEANS))
    feature_space.save(spark, f"{path}/features.json")
    train_df = build_training_matrix(
        encoded_df, IDS, feature_space.standardised(), "click", classes=2
    )
    fit(logistic_regression(penalty=0.001), train_df).save(f"{path}/model")


def stream_impression_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score unlabelled impressions as they arrive, with exactly-once semantics.

    The first run fits and saves the encoders and a logistic regression model; every run scores with these artifacts.
    """
    output = JobOutput(spark, output_dir)
    impressions_df = read_impressions(spark, input_dir)
    model_dir = write_once(
        spark,
        output.state("click_model"),
        lambda path: _fit_click_model(impressions_df, path),
    )
    encoder = TargetEncoder.load(spark, f"{model_dir}/encoder")
    features = FeatureSpace.load(spark, f"{model_dir}/features.json").standardised()
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    ddl = "session_id bigint, user_mean double, product_mean double, campaign_mean double, score double"
    scores_table = BatchTable(spark, output.state("scores"), ddl)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        encoded_df = encoder.transform(
            batch_df.where(binary_label("is_click").isNull()), fold=None
        )
        scores_table.write(
            batch_id, predict(model, encoded_df.select(*IDS, *CLICK_MEANS, features))
        )

    process_new_files(input_dir, "ad_impressions", output, score_batch)
    return scores_table.read()


JOBS = [encoding_table_upsert, stream_impression_scoring]

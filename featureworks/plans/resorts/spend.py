"""Regression models for spend per room night."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.functions.columns import null_outside_range
from featureworks.functions.dates import CALENDAR_PARTS, date_parts
from featureworks.functions.draws import holdout_split
from featureworks.models.features import (
    FeatureSpace,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor, predict
from featureworks.models.linear import least_squares, moments
from featureworks.models.stopping import Patience, early_stopping
from featureworks.models.trees import feature_importance
from featureworks.operators.joins import enrich
from featureworks.plans.resorts.features import category_spend, member_history
from featureworks.plans.resorts.inputs import CODES, IDS, LABEL, read_stays
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize, create_small_dataframe


def _split_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_stays(spark, input_dir).withColumn(
        "split", holdout_split(IDS, LABEL, valid_share=0.15)
    )


def linear_spend_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit OLS (without an intercept) and ridge models of spend, and return their coefficients and RMSE."""
    feature_cols = [
        "roomnights",
        "total_pax",
        "room_type_booked_code",
        "resort_region_code",
    ]
    stats = moments(read_stays(spark, input_dir), [*feature_cols, LABEL])
    ols = least_squares(stats, intercept=False)
    ridge = least_squares(stats, l2=1.0)
    model_results = [
        ("least_squares", ols.coefficients, ols.rmse),
        ("ridge", ridge.coefficients | {"intercept": ridge.intercept}, ridge.rmse),
    ]
    records = [
        {
            "model_name": name,
            "term": term,
            "coefficient": value,
            "rmse": rmse,
            "n": stats.n,
        }
        for name, coefficients, rmse in model_results
        for term, value in coefficients.items()
    ]
    return create_small_dataframe(
        spark,
        records,
        "model_name string, term string, coefficient double, rmse double, n bigint",
    )


def early_stopping_curve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training and validation RMSE per boosting round and save the best model.

    Early stopping triggers after 20 rounds without improvement.
    """
    out = JobOutput(spark, output_dir)
    stays = _split_stays(spark, input_dir).where("labelled")
    feature_space = FeatureSpace.fit(
        filter_splits(stays, "train"), ["abs_roomnights", "total_pax"], CODES
    )
    matrix = build_training_matrix(
        stays, IDS, feature_space.for_trees(), LABEL, keep=["split"]
    )
    train_df = filter_splits(matrix, "train")
    validation_df = filter_splits(matrix, "valid")
    estimator = boosted_regressor(rounds=250, learning_rate=0.08, max_depth=2)
    stopping_result = early_stopping(
        estimator,
        [(train_df, validation_df)],
        Patience(20, min_gain=0, first_block=250),
    )
    out.model("best/model", stopping_result.models[0])
    feature_space.save(spark, out.path("best/features.json"))
    ddl = "round_no int, train_rmse double, valid_rmse double, is_best boolean"
    return create_small_dataframe(
        spark, stopping_result.against_training(train_df, "rmse"), ddl
    )


def resort_spend_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict spend from date, member history and categorical features using boosted trees with early stopping."""
    out = JobOutput(spark, output_dir)
    stays = _split_stays(spark, input_dir)
    calendar_cols = date_parts("checkin", CALENDAR_PARTS, prefix="checkin_")
    features_df = enrich(
        stays, member_history(stays), *category_spend(filter_splits(stays, "train"))
    )
    features_df = features_df.withColumnRenamed("visits", "member_visits")
    features_df = materialize(
        features_df.withColumns(
            {"lead_days": null_outside_range("signed_lead", 0), **calendar_cols}
        )
    )

    output_feature_cols = ["nights_stay", "lead_days", "member_visits"]
    mean_cols = ["mean_nights", "mean_roomnights", "region_spend", "room_type_spend"]
    numeric_cols = [
        *output_feature_cols,
        *calendar_cols,
        *mean_cols,
        "abs_roomnights",
        "total_pax",
    ]
    feature_space = FeatureSpace.fit(
        filter_splits(features_df, "train"), numeric_cols, ["resort_id", *CODES]
    )
    passthrough_cols = ["labelled", *output_feature_cols, "split"]
    matrix = build_training_matrix(
        features_df, IDS, feature_space.for_trees(), LABEL, keep=passthrough_cols
    )
    train_df = filter_splits(matrix, "train")
    validation_df = filter_splits(matrix, "valid")
    stopping_result = early_stopping(
        boosted_regressor(max_depth=3, min_leaf_rows=50), [(train_df, validation_df)]
    )
    out.report("rmse_per_round", stopping_result.against_training(train_df, "rmse"))
    out.report(
        "feature_importance",
        feature_importance(stopping_result.models[0], feature_space.names),
    )

    scored = out.scores(predict(stopping_result.models[0], matrix, "prediction"))
    out.csv("predictions", filter_splits(scored, "test").select(*IDS, "prediction"))
    return scored.select(*IDS, *passthrough_cols, "prediction")


JOBS = [linear_spend_models, early_stopping_curve, resort_spend_prediction]

"""Click prediction models for ad impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, hour, when

from featureworks.functions.draws import (
    holdout_split,
    random_fold,
    early_stopping_holdout,
)
from featureworks.functions.numbers import threshold
from featureworks.models.features import (
    FeatureSpace,
    is_labelled,
    label_column,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import (
    boosted_classifier,
    fit,
    neural_classifier,
    predict,
    random_forest,
)
from featureworks.models.stopping import fit_network
from featureworks.models.trees import feature_importance, importance_by_fold
from featureworks.models.validation import (
    fit_stopping_on,
    holdout_aucs,
    predict_out_of_fold,
)
from featureworks.operators.aggregates import aggregate, group_lookup, value_shares
from featureworks.operators.encoders import TargetEncoder, label_encoding
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import log_loss, roc_auc
from featureworks.operators.missing import fill_constants, fit_fill_values
from featureworks.operators.sampling import (
    class_weights,
    positive_weight,
    shuffle_classes,
    stratified_fold,
    stratified_holdouts,
)
from featureworks.operators.scaling import fit_scales
from featureworks.plans.ads.inputs import (
    CATEGORY_CODES,
    IDS,
    campaign_lengths,
    product_interest,
    read_actions,
    read_impressions,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize


def ad_click_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict click probabilities with eight bagged boosting models on action log features and target encodings.

    Predictions are out-of-fold: each row is scored only by the models that did not train on it.
    """
    out = JobOutput(spark, output_dir)
    df = shuffle_classes(read_impressions(spark, input_dir), IDS, "click")
    df = materialize(df.withColumn("fold", stratified_fold(5)))
    code_cols = ["user_id", "campaign_id", "webpage_id", *CATEGORY_CODES]
    encoding_cols = {f"{name}_mean": name for name in ["product", *code_cols]}
    encoder = TargetEncoder.fit(df, encoding_cols, "click", folds=5)
    lookups = [
        product_interest(read_actions(spark, input_dir)),
        label_encoding(df, "product", "product_code"),
        class_weights(df, "click"),
    ]
    df = materialize(encoder.transform(df, also=lookups))

    # Treat category codes as ordinal features: clicks are so rare that categorical splits would overfit.
    action_cols = ["popularity", "interest_pct"]
    space = FeatureSpace.fit(
        df.dropna(subset="click"),
        [*action_cols, "product_code", *code_cols, *encoding_cols],
    )
    keep_cols = [*action_cols, "class_rank", "class_size"]
    matrix = build_training_matrix(
        df,
        IDS,
        space.for_trees(),
        "click",
        classes=2,
        weight="balanced_weight",
        keep=keep_cols,
    )
    holdouts = stratified_holdouts(8, share=0.2)
    stopping_results = fit_stopping_on(
        boosted_classifier(max_depth=2, min_leaf_rows=300), matrix, holdouts
    )
    models = [result.models[0] for result in stopping_results]
    out.report("stopping", [result.record() for result in stopping_results])
    out.report("holdout_auc", holdout_aucs(models, matrix, holdouts))
    out.report("feature_importance", importance_by_fold(models, space.names))

    scored_df = out.scores(predict_out_of_fold(models, matrix, holdouts))
    out.csv("predictions", scored_df.where(~is_labelled()).select(*IDS, "score"))
    return scored_df.select(*IDS, is_labelled(), *action_cols, "n_models", "score")


def ad_click_forest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict click probabilities with a class-weighted random forest, imputing missing categories with the mode.

    Product, campaign and webpage are target encoded because their cardinality is too high for categorical splits.
    Training uses out-of-fold encodings, while scoring uses encodings computed from all training rows.
    """
    out = JobOutput(spark, output_dir)
    (is_validation,) = stratified_holdouts(1, share=0.2)
    split = when(is_validation, "valid").when(~is_validation, "train").otherwise("test")
    df = shuffle_classes(read_impressions(spark, input_dir), IDS, "click")
    df = materialize(df.withColumns({"hour_of_day": hour("date_time"), "split": split}))

    encoding_cols = {
        f"{name}_mean": name for name in ["product", "campaign_id", "webpage_id"]
    }
    categorical_cols = ["gender", *CATEGORY_CODES]
    df = fill_constants(
        df,
        fit_fill_values(
            filter_splits(df, "train"),
            [*encoding_cols.values(), *categorical_cols],
            "mode",
        ),
    )
    train_df = filter_splits(df, "train").withColumn("fold", random_fold(IDS, 5))
    encoder = TargetEncoder.fit(train_df, encoding_cols, "click", folds=5, smoothing=20)
    train_df = materialize(encoder.transform(train_df))
    space = FeatureSpace.fit(
        train_df, ["hour_of_day", *encoding_cols], categorical_cols
    )
    matrix = build_training_matrix(
        train_df,
        IDS,
        space.for_trees(),
        "click",
        weight=positive_weight("click", 14),
        costly=True,
    )
    model = fit(
        random_forest(trees=30, max_depth=6, min_leaf_rows=200, feature_share=0.3),
        matrix,
    )
    out.report("feature_importance", feature_importance(model, space.names))

    keep_cols = ["hour_of_day", "split"]
    features_df = encoder.transform(df, fold=None).select(
        *IDS, *keep_cols, label_column("click"), space.for_trees()
    )
    scored_df = out.scores(
        predict(model, features_df).withColumn("predicted", threshold("score"))
    )
    out.report(
        "valid_auc", roc_auc(filter_splits(scored_df, "valid"), "label", "score")
    )
    out.report(
        "predicted_positive",
        aggregate(scored_df, ["split"], {"share": avg("predicted")}),
    )
    out.csv("predictions", filter_splits(scored_df, "test").select(*IDS, "score"))
    return scored_df.select(*IDS, is_labelled(), *keep_cols, "score", "predicted")


def campaign_click_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict click probabilities with a small neural network on past user interest, link count and email length."""
    out = JobOutput(spark, output_dir)
    interest_aggs = value_shares("user_action", {"interest": "interest"})
    user_lookup = group_lookup(
        read_actions(spark, input_dir), ["user_id"], interest_aggs
    )
    scaling_cols = {
        "interest_scaled": "interest",
        "links_scaled": "total_links",
        "body_scaled": "body_tokens",
        "subject_scaled": "subject_tokens",
    }
    df = enrich(
        read_impressions(spark, input_dir),
        user_lookup,
        campaign_lengths(spark, input_dir, "total_links"),
    )
    df = materialize(df.select(*IDS, "click", *scaling_cols.values()))
    scalers = fit_scales(df, list(scaling_cols.values()))
    df = df.withColumns(
        {name: scalers[source_col].min_max for name, source_col in scaling_cols.items()}
    )
    df = df.withColumn("split", holdout_split(IDS, "click", valid_share=0.2))

    space = FeatureSpace.fit(filter_splits(df, "train"), list(scaling_cols))
    keep_cols = ["interest_scaled", "links_scaled", "split"]
    matrix = build_training_matrix(
        df, IDS, space.standardised(), "click", classes=2, keep=keep_cols
    )
    model = fit_network(
        neural_classifier(len(scaling_cols), hidden=[4]),
        filter_splits(matrix, "train"),
        early_stopping_holdout(IDS),
    )

    scored_df = out.scores(predict(model, matrix))
    out.report(
        "loss",
        aggregate(
            scored_df.where(is_labelled()),
            ["split"],
            {"log_loss": log_loss("label", "score")},
        ),
    )
    out.csv("predictions", filter_splits(scored_df, "test").select(*IDS, "score"))
    return scored_df.select(*IDS, is_labelled(), *keep_cols, "score")


JOBS = [ad_click_scoring, ad_click_forest, campaign_click_scoring]

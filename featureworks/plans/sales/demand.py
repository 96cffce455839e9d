"""Regression models that predict volume per agency, SKU and month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log, pmod, signum, when

from featureworks.functions.draws import holdout_split, random_holdouts
from featureworks.functions.numbers import (
    from_log_scale,
    log_scale,
    safe_divide,
    relative_drop,
    to_counts,
)
from featureworks.models.features import (
    FeatureSpace,
    is_labelled,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor, fit, random_forest
from featureworks.models.linear import predict_linear_out_of_fold
from featureworks.models.network import fit_neural_regressor
from featureworks.models.search import CrossValidation, grid, random_grid
from featureworks.models.stopping import Patience
from featureworks.models.trees import importance_by_fold
from featureworks.models.validation import (
    validate_and_refit,
    fit_stopping_on,
    fold_holdouts,
    predict_out_of_fold,
)
from featureworks.operators.aggregates import aggregate
from featureworks.operators.encoders import count_encoding
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import regression_metrics
from featureworks.operators.profiling import missing_counts
from featureworks.operators.sampling import assign_folds
from featureworks.plans.sales.features import clean_outlets, with_volume_means
from featureworks.plans.sales.inputs import (
    IDS,
    OUTLET_ATTRIBUTES,
    PRICES,
    price_range,
    read_volumes,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize, create_small_dataframe

_TYPE_COLUMNS = ["item_type", "outlet_type"]


def cross_validated_log_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a log-log regression of volume on price and population.

    Rows are assigned to five folds by month. Unlabelled rows get the mean prediction of the five models.
    """
    volumes = read_volumes(spark, input_dir, "price", "avg_population", "volume")
    log_features = {"log_price": log("price"), "log_population": log("avg_population")}
    fold = when(col("volume") >= 0, pmod("year_month", lit(5)))
    df = materialize(volumes.where("price > 0 AND avg_population > 0"))
    df = df.withColumns(
        {**log_features, "log_volume": log_scale("volume"), "fold": fold}
    )
    df = df.withColumn(
        "log_prediction",
        predict_linear_out_of_fold(df, list(log_features), "log_volume", folds=5),
    )
    return df.select(
        *IDS,
        "fold",
        "log_prediction",
        from_log_scale("log_prediction").alias("prediction"),
    )


def grid_search_trials(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate eight hyperparameter combinations on the same four folds, then refit and save the best model."""
    out = JobOutput(spark, output_dir)
    numeric_cols = [*PRICES, "avg_max_temp", "avg_population"]
    volumes = materialize(
        read_volumes(spark, input_dir, *numeric_cols, *_TYPE_COLUMNS, "volume").dropna(
            subset="volume"
        )
    )
    feature_space = FeatureSpace.fit(volumes, numeric_cols, _TYPE_COLUMNS)
    matrix = build_training_matrix(
        assign_folds(volumes, IDS, 4),
        IDS,
        feature_space.for_trees(),
        "volume",
        keep=["fold"],
    )

    cv = CrossValidation(
        partial(boosted_regressor, learning_rate=0.05), matrix, fold_holdouts(4), "rmse"
    )
    tuning = cv.tune(grid(rounds=[8, 16], max_depth=[4, 5], row_share=[0.7, 0.75]))
    out.model("best/model", fit(tuning.estimator, matrix))
    feature_space.save(spark, out.path("best/features.json"))

    row_count = matrix.count()
    records = [
        {
            **trial.settings,
            "row_pct": round(100 * trial.settings["row_share"]),
            "n": row_count,
            "fold_rmse": trial.results,
            "mean_rmse": trial.mean,
            "is_best": trial is tuning.best,
        }
        for trial in tuning.trials
    ]
    ddl = "rounds int, max_depth int, row_pct int, n bigint, fold_rmse array<double>, mean_rmse double, is_best boolean"
    return create_small_dataframe(spark, records, ddl)


def forest_volume_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare shallow and deep random forests by RMSE mean and standard deviation over three random holdouts."""
    numeric_cols = [*PRICES, "avg_max_temp", "avg_population"]
    volumes = materialize(
        read_volumes(spark, input_dir, *numeric_cols, *_TYPE_COLUMNS, "volume").dropna(
            subset="volume"
        )
    )
    matrix = build_training_matrix(
        volumes,
        IDS,
        FeatureSpace.fit(volumes, numeric_cols, _TYPE_COLUMNS).for_trees(),
        "volume",
    )
    holdouts = random_holdouts(IDS, count=3, share=0.2)
    trials = CrossValidation(
        partial(random_forest, trees=20), matrix, holdouts, "rmse"
    ).run(grid(max_depth=[4, 8]))
    records = [
        {
            **trial.settings,
            "holdout_rmse": trial.results,
            "mean_rmse": trial.mean,
            "std_rmse": trial.deviation,
        }
        for trial in trials
    ]
    return create_small_dataframe(
        spark,
        records,
        "max_depth int, holdout_rmse array<double>, mean_rmse double, std_rmse double",
    )


def price_demand_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict demand from price, discount and categorical features with ten bagged models trained on log volume."""
    out = JobOutput(spark, output_dir)
    discount = relative_drop("price", "net_price")
    derived_cols = {
        "discount": discount,
        "discount_sign": signum(discount),
        "price_range": price_range("price"),
    }
    volumes = read_volumes(
        spark, input_dir, "price", "net_price", *_TYPE_COLUMNS, "outlet_size", "volume"
    )
    volumes = materialize(volumes.withColumns(derived_cols))
    categorical_cols = ["price_range", *_TYPE_COLUMNS, "outlet_size"]
    frequency_cols = {f"{name}_frequency": name for name in categorical_cols}
    lookups = [
        count_encoding(volumes, [column], frequency=name)
        for name, column in frequency_cols.items()
    ]
    df = materialize(enrich(volumes, *lookups))

    numeric_cols = ["price", "net_price", "discount", "discount_sign", *frequency_cols]
    feature_space = FeatureSpace.fit(
        df.where("volume >= 0"), numeric_cols, categorical_cols
    )
    passthrough_cols = ["discount", "price_range"]
    matrix = build_training_matrix(
        df, IDS, feature_space.for_trees(), log_scale("volume"), keep=passthrough_cols
    )
    holdouts = random_holdouts(IDS, count=10, share=0.2)
    fit_results = fit_stopping_on(
        boosted_regressor(), matrix, holdouts, Patience(first_block=48)
    )
    models = [result.models[0] for result in fit_results]
    out.report("stopping", [result.record() for result in fit_results])
    out.report("feature_importance", importance_by_fold(models, feature_space.names))

    scored_df = out.scores(
        predict_out_of_fold(models, matrix, holdouts).withColumn(
            "prediction", from_log_scale("score")
        )
    )
    out.csv("predictions", scored_df.where(~is_labelled()).select(*IDS, "prediction"))
    return scored_df.select(
        *IDS, is_labelled(), *passthrough_cols, "n_models", "prediction"
    )


def outlet_volume_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict volume from cleaned item and outlet attributes with a dense neural network."""
    out = JobOutput(spark, output_dir)
    volumes = materialize(
        read_volumes(
            spark, input_dir, *OUTLET_ATTRIBUTES, "avg_population", "price", "volume"
        )
    )
    out.report("missing_values", missing_counts(volumes))
    df = materialize(
        clean_outlets(volumes).withColumn(
            "split", holdout_split(IDS, "volume", valid_share=0.2)
        )
    )

    numeric_cols = ["weight", "visibility", "avg_population", "price"]
    categorical_cols = ["fat_content", "item_category", "size_filled", *_TYPE_COLUMNS]
    features = FeatureSpace.fit(
        filter_splits(df, "train"), numeric_cols, categorical_cols
    ).standardised()
    passthrough_cols = ["fat_content", "weight", "split"]
    matrix = build_training_matrix(df, IDS, features, "volume", keep=passthrough_cols)
    model, losses = fit_neural_regressor(matrix, holdout=col("split") == "valid")
    out.report("loss_per_pass", losses)

    scored_df = out.scores(matrix.withColumn("prediction", model.prediction))
    out.csv("predictions", filter_splits(scored_df, "test").select(*IDS, "prediction"))
    return scored_df.select(*IDS, is_labelled(), *passthrough_cols, "prediction")


def volume_count_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict integer unit sales with the best of ten random search trials, validated on a holdout and refitted.

    The number of boosting rounds is a tuned hyperparameter. Each candidate is trained on all eight folds without
    early stopping, and candidates that differ only in the number of rounds share a fit.
    """
    out = JobOutput(spark, output_dir)
    ratios = {
        "promotion_share": safe_divide("promotions", "price"),
        "people_per_price": safe_divide("avg_population", "net_price"),
    }
    volumes = read_volumes(
        spark, input_dir, *PRICES, *_TYPE_COLUMNS, "avg_population", "volume"
    )
    volumes = materialize(volumes.withColumns(ratios))
    out.report("missing_values", missing_counts(volumes))
    df = with_volume_means(volumes, ["agency"], folds=8, valid_share=0.15)
    df = materialize(
        enrich(df, count_encoding(volumes, ["item_type"], frequency="type_frequency"))
    )

    derived_cols = [*ratios, "type_frequency"]
    feature_space = FeatureSpace.fit(
        filter_splits(df, "train"),
        [*derived_cols, "agency_mean", "price", "avg_population"],
        _TYPE_COLUMNS,
    )
    matrix = build_training_matrix(
        df,
        IDS,
        feature_space.for_trees(),
        "volume",
        keep=[*derived_cols, "split", "fold"],
    )
    candidates = random_grid(
        10, learning_rate=[0.15, 0.3], max_depth=[3, 4], rounds=[10, 20, 30, 40]
    )
    tuning = CrossValidation(
        boosted_regressor, filter_splits(matrix, "train"), fold_holdouts(8), "rmse"
    ).tune(candidates)
    out.report("tuning", tuning.record())

    scored_df, _ = validate_and_refit(tuning.estimator, matrix, "raw_prediction")
    scored_df = out.scores(scored_df.withColumn("units", to_counts("raw_prediction")))
    out.report(
        "valid_error",
        aggregate(
            filter_splits(scored_df, "valid"),
            [],
            regression_metrics("label", "raw_prediction"),
        ),
    )
    out.csv("predictions", filter_splits(scored_df, "test").select(*IDS, "units"))
    return scored_df.select(*IDS, *derived_cols, "split", "raw_prediction", "units")


JOBS = [
    cross_validated_log_model,
    grid_search_trials,
    forest_volume_trials,
    price_demand_prediction,
    outlet_volume_prediction,
    volume_count_prediction,
]

"""Covariate estimates and volume forecasts for the month following the latest month in the data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from featureworks.functions.columns import alias_columns
from featureworks.functions.dates import next_period, period_month, period_year
from featureworks.functions.numbers import clip, flag
from featureworks.models.features import (
    FeatureSpace,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor
from featureworks.models.search import CrossValidation, grid
from featureworks.models.stopping import Patience
from featureworks.models.trees import feature_importance
from featureworks.models.validation import validate_and_refit, fold_holdouts
from featureworks.operators.aggregates import aggregate, group_lookup
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import regression_metrics
from featureworks.plans.sales.features import fill_zero_prices, with_volume_means
from featureworks.plans.sales.inputs import IDS, AGENCY_SKU_KEYS, PRICES, read_volumes
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize


def _get_next_month(volumes: DataFrame) -> Column:
    return lit(volumes.agg(next_period(F.max("year_month"))).first()[0]).cast("int")


def next_month_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate next month's covariates per agency and SKU from the same calendar month in prior years."""
    volumes = materialize(
        read_volumes(spark, input_dir, *PRICES, "avg_max_temp", "avg_population")
    )
    target_period = _get_next_month(volumes)
    is_same_month = period_month("year_month") == period_month(target_period)
    price_aggs = {
        "months_seen": count_if(is_same_month),
        "max_price": F.max(when(is_same_month, col("price"))),
        "mean_net_price": avg(when(is_same_month, col("net_price"))),
        "mean_promotions": avg(when(is_same_month, col("promotions"))),
    }
    monthly_aggs = {
        "temp": avg(when(is_same_month, col("avg_max_temp"))),
        "people": F.max("avg_population"),
    }
    monthly_df = aggregate(volumes, ["agency", "year_month"], monthly_aggs)
    agency_lookup = group_lookup(
        monthly_df,
        ["agency"],
        {"mean_temp": avg("temp"), "population": F.max("people")},
    )
    return enrich(
        aggregate(volumes, AGENCY_SKU_KEYS, price_aggs), agency_lookup
    ).select(
        *AGENCY_SKU_KEYS,
        period_year(target_period).alias("target_year"),
        period_month(target_period).alias("target_month"),
        *price_aggs,
        *agency_lookup.values,
        flag(period_month(target_period) == 1).alias("new_year"),
    )


def _build_forecast_rows(volumes: DataFrame) -> DataFrame:
    """Build next month's row per agency and SKU, averaging each feature over that calendar month in prior years."""
    target_period = _get_next_month(volumes)
    same_month_df = volumes.where(
        period_month("year_month") == period_month(target_period)
    )
    feature_groups = [
        (["agency"], ["avg_max_temp", "avg_population"]),
        (["sku"], PRICES),
        ([], ["industry_volume"]),
    ]
    lookups = [
        group_lookup(same_month_df, keys, {name: avg(name) for name in names})
        for keys, names in feature_groups
    ]
    return enrich(volumes.select(*AGENCY_SKU_KEYS).distinct(), *lookups).withColumn(
        "year_month", target_period
    )


def monthly_volume_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next month's volume per agency and SKU with tuned gradient-boosted trees."""
    out = JobOutput(spark, output_dir)
    feature_cols = [*PRICES, "avg_max_temp", "avg_population", "industry_volume"]
    volumes = materialize(read_volumes(spark, input_dir, *feature_cols, "volume"))
    history_df = fill_zero_prices(volumes).dropna(subset="volume")
    df = history_df.unionByName(
        materialize(_build_forecast_rows(volumes)), allowMissingColumns=True
    )
    df = materialize(with_volume_means(df, AGENCY_SKU_KEYS, folds=4, valid_share=0.25))

    feature_space = FeatureSpace.fit(
        filter_splits(df, "train"), ["agency_mean", "sku_mean", *feature_cols]
    )
    matrix = build_training_matrix(
        df,
        IDS,
        feature_space.for_trees(),
        "volume",
        keep=["avg_max_temp", "price", "split", "fold"],
    )
    learner = partial(boosted_regressor, bins=64)
    cv = CrossValidation(
        learner,
        filter_splits(matrix, "train"),
        fold_holdouts(4),
        "rmse",
        Patience(first_block=32),
    )
    tuning = cv.tune(grid(max_depth=[4, 5]))
    out.report("tuning", tuning.record())

    scored_df, model = validate_and_refit(tuning.estimator, matrix)
    out.report(
        "holdout_error",
        aggregate(
            filter_splits(scored_df, "valid"), [], regression_metrics("label", "score")
        ),
    )
    out.report("feature_importance", feature_importance(model, feature_space.names))
    output_cols = {
        "temp_estimate": "avg_max_temp",
        "price_estimate": "price",
        "forecast": clip("score", 0.0),
    }
    forecast = out.table(
        "forecast",
        filter_splits(scored_df, "test").select(*IDS, *alias_columns(output_cols)),
    )
    out.csv("predictions", forecast.select(*AGENCY_SKU_KEYS, "forecast"))
    return forecast


JOBS = [next_month_covariates, monthly_volume_forecast]

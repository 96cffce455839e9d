"""Forecast daily case totals for each business segment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    lit,
    raise_error,
    when,
)

from featureworks.functions.columns import finite
from featureworks.models.calendar import calendar_matrix, predict_days
from featureworks.models.learners import boosted_regressor, fit
from featureworks.models.search import CrossValidation, grid
from featureworks.models.stopping import Patience
from featureworks.models.validation import fit_predict_per_segment
from featureworks.operators.aggregates import (
    aggregate,
    add_group_aggregates,
    group_lookup,
)
from featureworks.operators.forecasting import (
    Override,
    apply_overrides,
    seasonal_forecast,
)
from featureworks.operators.joins import enrich, union_splits
from featureworks.operators.metrics import percentage_error
from featureworks.operators.series import daily_totals, future_days, spline_gaps
from featureworks.parallel import parallel_map
from featureworks.plans.cases.inputs import (
    horizon,
    in_segment_1,
    is_recent,
    national_day_effect,
    planning_overrides,
    read_reports,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize

_KEYS = ["segment"]
_SEGMENT_DAY_KEYS = ["segment", "ds"]


def _forecast_seasonal(
    history_df: DataFrame, future_df: DataFrame, overrides: list[Override]
) -> DataFrame:
    interpolated_df = spline_gaps(history_df, _KEYS, {"y": 2}).dropna(subset="y")
    filled_df = history_df.unionByName(
        interpolated_df.drop("n_known"), allowMissingColumns=True
    )
    horizon_days = datediff("last_day", "ds") + horizon()
    forecast_df = seasonal_forecast(
        filled_df, _KEYS, horizon_days, effects=national_day_effect()
    )
    segment_window = Window.partitionBy(*_KEYS)
    forecast_df = forecast_df.withColumns(
        {
            "history_sum": F.sum("y").over(segment_window),
            "history_days": count("y").over(segment_window),
        }
    )
    return apply_overrides(
        forecast_df.join(future_df, _SEGMENT_DAY_KEYS), _KEYS, "yhat", overrides
    ).select(*_SEGMENT_DAY_KEYS, "yhat")


def _forecast_with_tuned_trees(days: DataFrame) -> DataFrame:
    feature_matrix = calendar_matrix(days, _KEYS)
    estimator_factory = partial(boosted_regressor, min_leaf_rows=3)
    tuning_result = CrossValidation(
        estimator_factory, feature_matrix, [is_recent()], "rmse", Patience()
    ).tune(grid(max_depth=[3, 4]))
    model = fit(tuning_result.estimator, feature_matrix)
    return predict_days(model, feature_matrix.where(col("y").isNull()), "yhat").select(
        *_SEGMENT_DAY_KEYS, "yhat"
    )


def _forecast(totals_df: DataFrame, overrides: list[Override]) -> DataFrame:
    """Forecast each segment's daily totals after ``last_day`` using history up to and including that date.

    Segments with no such history are forecast as 0. Any other missing or non-finite prediction fails the job.
    """
    history_df = totals_df.where(col("ds") <= col("last_day"))
    future_df = future_days(
        totals_df.select("segment", "last_day").distinct(), horizon()
    ).drop("last_day")
    series_df = history_df.unionByName(future_df, allowMissingColumns=True).select(
        *_SEGMENT_DAY_KEYS, "y"
    )
    tree_forecast_df = fit_predict_per_segment(
        series_df.where(~in_segment_1()), "segment", _forecast_with_tuned_trees
    )
    seasonal_forecast_df = _forecast_seasonal(
        history_df.where(in_segment_1()), future_df, overrides
    )
    forecast_df = future_df.join(
        seasonal_forecast_df.unionByName(tree_forecast_df), _SEGMENT_DAY_KEYS, "left"
    )
    forecast_df = enrich(
        forecast_df, group_lookup(history_df, _KEYS, {"known_days": count("*")})
    )
    missing_forecast_error = raise_error(
        concat_ws(" ", lit("no forecast for segment"), "segment", lit("on"), "ds")
    )
    fallback = when(col("known_days").isNull(), 0.0).otherwise(missing_forecast_error)
    return forecast_df.select(
        *_SEGMENT_DAY_KEYS, coalesce(finite("yhat"), fallback).alias("prediction")
    )


def daily_case_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each segment's daily total and backtest the same models on its most recent reported days.

    Segment 1 uses a seasonal model with planning overrides; every other segment uses its own tuned
    gradient-boosted trees on calendar features. The backtest excludes its holdout period from tuning and training.
    """
    output = JobOutput(spark, output_dir)
    totals_df = materialize(
        daily_totals(
            read_reports(spark, input_dir), _KEYS, "application_date", "case_count"
        )
    )
    totals_df = materialize(
        add_group_aggregates(totals_df, _KEYS, {"last_day": F.max("ds")})
    )
    args_by_kind = {
        "backtest": (
            totals_df.withColumn("last_day", date_sub("last_day", horizon())),
            [],
        ),
        "forecast": (totals_df, planning_overrides()),
    }
    prediction_dfs = parallel_map(lambda args: _forecast(*args), args_by_kind.values())
    result_df = union_splits(dict(zip(args_by_kind, prediction_dfs)), tag="kind").join(
        totals_df, _SEGMENT_DAY_KEYS, "left"
    )
    result_df = output.table(
        "forecast",
        result_df.select(
            *_SEGMENT_DAY_KEYS, "kind", col("y").alias("actual"), "prediction"
        ),
    )

    backtest_df, forecast_df = (
        result_df.where(col("kind") == kind) for kind in args_by_kind
    )
    output.report(
        "backtest",
        aggregate(backtest_df, _KEYS, percentage_error("actual", "prediction")),
    )
    output.csv(
        "predictions",
        forecast_df.select(*_SEGMENT_DAY_KEYS, "prediction"),
        order_by=_SEGMENT_DAY_KEYS,
    )
    return result_df


JOBS = [daily_case_forecast]

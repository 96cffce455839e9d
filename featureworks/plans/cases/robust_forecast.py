"""Outlier-robust forecast of daily totals per segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from featureworks.functions.columns import finite
from featureworks.functions.dates import (
    BOUNDARY_FLAGS,
    CALENDAR_PARTS,
    cyclic_date_parts,
    date_parts,
)
from featureworks.functions.draws import holdout_split
from featureworks.models.features import (
    feature_vector,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor, fit, predict
from featureworks.models.trees import feature_importance
from featureworks.operators.aggregates import aggregate
from featureworks.operators.metrics import percentage_error
from featureworks.operators.series import daily_totals, future_days
from featureworks.plans.cases.inputs import horizon, read_reports
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize

_SEGMENT_DAY_KEYS = ["segment", "ds"]


def robust_case_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rounds: int = 150,
    max_depth: int = 10
) -> DataFrame:
    """Forecast daily totals for all segments with a single model trained on calendar features with Huber loss.

    The model is validated on a random holdout of days. Each boosting round treats the 20% of days with the largest
    residuals as outliers.
    """
    out = JobOutput(spark, output_dir)
    history = materialize(
        daily_totals(
            read_reports(spark, input_dir),
            ["segment"],
            "application_date",
            "case_count",
        )
    )
    future_df = future_days(
        aggregate(history, ["segment"], {"last_day": F.max("ds")}), horizon()
    ).select(*_SEGMENT_DAY_KEYS)
    daily_df = history.unionByName(
        future_df, allowMissingColumns=True
    ).withColumnRenamed("y", "actual")
    daily_df = daily_df.withColumn(
        "split", holdout_split(_SEGMENT_DAY_KEYS, "actual", valid_share=0.2)
    )

    date_features = date_parts(
        "ds", [*CALENDAR_PARTS, *BOUNDARY_FLAGS, "days_left_in_month", "elapsed"]
    )
    features = {"segment": col("segment"), **date_features, **cyclic_date_parts("ds")}
    vector = feature_vector(array(*features.values()), len(features))
    matrix = build_training_matrix(
        daily_df, _SEGMENT_DAY_KEYS, vector, finite("actual"), keep=["split", "actual"]
    )
    params = {
        "rounds": rounds,
        "max_depth": max_depth,
        "min_leaf_rows": 3,
        "row_share": 0.9,
        "feature_share": 0.8,
    }
    model = fit(
        boosted_regressor("huber", learning_rate=0.1, huber_quantile=0.8, **params),
        filter_splits(matrix, "train"),
    )
    out.report("feature_importance", feature_importance(model, list(features)))

    scored_df = out.scores(predict(model, matrix, "prediction"))
    errors = aggregate(
        filter_splits(scored_df, "train", "valid"),
        ["split"],
        percentage_error("actual", "prediction"),
    )
    out.report("percentage_error", errors)
    out.csv(
        "predictions",
        filter_splits(scored_df, "test").select(*_SEGMENT_DAY_KEYS, "prediction"),
        order_by=_SEGMENT_DAY_KEYS,
    )
    return scored_df.select(*_SEGMENT_DAY_KEYS, "split", "actual", "prediction")


JOBS = [robust_case_forecast]

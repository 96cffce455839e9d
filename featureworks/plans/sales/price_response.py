"""Models of volume response to price, promotions and weather per agency and SKU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from featureworks.functions.numbers import from_log_scale, log_scale
from featureworks.models.segments import SegmentLines
from featureworks.plans.sales.inputs import IDS, AGENCY_SKU_KEYS, PRICES, read_volumes
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize


def price_response_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    l2: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of log volume per agency and SKU, save one coefficient table, and predict from it.

    A month is valid only if price is positive and net price, promotions and temperature are non-null. ``n`` is the
    number of valid months with non-negative volume in a series. A series with none gets no model or predictions.
    """
    out = JobOutput(spark, output_dir)
    feature_cols = [*PRICES, "avg_max_temp"]
    volumes = read_volumes(spark, input_dir, *feature_cols, "volume")
    volumes = materialize(
        volumes.withColumn("price", when(col("price") > 0, col("price")))
    )
    SegmentLines.fit(
        volumes, AGENCY_SKU_KEYS, feature_cols, log_scale("volume"), l2
    ).save(out.path("coefficients"))

    log_predictions = SegmentLines.load(spark, out.path("coefficients")).predict(
        volumes, "log_volume"
    )
    prediction = from_log_scale("log_volume").alias("prediction")
    scored_df = out.table(
        "scores", log_predictions.select(*IDS, "volume", "n", prediction)
    )
    out.csv(
        "predictions",
        scored_df.where(col("volume").isNull()).select(*IDS, "prediction"),
    )
    return scored_df.drop("volume")


JOBS = [price_response_models]

"""Data cleaning, feature engineering and profiling for monthly volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, when

from featureworks.functions.categories import recode, slice_string
from featureworks.functions.columns import alias_columns, null_outside_range
from featureworks.functions.dates import period_month, period_year
from featureworks.functions.draws import holdout_split, random_fold
from featureworks.functions.numbers import flag, log_scale, relative_drop
from featureworks.operators.aggregates import add_group_aggregates, trend_line
from featureworks.operators.encoders import TargetEncoder
from featureworks.operators.missing import (
    impute_by_group,
    impute_category,
    replace_with_median,
)
from featureworks.operators.profiling import histogram
from featureworks.plans.sales.inputs import (
    IDS,
    OUTLET_ATTRIBUTES,
    AGENCY_SKU_KEYS,
    PRICES,
    price_range,
    read_volumes,
)
from featureworks.sources.workspace import materialize

# Maps alternative spellings to the two canonical fat content values.
_FAT_SPELLINGS = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}


def clean_outlets(volumes: DataFrame) -> DataFrame:
    """Derive ``item_category``, ``fat_content``, ``weight``, ``visibility`` and ``size_filled``."""
    imputed_df = impute_by_group(
        volumes, ["item_weight", "item_visibility"], ["item_type"]
    )
    imputed_df = impute_category(
        imputed_df, "outlet_size", ["outlet_type"], fit_on=volumes
    )
    derived_cols = {
        "item_category": slice_string("sku", 0, 2),
        "fat_content": recode("item_fat_content", _FAT_SPELLINGS),
    }
    rename_map = {
        "item_weight": "weight",
        "item_visibility": "visibility",
        "outlet_size": "size_filled",
    }
    return imputed_df.withColumns(derived_cols).withColumnsRenamed(rename_map)


def outlet_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise fat content values and impute missing weight, visibility and outlet size by item or outlet type."""
    cleaned_df = clean_outlets(
        materialize(read_volumes(spark, input_dir, *OUTLET_ATTRIBUTES))
    )
    return cleaned_df.select(
        *IDS, "item_category", "fat_content", "weight", "visibility", "size_filled"
    )


def with_volume_means(
    df: DataFrame, columns: list[str], folds: int, valid_share: float
) -> DataFrame:
    """Add ``split``, ``fold`` (training rows only) and ``<column>_mean``, the out-of-fold mean training volume."""
    df = df.withColumn("split", holdout_split(IDS, "volume", valid_share))
    df = df.withColumn("fold", when(col("split") == "train", random_fold(IDS, folds)))
    encoder = TargetEncoder.fit(
        df, {f"{name}_mean": name for name in columns}, "volume", folds, smoothing=1
    )
    return encoder.transform(df)


def fill_zero_prices(volumes: DataFrame) -> DataFrame:
    """Treat zero prices and promotions as missing and impute the column median, computed with zeros included."""
    return replace_with_median(volumes, PRICES, replaced=lambda price: price == 0)


def price_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute zero prices, then derive discounts, price buckets, date parts and log and square root volumes."""
    volumes = fill_zero_prices(
        materialize(read_volumes(spark, input_dir, *PRICES, "volume"))
    )
    discount = relative_drop("price", "net_price")
    features = {
        "period_year": period_year("year_month"),
        "period_month": period_month("year_month"),
        **{f"{name}_filled": name for name in PRICES},
        "discount": discount,
        "markup": flag(discount < 0),
        "price_range": price_range("price"),
        "log_volume": log_scale("volume"),
        "root_volume": sqrt(null_outside_range("volume", 0)),
    }
    return volumes.select(*IDS, *alias_columns(features))


def volume_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a volume histogram per outlet type, using the same 100 bins for every type."""
    volumes = read_volumes(spark, input_dir, "outlet_type", "volume").dropna(
        subset="outlet_type"
    )
    return histogram(
        materialize(volumes.drop(*IDS)), "volume", bins=100, by=["outlet_type"]
    )


def segment_trend_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear regression of volume on temperature per agency and SKU, and predict each month's volume."""
    volumes = materialize(read_volumes(spark, input_dir, "avg_max_temp", "volume"))
    trend_aggs = trend_line("avg_max_temp", "volume")
    prediction = col("intercept") + col("slope") * col("avg_max_temp")
    return add_group_aggregates(volumes, AGENCY_SKU_KEYS, trend_aggs).select(
        *IDS, *trend_aggs, prediction.alias("prediction")
    )


JOBS = [outlet_cleaning, price_features, volume_histogram, segment_trend_models]

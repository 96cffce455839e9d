"""Monthly volume inputs, with one row per agency, SKU and month."""

from pyspark.sql import Column, DataFrame, SparkSession

from featureworks.functions.numbers import bucketize
from featureworks.operators.missing import nullify
from featureworks.sources.tables import read_table

AGENCY_SKU_KEYS = ["agency", "sku"]
IDS = [*AGENCY_SKU_KEYS, "year_month"]
PRICES = ["price", "net_price", "promotions"]
OUTLET_ATTRIBUTES = [
    "item_type",
    "item_fat_content",
    "item_weight",
    "item_visibility",
    "outlet_type",
    "outlet_size",
]


def read_volumes(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read the ID columns and ``columns``, replace non-finite numbers with null and deduplicate the rows."""
    return nullify(
        read_table(spark, input_dir, "monthly_volumes").select(*IDS, *columns)
    ).distinct()


def price_range(price_col: str) -> Column:
    return bucketize(price_col, [210, 380], ["low", "mid", "high"])

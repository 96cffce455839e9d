"""Reservation reader and column definitions shared by the resort jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featureworks.functions.dates import days_between, parse_date
from featureworks.operators.missing import nullify
from featureworks.sources.tables import read_table

IDS = ["reservation_id"]
LABEL = "amount_spent"
DATES = {
    "booking": "booking_date",
    "checkin": "checkin_date",
    "checkout": "checkout_date",
}
DATE_PATTERN = "dd/MM/yy"
CODES = [
    "channel_code",
    "main_product_code",
    "resort_region_code",
    "resort_type_code",
    "room_type_booked_code",
    "season_holidayed_code",
    "state_code_residence",
    "state_code_resort",
]


def read_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read reservations with parsed dates, signed day differences and a flag for non-null spend."""
    date_cols = {
        name: parse_date(source, DATE_PATTERN) for name, source in DATES.items()
    }
    derived_cols = {
        "labelled": col(LABEL).isNotNull(),
        "signed_lead": days_between("booking", "checkin"),
        "nights_stay": days_between("checkin", "checkout"),
        "abs_roomnights": F.abs(col("roomnights").cast("bigint")),
    }
    return (
        nullify(read_table(spark, input_dir, "reservations"))
        .withColumns(date_cols)
        .withColumns(derived_cols)
    )

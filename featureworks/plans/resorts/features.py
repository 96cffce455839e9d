"""Stay-level and member-level features for resort reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, year

from featureworks.functions.categories import recode
from featureworks.functions.columns import alias_columns, null_outside_range
from featureworks.functions.dates import date_parts, days_between
from featureworks.functions.numbers import clip, flag
from featureworks.operators.aggregates import group_lookup
from featureworks.operators.encoders import mean_encoding
from featureworks.operators.joins import Lookup, enrich
from featureworks.plans.resorts.inputs import IDS, LABEL, read_stays

# Known data entry error: stays in 2018 were recorded as 2012.
_YEAR_CORRECTIONS = {2012: 2018}


def stay_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build lead time, length of stay and calendar features, clipping invalid values or setting them to null."""
    features = {
        "lead_days": null_outside_range("signed_lead", 0),
        "lead_clipped": clip("signed_lead", 0, 125),
        "nights_stay": "nights_stay",
        "extra_roomnights": clip(
            col("roomnights").cast("bigint") - col("nights_stay"), 0, 20
        ).cast("int"),
        "roomnights_clipped": clip("abs_roomnights", highest=20).cast("int"),
        "checkin_year": recode(year("checkin"), _YEAR_CORRECTIONS),
        **date_parts("checkin", ["month", "day", "weekday"], prefix="checkin_"),
        **date_parts("checkin", ["season"]),
        "same_state": flag(col("state_code_residence") == col("state_code_resort")),
    }
    return read_stays(spark, input_dir).select(*IDS, *alias_columns(features))


def member_history(stays: DataFrame) -> Lookup:
    """Aggregate stay statistics per member, separately for labelled and unlabelled reservations."""
    aggregations = {
        "visits": count("*"),
        "mean_nights": avg("nights_stay"),
        "mean_roomnights": avg("abs_roomnights"),
        "latest_checkin": F.max("checkin"),
    }
    return group_lookup(stays, ["memberid", "labelled"], aggregations)


def category_spend(train_df: DataFrame) -> list[Lookup]:
    return [
        mean_encoding(train_df, "resort_region_code", LABEL, "region_spend"),
        mean_encoding(train_df, "room_type_booked_code", LABEL, "room_type_spend"),
    ]


def member_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich reservations with member visit counts, averages and recency, and mean spend by region and room type."""
    stays = read_stays(spark, input_dir)
    earliest_checkin = group_lookup(
        stays, ["labelled"], {"earliest_checkin": F.min("checkin")}
    )
    features_df = enrich(
        stays, member_history(stays), earliest_checkin, *category_spend(stays)
    )
    recency = days_between("latest_checkin", "earliest_checkin").alias("recency_days")
    return features_df.select(
        *IDS,
        "labelled",
        "visits",
        "mean_nights",
        "mean_roomnights",
        recency,
        "region_spend",
        "room_type_spend"
    )


JOBS = [stay_features, member_features]

"""Calendar features and gap filling for each branch's daily time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from featureworks.functions.columns import alias_columns
from featureworks.functions.dates import (
    BOUNDARY_FLAGS,
    CALENDAR_PARTS,
    cyclic_date_parts,
    date_parts,
    holiday_flags,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.series import every_day, spline_gaps
from featureworks.plans.cases.inputs import (
    BRANCH,
    FESTIVALS,
    NATIONAL_DAYS,
    branch_series,
    horizon,
    read_reports,
)
from featureworks.sources.workspace import measured


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute date parts, period boundary flags, cyclical encodings and holiday flags per branch and reported date.

    The features are computed once per distinct date and joined to the branches.
    """
    date_col = "application_date"
    reports = read_reports(spark, input_dir).dropna(subset="branch_id")
    features = {
        "parts": array(*date_parts(date_col, CALENDAR_PARTS).values()),
        "boundaries": array(*date_parts(date_col, BOUNDARY_FLAGS).values()),
        **date_parts(date_col, ["elapsed"]),
        "cycles": array(
            *[F.round(encoding, 9) for encoding in cyclic_date_parts(date_col).values()]
        ),
        "holidays": array(
            *holiday_flags(date_col, [NATIONAL_DAYS, *FESTIVALS]).values()
        ),
    }
    calendar = measured(
        reports.select(date_col).distinct().select(date_col, *alias_columns(features))
    )
    return enrich(
        reports.select(*BRANCH, date_col).distinct(), Lookup(calendar, [date_col])
    )


def daily_series_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each branch's series to one row per day, interpolating gaps linearly and leaving future days null."""
    return every_day(branch_series(read_reports(spark, input_dir)), BRANCH, horizon())


def spline_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate the missing days within each branch's series using quadratic and cubic splines."""
    return spline_gaps(
        branch_series(read_reports(spark, input_dir)),
        BRANCH,
        {"quadratic": 2, "cubic": 3},
    )


JOBS = [calendar_features, daily_series_gap_fill, spline_gap_fill]

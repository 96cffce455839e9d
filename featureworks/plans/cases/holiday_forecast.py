"""Branch forecasts with holiday effects from a calendar table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
    when,
)

from featureworks.functions.columns import total
from featureworks.functions.dates import FRIDAY, SUNDAY
from featureworks.operators.aggregates import aggregate, distinct_levels
from featureworks.operators.forecasting import (
    apply_overrides,
    scale_on,
    seasonal_forecast,
    set_to_last_value,
)
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import percentage_error
from featureworks.operators.series import by_series, every_day, holiday_calendar
from featureworks.plans.cases.inputs import (
    BRANCH,
    FESTIVALS,
    NATIONAL_DAYS,
    SEGMENT_1_HORIZON,
    branch_series,
    read_reports,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize

_DEFAULT_EVENTS = dict(
    zip(
        ["national", "first", "second", "season"],
        [NATIONAL_DAYS, *FESTIVALS],
        strict=True,
    )
)


def _build_default_calendar(reports: DataFrame) -> DataFrame:
    """Build a calendar table of the default events, from the first report date to the end of the forecast horizon."""
    date_range = sequence(
        F.min("application_date"),
        date_add(F.max("application_date"), SEGMENT_1_HORIZON),
    )
    dates = reports.agg(date_range.alias("days")).select(explode("days").alias("ds"))
    events = array_compact(
        array(
            *[
                when(event.falls_on("ds"), name)
                for name, event in _DEFAULT_EVENTS.items()
            ]
        )
    )
    return dates.select(explode(events).alias("holiday"), "ds")


def holiday_calendar_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    calendar_path: str | None = None
) -> DataFrame:
    """Forecast each branch with a fitted effect for each calendar event, then apply two overrides.

    ``calendar_path`` points to a Parquet table with ``holiday`` and ``ds`` columns. If omitted, the default events are
    written to the ``calendar`` table, which can be edited for the next run. The overrides set the second-to-last day
    to 70% of the last day, then increase Fridays by 10%. A branch needs at least two observed days; gaps within its
    series are interpolated before fitting.
    """
    out = JobOutput(spark, output_dir)
    reports = read_reports(spark, input_dir)
    horizon_days = SEGMENT_1_HORIZON
    if calendar_path:
        events = spark.read.schema("holiday string, ds date").parquet(calendar_path)
    else:
        events = out.table("calendar", _build_default_calendar(reports))
    calendar = holiday_calendar(events)
    series = materialize(branch_series(reports))
    holiday_flags = [
        array_contains("holidays", name) for name in distinct_levels(events, "holiday")
    ]
    effects = {
        "sunday": [weekday("ds") == SUNDAY],
        "holiday_effect": holiday_flags or [lit(False)],
    }
    # The fit reuses this shuffle, whose partitions Spark would otherwise coalesce based on their compressed size.
    filled_df = every_day(by_series(series, BRANCH), BRANCH)
    fitted_df = seasonal_forecast(
        filled_df,
        BRANCH,
        horizon_days,
        effects=effects,
        multiplicative=False,
        min_days=2,
        lookups=[calendar],
    )
    day_no = horizon_days - datediff(
        F.max("ds").over(Window.partitionBy(*BRANCH)), "ds"
    )
    tail_df = materialize(
        fitted_df.drop("y")
        .withColumn("day_no", day_no)
        .where(col("day_no") > -horizon_days)
    )
    eval_df = tail_df.join(series, [*BRANCH, "ds"])
    out.report(
        "fit_error", aggregate(eval_df, ["segment"], percentage_error("y", "yhat"))
    )

    baseline = total(map(col, ["trend", "weekly", "yearly", "sunday"]))
    future_df = tail_df.where("day_no > 0").withColumns(
        {"baseline": baseline, "forecast": col("yhat")}
    )
    overrides = [
        set_to_last_value(col("day_no") == horizon_days - 1, 0.7),
        scale_on(weekday("ds") == FRIDAY, 1.1),
    ]
    future_df = enrich(
        apply_overrides(future_df, BRANCH, "forecast", overrides), calendar
    )
    forecast = out.table(
        "forecast",
        future_df.select(
            *BRANCH, "ds", "holidays", "baseline", "holiday_effect", "forecast"
        ),
    )
    out.csv("predictions", forecast.select(*BRANCH, "ds", "forecast"))
    return forecast


JOBS = [holiday_calendar_forecast]

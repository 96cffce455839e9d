"""Click rates by send time, computed from a CSV mailing log with day-first timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, hour, weekday

from featureworks.functions.columns import binary_label, alias_columns
from featureworks.functions.dates import parse_timestamp
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.csv_files import detect_csv_layout, read_csv
from featureworks.sources.tables import SCHEMAS, read_table

SEND_DATE_PATTERN = "dd-MM-yyyy HH:mm"
_MAILING_LOG_SCHEMA = SCHEMAS["ad_impressions"].replace(
    "date_time timestamp_ntz", "send_date string"
)


def send_time_click_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    log_dir: str | None = None,
    free_text: bool | None = None,
) -> DataFrame:
    """Aggregate send counts and click rates by communication type, weekday (Monday is 0) and hour.

    The log is read from ``log_dir``, which defaults to ``<input_dir>/mailing_log``. It uses the impressions schema,
    with the local-time string ``send_date`` in place of ``date_time``. Unparseable timestamps are grouped under a null
    weekday and hour, and unmatched campaigns under the type ``unknown``. Files are split across tasks unless they
    contain multiline fields; setting ``free_text`` explicitly skips the scan that detects those fields.
    """
    path = log_dir or f"{input_dir}/mailing_log"
    csv_options = (
        detect_csv_layout(spark, path)
        if free_text is None
        else {"free_text": free_text}
    )
    log_df = read_csv(spark, path, _MAILING_LOG_SCHEMA, **csv_options)
    type_col = "communication_type"
    campaigns = read_table(spark, input_dir, "campaigns").select(
        "campaign_id", type_col
    )
    parsed_cols = {
        "sent": parse_timestamp("send_date", SEND_DATE_PATTERN),
        "click": binary_label("is_click"),
    }
    sends = enrich(
        log_df, Lookup(campaigns, ["campaign_id"], {type_col: "unknown"})
    ).withColumns(parsed_cols)
    aggs = {
        "sends": count("*"),
        "labelled_sends": count("click"),
        "click_rate": avg("click"),
        "first_sent": F.min("sent"),
        "last_sent": F.max("sent"),
    }
    return aggregate(
        sends,
        [
            type_col,
            *alias_columns(
                {"day_of_week": weekday("sent"), "hour_of_day": hour("sent")}
            ),
        ],
        aggs,
    )


JOBS = [send_time_click_rates]

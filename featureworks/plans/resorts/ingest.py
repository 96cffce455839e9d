"""CSV ingestion and validation of reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from featureworks.functions.columns import all_not_null, finite, null_outside_range
from featureworks.functions.dates import parse_date
from featureworks.plans.resorts.inputs import DATE_PATTERN, DATES, IDS, LABEL
from featureworks.sources.csv_files import read_csv
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import SCHEMAS, read_table
from featureworks.sources.workspace import materialize


def ingest_reservations(csv_path: str, out: JobOutput) -> DataFrame:
    """Load the CSV files in ``csv_path`` into a typed ``accepted`` table and a ``quarantine`` table.

    Quarantined rows keep their raw dates and amount, with a ``status`` naming the first failed validation check.
    Records that do not match the schema are preserved in ``raw_record``. Returns the union of both tables.
    """
    ddl = SCHEMAS["reservations"]
    raw_df = read_csv(
        out.spark,
        csv_path,
        ddl,
        free_text=True,
        keep_empty_text=True,
        misfits="raw_record",
    )
    date_cols = {
        name: parse_date(source, DATE_PATTERN, "yyyy-M-d")
        for name, source in DATES.items()
    }
    status = (
        when(col("raw_record").isNotNull(), "malformed")
        .when(~all_not_null(DATES), "bad_date")
        .when(col("checkout") < col("checkin"), "negative_stay")
        .when(col("checkin") < col("booking"), "negative_lead")
        .when(null_outside_range("roomnights", 0).isNull(), "bad_roomnights")
        .otherwise("ok")
    )
    checked_df = materialize(raw_df.withColumns(date_cols).withColumn("status", status))
    is_valid = col("status") == "ok"
    valid_df = checked_df.where(is_valid).drop("raw_record", *DATES.values())
    accepted_df = out.table("accepted", valid_df.withColumn(LABEL, finite(LABEL)))
    quarantined_df = out.table("quarantine", checked_df.where(~is_valid))
    output_cols = [*IDS, *DATES, "roomnights", finite(LABEL).alias(LABEL), "status"]
    return accepted_df.select(*output_cols).unionByName(
        quarantined_df.select(*output_cols)
    )


def reservation_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reservations to CSV and re-ingest them, quarantining invalid rows."""
    out = JobOutput(spark, output_dir)
    return ingest_reservations(
        out.csv("delivery", read_table(spark, input_dir, "reservations")), out
    )


JOBS = [reservation_csv_ingest]

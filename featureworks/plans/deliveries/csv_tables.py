"""Ingestion of a directory of CSV tables with schema inference."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.parallel import parallel_map
from featureworks.sources import files
from featureworks.sources.csv_types import read_and_infer_columns
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import create_small_dataframe

_COLUMN_PROFILE_SCHEMA = """
    table_name string, column_name string, column_no int, inferred_type string, n_rows bigint, n_missing bigint,
    lowest double, highest double, text_length bigint"""


def inferred_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest each CSV table in a directory, inferring its schema from all values, and return column profiles.

    Tables are read from ``csv_dir``, which defaults to ``<input_dir>/csv_tables``. Each entry is one table: a CSV file
    with a header, or a directory of such files. The table name is the entry name without any ``.csv`` suffix. The
    typed tables are written under ``tables``.
    """
    out = JobOutput(spark, output_dir)
    source_dir = csv_dir or f"{input_dir}/csv_tables"

    def ingest_table(entry: str) -> list[dict]:
        table_name = entry.removesuffix(".csv")
        path = f"{source_dir}/{entry}"
        raw_df, columns = read_and_infer_columns(spark, path)
        if not columns:
            return []
        out.table(
            f"tables/{table_name}", raw_df.select(*[column.typed for column in columns])
        )
        return [{"table_name": table_name, **vars(column)} for column in columns]

    profiles = [
        row
        for rows in parallel_map(ingest_table, files.list_directory(spark, source_dir))
        for row in rows
    ]
    return out.table(
        "columns", create_small_dataframe(spark, profiles, _COLUMN_PROFILE_SCHEMA)
    )


JOBS = [inferred_csv_ingest]

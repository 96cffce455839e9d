"""Read an input table incrementally as a file stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from featureworks.sources import files
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import SCHEMAS, read_table, table_path

_MAX_BATCH_BYTES = 64 << 30


def process_new_files(
    input_dir: str,
    table_name: str,
    output: JobOutput,
    handler: Callable[[DataFrame, int], None],
    least_batches: int = 3,
) -> None:
    """Call ``handler`` on each micro-batch of files added to the table since the last run, then return.

    A batch is one file, or as many as fit in ``spark.featureworks.batchBytes`` (default 64 GB). A smaller table is
    still split into ``least_batches`` batches, so an interruption loses only part of the work. On restart, the
    interrupted batch is replayed with the same batch ID.
    """
    spark = output.spark
    source_path = table_path(input_dir, table_name)
    if not files.is_directory(spark, source_path):
        source_path = _stage_new_rows(
            read_table(spark, input_dir, table_name),
            output.state("arrivals"),
            least_batches,
        )
    max_batch_bytes = int(
        spark.conf.get("spark.featureworks.batchBytes", str(_MAX_BATCH_BYTES))
    )
    batch_bytes = min(
        files.total_bytes(spark, source_path) // least_batches + 1, max_batch_bytes
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The default maxFileAge would ignore files more than a week older than the latest one.
    writer = (
        reader.option("maxFileAge", "36500d")
        .parquet(source_path)
        .writeStream.foreachBatch(handler)
    )
    query = (
        writer.option("checkpointLocation", output.state("progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stage_new_rows(df: DataFrame, staging_dir: str, num_files: int) -> str:
    """Append new rows to a staging directory as several files, since a file stream cannot monitor a single file."""
    spark = df.sparkSession
    if files.list_directory(spark, staging_dir):
        staged_df = spark.read.schema(df.schema).parquet(staging_dir)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                "the input has lost rows that are already counted; use a new output folder"
            )
        df = df.exceptAll(staged_df)
    df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(df.count() / num_files)
    ).parquet(staging_dir)
    return staging_dir

"""Manage a job's output directory.

Each run writes to a new ``run-NNNN`` directory, so reruns never overwrite earlier output. The state needed
to resume a job is stored in ``state``, which is shared by all runs with the same output directory.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from featureworks.sources import files
from featureworks.sources.csv_files import write_csv
from featureworks.sources.workspace import get_checkpoint_dir, write_table


class JobOutput:
    """Output writer for one job run. ``output_dir`` defaults to a new directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            output_dir
            or files.ManagedDirectory(spark, get_checkpoint_dir(spark), "output").path
        )
        run_ids = (
            name.removeprefix("run-") for name in files.list_directory(spark, self.root)
        )
        last_run_id = max(
            (int(run_id) for run_id in run_ids if run_id.isdecimal()), default=0
        )
        self.run_folder = f"{self.root}/run-{last_run_id + 1:04d}"

    def path(self, name: str) -> str:
        return f"{self.run_folder}/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        return write_table(df, self.path(name))

    def scores(self, scored_df: DataFrame) -> DataFrame:
        """Write a scored training matrix, without its feature vectors, to the ``scores`` table."""
        return self.table("scores", scored_df.drop("features"))

    def csv(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> str:
        write_csv(df, self.path(name), order_by)
        return self.path(name)

    def model(self, name: str, model: MLWritable) -> str:
        model.save(self.path(name))
        return self.path(name)

    def report(self, name: str, content: DataFrame | list | dict[str, Any]) -> None:
        """Write metrics as JSON under ``reports``: a DataFrame as a directory, anything else as a single file."""
        if isinstance(content, DataFrame):
            content.write.json(self.path(f"reports/{name}"), ignoreNullFields=False)
        else:
            files.write_json(self.spark, self.path(f"reports/{name}.json"), content)


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` on a new directory under ``path``, unless a previous attempt has completed.

    Returns the completed directory. Partial output from interrupted attempts is ignored.
    """
    marker_path = f"{path}/complete.json"
    if not files.exists(spark, marker_path):
        attempt_dir = files.ManagedDirectory(spark, path, "attempt")
        write_fn(attempt_dir.path)
        files.write_json(spark, marker_path, {"folder": attempt_dir.name})
    return f"{path}/{files.read_json(spark, marker_path)['folder']}"


def feature_checkpoint(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read a Parquet table shared with downstream jobs, building and saving it first if no complete copy exists."""
    return spark.read.parquet(
        write_once(
            spark, path, lambda attempt_dir: build_fn().write.parquet(attempt_dir)
        )
    )

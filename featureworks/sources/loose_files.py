"""List and read individual files on the executors, without collecting their names to the driver.

Tasks access files through PyArrow, which supports local and mounted directories, HDFS and common object stores.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, url_encode, when
from pyspark.sql.types import BinaryType, StructField, StructType

from featureworks.functions.columns import ColumnLike, col
from featureworks.sources import files
from featureworks.sources.workspace import stored

_FILES_PER_TASK = 10_000
_BYTES_PER_BATCH = 16 << 20
# Matches a path that is empty or absolute, has an empty, "." or ".." segment, or contains a null character.
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path`` of every file under ``folder``, skipping names that start with a dot or underscore.

    The tree is traversed breadth-first, and the directories at each level are listed in parallel.
    """
    root_uri = _to_uri(spark, folder)

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = fs.get_file_info(FileSelector(f"{base_path}/{parent}"))
            if visible := [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]:
                paths = [
                    parent + entry.base_name + "/" * (entry.type == FileType.Directory)
                    for entry in visible
                ]
                yield pa.record_batch({"path": paths})

    is_directory = F.col("path").endswith("/")
    level_dfs = []
    directories_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while not directories_df.isEmpty():
        level_dfs.append(
            stored(directories_df.mapInArrow(list_children, "path string"))
        )
        directories_df = (
            level_dfs[-1]
            .where(is_directory)
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return reduce(DataFrame.union, level_dfs).where(~is_directory)


def with_file_bytes(
    paths_df: DataFrame, folder: str, path: ColumnLike = "path"
) -> DataFrame:
    """Add ``file_bytes``, read from each row's ``path`` under ``folder``: null if missing, empty for an empty file.

    To prevent path traversal, ``sanitize_path`` percent-encodes any unsafe path into a single file name. Rows are
    repartitioned evenly first, since a small input can reference many large files.
    """
    spark = paths_df.sparkSession
    input_columns = paths_df.columns
    root_uri = _to_uri(spark, folder)
    target_batch_bytes = _BYTES_PER_BATCH

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)

        def read_file(relative_path: str | None) -> bytes | None:
            if (
                relative_path is None
                or not fs.get_file_info(f"{base_path}/{relative_path}").is_file
            ):
                return None
            with fs.open_input_file(f"{base_path}/{relative_path}") as file:
                return file.read()

        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, relative_path in enumerate(
                batch["_path"].to_pylist(), start=1
            ):
                contents.append(read_file(relative_path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= target_batch_bytes or rows_read == len(batch):
                    rows = batch[rows_read - len(contents) : rows_read].select(
                        input_columns
                    )
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_partitions = max(
        paths_df.count() // _FILES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    input_df = paths_df.withColumn("_path", sanitize_path(path)).repartition(
        num_partitions
    )
    return input_df.mapInArrow(
        read_partition,
        StructType([*paths_df.schema, StructField("file_bytes", BinaryType())]),
    )


def sanitize_path(path: ColumnLike) -> Column:
    """Return a safe relative path unchanged, and percent-encode any other path into a single file name."""
    escaped = replace(
        replace(url_encode(col(path)), lit("+"), lit("%20")), lit("."), lit("%2E")
    )
    return (
        when(col(path) == "", "%")
        .when(col(path).rlike(_UNSAFE_PATH_PATTERN), escaped)
        .otherwise(col(path))
    )


def _to_uri(spark: SparkSession, folder: str) -> str:
    scheme, authority, path = files.qualify_path(spark, folder)
    return f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"

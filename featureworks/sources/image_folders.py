"""Read image directories and manifests, and write images partitioned by class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
)

from featureworks.sources import files
from featureworks.sources.csv_files import detect_csv_layout, read_csv_as_strings
from featureworks.sources.loose_files import list_files, with_file_bytes


def read_image_files(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Recursively read files ending in ``suffix`` as ``image`` (file name), relative ``folder`` and ``file_bytes``.

    Names starting with a dot or underscore are skipped, and file systems reject some characters. Such names can be
    percent-encoded on disk and are decoded on read.
    """
    files_df = with_file_bytes(
        list_files(spark, path).where(col("path").endswith(suffix)), path
    )
    file_name = substring_index("path", "/", -1)
    folder = regexp_extract("path", "(?s)^(.*)/", 1)
    decoded_name = coalesce(
        try_url_decode(replace(file_name, lit("+"), lit("%2B"))), file_name
    )
    return files_df.select(
        decoded_name.alias("image"), folder.alias("folder"), "file_bytes"
    )


def read_manifest(spark: SparkSession, path: str, has_labels: bool = True) -> DataFrame:
    """Read the first two columns of a CSV manifest with a header as the strings ``image`` and ``category``.

    ``category`` is null where the field is empty, and in every row if ``has_labels`` is false.
    """
    raw_df = read_csv_as_strings(spark, path, **detect_csv_layout(spark, path))
    category = raw_df[1] if has_labels else lit(None).cast("string")
    return raw_df.select(
        coalesce(raw_df[0], lit("")).alias("image"), category.alias("category")
    )


def append_partitioned_by_folder(images_df: DataFrame, path: str) -> DataFrame:
    """Append rows with a non-null ``folder`` to a table partitioned by that column, and read the full table back.

    Rows whose ``image`` already exists are skipped, so reruns are idempotent. Each task writes its own
    rows, so a large class needs no shuffle. Names and bytes are stored in Parquet because one file per
    image would overload the file system's metadata (the small files problem).
    """
    reader = images_df.sparkSession.read.schema(images_df.schema)
    new_df = images_df.where(col("folder").isNotNull())
    if files.list_directory(images_df.sparkSession, path):
        new_df = new_df.join(reader.parquet(path).select("image"), "image", "left_anti")
    new_df.write.mode("append").partitionBy("folder").parquet(path)
    return reader.parquet(path)

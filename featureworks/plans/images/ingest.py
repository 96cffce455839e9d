"""Ingestion of individual image files into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, length, when

from featureworks.functions.columns import null_outside_range
from featureworks.operators.aggregates import aggregate
from featureworks.operators.encoders import label_encoding
from featureworks.operators.images import decoded_pixels, scaled_pixels, with_sizes
from featureworks.operators.joins import Lookup, enrich, union_splits
from featureworks.operators.ordering import with_rank
from featureworks.plans.images.inputs import SIDE
from featureworks.sources.image_folders import read_image_files, read_manifest
from featureworks.sources.loose_files import with_file_bytes
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import Scratch

_TEST_FOLDER = "test"


def image_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    image_dir: str | None = None,
) -> DataFrame:
    """Read a directory tree of images, label each by its folder, and write the decoded images to one table.

    Images are read from ``image_dir``, which defaults to ``<input_dir>/image_folders``. Every folder containing files
    is a class, except ``test``; ``class_index`` is zero-based and ordered by folder name. Unreadable files are
    quarantined in the ``unreadable`` table. The result lists every file.
    """
    out = JobOutput(spark, output_dir)
    raw_df = with_sizes(
        read_image_files(spark, image_dir or f"{input_dir}/image_folders")
    )
    with Scratch(spark) as scratch:
        # Opening many small files is slow, so stage them in a scratch table to read them only once.
        files = scratch.table(
            raw_df.withColumn("n_bytes", length("file_bytes").cast("bigint"))
        )
        class_lookup = label_encoding(
            files.where(col("folder") != _TEST_FOLDER), "folder", "class_index"
        )
        files = enrich(files, class_lookup).withColumn(
            "class_index", null_outside_range("class_index", 0).cast("int")
        )
        images = out.table("images", decoded_pixels(files.where("readable")))
        unreadable_df = out.table("unreadable", files.where("NOT readable"))
    labelled_df = images.dropna(subset="class_index")
    out.report(
        "images_per_class",
        aggregate(labelled_df, ["folder", "class_index"], {"n": count("*")}),
    )
    output_cols = [
        "image",
        "folder",
        "n_bytes",
        "class_index",
        "readable",
        "width",
        "height",
        "brightness",
    ]
    return images.unionByName(unreadable_df, allowMissingColumns=True).select(
        *output_cols
    )


def image_manifest_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    image_dir: str | None = None,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Load the images listed in two manifests, report missing and corrupt files, and save the rest for training.

    Images are read from ``image_dir`` (default ``<input_dir>/pictures``), and ``train.csv`` and ``test.csv`` from
    ``manifest_dir`` (default ``<input_dir>/manifests``). Only listed files are opened. ``class_index`` is a zero-based
    index of the training categories, with integer categories sorted numerically, and the ``classes`` table maps it
    back to the category. Every entry is returned with its ``status``: ``ok``, ``absent``, ``empty`` or ``damaged``.
    """
    out = JobOutput(spark, output_dir)
    manifest_root = manifest_dir or f"{input_dir}/manifests"
    splits = {
        name: read_manifest(spark, f"{manifest_root}/{name}.csv", name == "train")
        for name in ["train", "test"]
    }
    size = length("file_bytes").cast("bigint")
    status = (
        when(size.isNull(), "absent")
        .when(size == 0, "empty")
        .when(col("readable"), "ok")
        .otherwise("damaged")
    )
    with Scratch(spark) as scratch:
        entries = scratch.table(union_splits(splits, tag="manifest"))
        categories = scratch.table(entries.select("category").dropna().distinct())
        sort_keys = [col("category").try_cast("bigint"), "category"]
        classes = with_rank(categories, "class_index", sort_keys).withColumn(
            "class_index", expr("int(class_index)")
        )
        entries = enrich(
            entries, Lookup(out.table("classes", classes), ["category"])
        ).drop("category")
        raw_df = with_sizes(
            with_file_bytes(entries, image_dir or f"{input_dir}/pictures", "image")
        )
        files = scratch.table(raw_df.withColumns({"status": status, "n_bytes": size}))
        images = out.table("images", scaled_pixels(files, SIDE))
        unreadable_df = out.table(
            "unreadable", files.where("NOT readable").drop("file_bytes")
        )
    output_cols = [
        "image",
        "manifest",
        "class_index",
        "status",
        "n_bytes",
        "width",
        "height",
        "channel_means",
    ]
    combined_df = images.unionByName(unreadable_df, allowMissingColumns=True).select(
        *output_cols
    )
    out.report(
        "entries_by_status",
        aggregate(combined_df, ["manifest", "status"], {"n": count("*")}),
    )
    return combined_df


JOBS = [image_folder_ingest, image_manifest_ingest]

"""Image routing, decoding and augmentation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, sha2, when

from featureworks.operators import images
from featureworks.plans.images.inputs import IDS, SIDE, known_category, read_images
from featureworks.sources.image_folders import append_partitioned_by_folder
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table


def image_routing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy training files to one folder per class and test files to a test folder, and list the routed files.

    The folders are written under ``images`` in the output directory. A rerun only appends missing files.
    """
    out = JobOutput(spark, output_dir)
    manifest = col("listed_in")
    class_folder = concat(lit("images_"), known_category().cast("string"))
    folder = when(manifest == "train", class_folder).when(manifest == "test", "test")
    files = read_table(spark, input_dir, "image_files").dropna(subset="file_bytes")
    routed_df = append_partitioned_by_folder(
        files.select(*IDS, "file_bytes", folder.alias("folder")), f"{out.root}/images"
    )
    size = length("file_bytes").cast("bigint")
    digest = sha2("file_bytes", 256)
    return routed_df.select(
        *IDS, "folder", size.alias("n_bytes"), digest.alias("sha256")
    )


def image_tensors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each readable image as a normalised 42x42 tensor, and return a summary of every file."""
    out = JobOutput(spark, output_dir)
    files = read_images(spark, input_dir)
    tensors = out.table("tensors", images.image_tensors(files.where("readable")))
    unreadable_df = out.table("unreadable", files.where(~col("readable")))
    combined_df = tensors.unionByName(unreadable_df, allowMissingColumns=True)
    return combined_df.select(*IDS, "readable", "width", "height", "block_means")


def image_augmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate three copies of each labelled image with random crop, rotation, shear, zoom and flip."""
    labelled_df = read_images(spark, input_dir).where(
        "readable AND category IS NOT NULL"
    )
    augmented_df = images.augment_images(labelled_df, IDS, copies=3, size=SIDE)
    return augmented_df.select(
        *IDS, "copy_no", "crop_share", "angle", "shear", "zoom", "flipped", "pixels"
    )


def image_colour_jitter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate three copies of each labelled image with random brightness, contrast, saturation and hue jitter."""
    labelled_df = read_images(spark, input_dir).where(
        "readable AND category IS NOT NULL"
    )
    jittered_df = images.jitter_colours(labelled_df, IDS, copies=3)
    return jittered_df.select(
        *IDS,
        "copy_no",
        "width",
        "height",
        "brightness",
        "contrast",
        "saturation",
        "hue",
        "pixels",
    )


JOBS = [image_routing, image_tensors, image_augmentation, image_colour_jitter]

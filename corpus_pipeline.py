"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
return documents. Boilerplate lines are removed before near-duplicate detection so they do not inflate similarity.
PII is replaced afterwards so that surrogate values do not affect the comparison.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from featureworks.cli import SESSION_SETTINGS
from featureworks.functions.columns import cols, alias_columns
from featureworks.llm.expressions import WORD_PATTERN
from featureworks.llm.jaccard_join import drop_near_duplicates
from featureworks.llm.jobs import (
    END_OF_DOCUMENT_ID,
    load_packing_tokenizer,
    get_surrogate_key,
)
from featureworks.llm.line_dedup import dedup_lines
from featureworks.llm.packing import pack_documents
from featureworks.llm.pii import replace_pii
from featureworks.llm.quality import filter_by_quality, learn_quality_rules
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or similar to the low-quality examples in ``labels``.

    Null and empty texts count as short. Each row is evaluated independently on its full text, so null IDs and
    duplicate rows have no effect. Extra columns are preserved, and empty input produces empty output.
    """
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, input_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Deduplicate long lines across documents, keeping each line only in the first document that contains it.

    A row is dropped only if it loses lines and has no words left; null and empty texts are kept. Rows with the same
    ID are not deduplicated against each other, and rows with a null ID are unchanged. Extra columns are preserved,
    ``n_chars`` is recomputed, and empty input produces empty output.
    """
    emptied_by_dedup = (col("n_dropped") > 0) & ~col("text").rlike(WORD_PATTERN)
    return _apply_text_rewrite(
        docs, lambda df: dedup_lines(df).where(~emptied_by_dedup)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest ID per cluster.

    Texts with no words are never clustered. Rows with the same ID are kept or dropped together, and rows with a null
    ID are kept. Extra columns are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def pii_surrogates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values. No rows are dropped, and other text is unchanged.

    Replacement does not depend on IDs, so duplicate rows get identical output. Extra columns are preserved,
    ``n_chars`` is recomputed, and empty input produces empty output.
    """
    return _apply_text_rewrite(
        docs, lambda df: replace_pii(df, get_surrogate_key(spark))
    )


def packing(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and sequence position.

    A null or empty text becomes a single end-of-document token. Every row is packed, including those with null or
    duplicate IDs. Extra columns are dropped, and empty input produces empty output.
    """
    packed_df = pack_documents(docs, load_packing_tokenizer(spark), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("pii_surrogates", pii_surrogates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write each stage's output as Parquet, and return the final output."""
    output = JobOutput(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def _apply_text_rewrite(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rewrite`` to the text and recompute ``n_chars``, returning only the original columns of ``docs``."""
    extra_columns = docs.drop("doc_id", "text").columns
    rewritten_df = rewrite(
        docs.select(
            "doc_id",
            "text",
            struct(col("doc_id"), *cols(extra_columns)).alias("others"),
        )
    )
    expressions = {name: col("others")[name] for name in extra_columns} | {
        "n_chars": length("text").cast("bigint")
    }
    return rewritten_df.select(
        *alias_columns({name: expressions.get(name, name) for name in docs.columns})
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    run(session, arguments.input_dir, arguments.output_dir)

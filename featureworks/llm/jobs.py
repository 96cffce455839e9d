"""Jobs that apply the corpus operators to the input tables, each callable as ``job(spark, input_dir)``.

Jobs whose operator rewrites text report digests and counts, which are enough to compare two runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from featureworks.functions.columns import alias_columns
from featureworks.llm.byte_bpe import ByteBpe, load_byte_bpe
from featureworks.llm.expressions import null_to_empty
from featureworks.llm.jaccard_join import jaccard_groups
from featureworks.llm.line_dedup import dedup_lines
from featureworks.llm.packing import (
    estimate_group_count,
    pack_pieces,
    tokenize_into_pieces,
)
from featureworks.llm.pii import replace_pii
from featureworks.llm.quality import evaluate_quality, learn_quality_rules
from featureworks.llm.sentence_pieces import encode_n_best, load_piece_model
from featureworks.llm.substring_dedup import remove_repeated_passages
from featureworks.llm.token_store import ids_crc32, write_token_store
from featureworks.llm.top_k_search import quantise_embeddings, top_k_inner_products
from featureworks.llm.url_filters import filter_urls, create_rule_table
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table

END_OF_DOCUMENT_ID = 0
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve ``filename`` against ``tokenizer_dir``, falling back to the local directory in ``$TOKENIZER_DIR``."""
    if tokenizer_dir is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def load_packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    return load_byte_bpe(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Read ``spark.featureworks.surrogateSecret``. The config key is named so that Spark redacts it in logs."""
    return spark.conf.get("spark.featureworks.surrogateSecret", "").encode() or None


def quality_verdicts(
    spark: SparkSession, input_dir: str, *, max_examples: int = 20_000
) -> DataFrame:
    """Compute document quality metrics and keep/reject decisions, learning rules from up to ``max_examples`` labels."""
    docs = read_table(spark, input_dir, "documents")
    rules = learn_quality_rules(
        docs, read_table(spark, input_dir, "labels"), max_examples
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *metric_columns, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, *, width: int = 4, percent: int = 85
) -> DataFrame:
    """Group documents transitively by Jaccard similarity (by default, at least 85% on four-word shingles)."""
    return jaccard_groups(read_table(spark, input_dir, "documents"), width, percent)


def best_segmentations(
    spark: SparkSession, input_dir: str, *, n: int = 3, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document's ``n``-best segmentations for subword regularisation, and decode each one."""
    model = load_piece_model(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return encode_n_best(read_table(spark, input_dir, "documents"), model, n)


def nearest_embeddings(
    spark: SparkSession, input_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by quantised inner product for each id that is a multiple of ``query_step``."""
    vectors = quantise_embeddings(read_table(spark, input_dir, "embeddings"), scale=256)
    return top_k_inner_products(
        vectors.where(col("vec_id") % query_step == 0), vectors, k, skip_own_id=True
    )


def repeated_passage_removal(
    spark: SparkSession, input_dir: str, *, window: int = 200
) -> DataFrame:
    """Remove all repeated passages of at least ``window`` bytes and report removal statistics per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, input_dir, "documents"), window
    )
    n_bytes = octet_length(null_to_empty(col("text"))).cast("bigint")
    report_columns = {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - length("kept_bytes"),
        "n_spans": size("spans").cast("bigint"),
        "kept_sha256": sha2("kept_bytes", 256),
    }
    return deduplicated.select("doc_id", *alias_columns(report_columns))


def pii_surrogates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogate values."""
    masked = replace_pii(
        read_table(spark, input_dir, "documents"), get_surrogate_key(spark)
    )
    return masked.select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def repeated_line_removal(
    spark: SparkSession, input_dir: str, *, min_chars: int = 10
) -> DataFrame:
    """Deduplicate lines of at least ``min_chars`` characters and report removal statistics per document.

    Each such line is kept only in the first document that contains it.
    """
    deduplicated = dedup_lines(read_table(spark, input_dir, "documents"), min_chars)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty(col("text")), 256).alias("kept_sha256"),
    )


def sequence_layout(
    spark: SparkSession,
    input_dir: str,
    *,
    capacity: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise documents, pack the pieces into sequences of ``capacity`` tokens and return each piece's position."""
    docs = read_table(spark, input_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, load_packing_tokenizer(spark, tokenizer_dir), END_OF_DOCUMENT_ID, capacity
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_metadata, estimate_group_count(docs), capacity)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by matching its URL and that URL's aliases against ``URL_RULES``."""
    return filter_urls(
        read_table(spark, input_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def stored_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store ordered by ``doc_id``, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, input_dir, "documents")
    path = JobOutput(spark, output_dir).path("token_store")
    store = write_token_store(
        docs, load_packing_tokenizer(spark, tokenizer_dir), END_OF_DOCUMENT_ID, path
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )

"""Document export, word counts and token ID encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    length,
    sha2,
    transform,
)

from featureworks.functions.tokens import (
    STOP_WORDS,
    letters_only,
    unpunctuated_pieces,
    words,
)
from featureworks.operators.aggregates import top_rows
from featureworks.operators.joins import bloom_might_contain
from featureworks.operators.ordering import with_rank
from featureworks.operators.text import (
    build_vocabulary,
    count_lemmas,
    encode_sequences,
    plural_lexicon,
    token_rows,
    word_counts,
)
from featureworks.sources.csv_files import read_csv
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize, repartition_if_small

# Placeholder token for user mentions.
_PLACEHOLDER = "user"


def text_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to CSV, read them back, and return the length and SHA-256 digest of each reloaded text.

    Raises ``ValueError`` if the row counts differ.
    """
    out = JobOutput(spark, output_dir)
    origin = array_compact(array("lang", "source")).alias("origin")
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", origin
    )
    ddl = "doc_id bigint, text string, origin array<string>"
    reloaded_df = read_csv(
        spark,
        out.csv("documents", repartition_if_small(documents)),
        ddl,
        free_text=True,
    )
    digest_cols = [
        length("text").alias("text_length"),
        sha2("text", 256).alias("text_sha256"),
    ]
    digests = out.table("digests", reloaded_df.select("doc_id", *digest_cols, "origin"))
    if (written_count := documents.count()) != (read_count := digests.count()):
        raise ValueError(
            f"{written_count} documents were written but {read_count} were read back"
        )
    return digests


def top_words(spark: SparkSession, input_dir: str, *, k: int = 50) -> DataFrame:
    """Return the ``k`` most frequent words in the corpus as stop word candidates."""
    counts = word_counts(
        repartition_if_small(read_table(spark, input_dir, "documents")), words("text")
    )
    return top_rows(counts, [-col("n_occurrences"), "token"], k)


def lemma_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank lemmas by frequency, merging a plural into its singular when both occur in the corpus."""
    documents = repartition_if_small(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    counts = materialize(word_counts(documents, words("text")))
    lemmas = count_lemmas(
        documents, ["doc_id"], words("text"), counts, plural_lexicon(counts)
    )
    return with_rank(
        materialize(lemmas), "place", [-col("n_occurrences"), "lemma"], start=1
    )


def token_id_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each document as 18 token IDs for models with a fixed input length, and save the vocabulary.

    The vocabulary is built from the untruncated text of the labelled documents.
    """
    out = JobOutput(spark, output_dir)
    documents = repartition_if_small(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    labels = read_table(spark, input_dir, "labels")
    tokens = unpunctuated_pieces("text")
    train_df = documents.where(bloom_might_contain(labels, "doc_id")).join(
        labels, "doc_id", "semi"
    )
    train_tokens = (
        token_rows(train_df, [], tokens)
        .select("token")
        .distinct()
        .withColumn("token", letters_only("token"))
    )
    vocabulary = out.table(
        "vocabulary",
        build_vocabulary(train_tokens, [_PLACEHOLDER, *STOP_WORDS], skip=40),
    )

    passthrough_cols = ["doc_id", "n_tokens"]
    sequence_length = 18
    tokenised_df = documents.withColumn("pieces", tokens).withColumn(
        "n_tokens", array_size("pieces")
    )
    leading_tokens = token_rows(
        tokenised_df,
        passthrough_cols,
        transform(F.slice("pieces", 1, sequence_length), letters_only),
    )
    return encode_sequences(
        leading_tokens, passthrough_cols, vocabulary, sequence_length
    )


JOBS = [text_csv_round_trip, top_words, lemma_counts, token_id_sequences]

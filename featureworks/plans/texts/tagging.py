"""Phrase chunking and entity tagging for tokenised text (one token per row)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from featureworks.functions.draws import holdout_split
from featureworks.models.features import filter_splits
from featureworks.models.text import WordTagger
from featureworks.operators.aggregates import aggregate, group_lookup, group_mode
from featureworks.operators.ensembles import unanimous_vote
from featureworks.operators.joins import enrich
from featureworks.operators.metrics import classification_metrics
from featureworks.operators.tagging import chunk_noun_phrases, pos_tag, repair_tags
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize

BEGIN = "B-indications"
INSIDE = "I-indications"
OUTSIDE = "O"


def _with_pos_tags(tokens: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add ``pos``, each word's most frequent part-of-speech tag in ``corpus``."""
    return pos_tag(tokens, group_mode(corpus, ["word"], "pos_label", "pos"))


def _with_tagged_token_count(tokens: DataFrame) -> DataFrame:
    """Add ``tagged_tokens``, the number of labelled tokens in the document, or null if there are none."""
    return enrich(
        tokens,
        group_lookup(
            tokens.dropna(subset="tag_label"), ["doc_id"], {"tagged_tokens": count("*")}
        ),
    )


def _noun_baseline_tag() -> Column:
    return when(col("pos") == "NN", BEGIN).otherwise(OUTSIDE)


def sentence_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag the noun phrases and runs of consecutive nouns in each sentence."""
    tokens = read_table(spark, input_dir, "word_tokens")
    pos_tagged_df = materialize(
        _with_pos_tags(tokens, tokens).select("token_id", "doc_id", "sent_id", "pos")
    )
    chunked_df = chunk_noun_phrases(
        pos_tagged_df, "pos", ["token_id"], by=["doc_id", "sent_id"]
    )
    return chunked_df.select("token_id", "chunk_tag", "chunk_length", "run_tag")


def phrase_tagging(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag nouns in unlabelled documents as entities, then merge adjacent ones into spans headed by the last token."""
    out = JobOutput(spark, output_dir)
    tokens = read_table(spark, input_dir, "word_tokens")
    unlabelled_df = _with_pos_tags(
        _with_tagged_token_count(tokens).where(col("tagged_tokens").isNull()), tokens
    )
    initial_tags = materialize(
        unlabelled_df.select(
            "token_id", "doc_id", "pos", _noun_baseline_tag().alias("first_tag")
        )
    )
    tags = out.table(
        "tags",
        repair_tags(
            initial_tags,
            "first_tag",
            "final_tag",
            ["token_id"],
            ["doc_id"],
            keep="last",
        ),
    )
    out.csv("first_tags", tags.select("token_id", "doc_id", "first_tag"))
    out.csv("repaired_tags", tags.select("token_id", "doc_id", "final_tag"))
    return tags


def tagger_vote(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag a token as the start of an entity only when the noun baseline and a trained tagger agree."""
    out = JobOutput(spark, output_dir)
    tokens = read_table(spark, input_dir, "word_tokens")
    baseline_tags = _with_pos_tags(tokens, tokens).select(
        "token_id", _noun_baseline_tag().alias("noun_tag")
    )

    split = holdout_split(["doc_id"], "tagged_tokens", valid_share=0.2).alias("split")
    split_df = materialize(
        _with_tagged_token_count(tokens).select("token_id", "word", "tag_label", split)
    )
    train_df = filter_splits(split_df, "train").where(
        col("tag_label").isin(BEGIN, INSIDE, OUTSIDE)
    )
    model_tags = WordTagger.fit(train_df, "word", "tag_label").tag(
        split_df, "model_tag", default=OUTSIDE
    )

    vote = unanimous_vote(["noun_tag", "model_tag"], BEGIN, default=OUTSIDE)
    ensemble_df = materialize(
        baseline_tags.join(model_tags.drop("word"), "token_id").withColumn(
            "voted_tag", vote
        )
    )
    begin_flags = [
        (col(name) == BEGIN).cast("int") for name in ["tag_label", "voted_tag"]
    ]
    out.report(
        "valid_f1",
        aggregate(
            filter_splits(ensemble_df, "valid"),
            [],
            classification_metrics(*begin_flags),
        ),
    )
    out.csv("tags", filter_splits(ensemble_df, "test").select("token_id", "voted_tag"))
    return ensemble_df.select("token_id", "noun_tag", "split", "model_tag", "voted_tag")


JOBS = [sentence_chunks, phrase_tagging, tagger_vote]

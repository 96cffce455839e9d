"""Sequence tagging for DataFrames with one token per row. Documents and sentences may be of any length."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, struct, when

from featureworks.functions.columns import col, cols, alias_columns
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import OrderedRows


def pos_tag(
    tokens: DataFrame,
    lexicon: Lookup,
    suffix_rules: Mapping[str, str] | None = None,
    default_tag: str = "NN",
) -> DataFrame:
    """Add each word's part-of-speech tag from the lexicon, ignoring context.

    Out-of-vocabulary words get the tag of the first matching suffix rule, falling back to ``default_tag``.
    Null words are tagged ``SYM``.
    """
    (word,), (tag_col,) = cols(lexicon.keys), lexicon.values
    fallback = when(word.isNull(), "SYM")
    for suffix, tag in (suffix_rules or {}).items():
        fallback = fallback.when(word.endswith(suffix), tag)
    return enrich(tokens, lexicon).withColumn(
        tag_col, coalesce(col(tag_col), fallback.otherwise(default_tag))
    )


def repair_tags(
    tokens: DataFrame,
    tag_col: str,
    output_col: str,
    order_by: Sequence[str],
    by: Sequence[str],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Merge consecutive identical ``B-`` tags into one entity by changing all but the first (or last) to ``I-``."""
    ordered = OrderedRows.of(tokens, order_by, by)
    add_neighbour = {"first": ordered.previous, "last": ordered.following}[keep]
    rows = add_neighbour({"_neighbour": coalesce(col(tag_col), lit(""))}).rows
    inside_tag = regexp_replace(col(tag_col), "^B", "I")
    repaired = when(col(tag_col) == F.col("_neighbour"), inside_tag).otherwise(
        col(tag_col)
    )
    return rows.withColumn(output_col, repaired).drop("_neighbour")


def chunk_noun_phrases(
    tokens: DataFrame, pos_col: str, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Assign BIO tags to ``DT? JJ* NN`` phrases and to runs of ``NN`` within each group.

    Adds ``chunk_tag``, ``chunk_length`` (0 outside a phrase) and ``run_tag``. Only adjectives can repeat
    within a phrase, so the only context a token needs is the nearest non-adjective on each side.
    """
    tag, index = col(pos_col), F.col("_place")
    non_adjective = when(
        ~tag.eqNullSafe("JJ"), struct(tag.alias("pos"), index.alias("place"))
    )
    rows = (
        OrderedRows.of(tokens, order_by, by, chained=True)
        .sum_before({"_place": lit(1)})
        .previous({"_left": non_adjective})
        .following({"_right": non_adjective})
        .rows
    )
    left = F.col("_left")
    right = F.col("_right")
    is_noun = tag == "NN"
    start = (
        when(tag == "DT", index)
        .when(left["pos"] == "DT", left["place"])
        .otherwise(coalesce(left["place"] + 1, lit(0)))
    )
    end = when(is_noun, index).when(
        tag.isin("DT", "JJ") & (right["pos"] == "NN"), right["place"]
    )
    follows_noun = (left["pos"] == "NN") & (left["place"] == index - 1)
    chunk_cols = {
        "chunk_tag": when(end.isNull(), "O").when(index == start, "B").otherwise("I"),
        "chunk_length": coalesce(end - start + 1, lit(0)).cast("int"),
        "run_tag": when(is_noun & follows_noun, "I").when(is_noun, "B").otherwise("O"),
    }
    return rows.select(*cols(tokens.columns), *alias_columns(chunk_cols))

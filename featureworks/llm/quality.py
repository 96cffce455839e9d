"""Document quality filtering: two base checks, followed by a decision list learned from labelled documents.

All checks are native Spark expressions, so evaluating a corpus takes a single scan with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from featureworks.functions.columns import alias_columns
from featureworks.llm.decision_lists import DecisionList, learn_decision_list
from featureworks.llm.expressions import (
    WORD_PATTERN,
    let,
    split_lines,
    extract_matches,
    null_to_empty,
)
from featureworks.llm.rows import optimizer_barrier, unwrap_rows, wrap_rows
from featureworks.sources.workspace import Scratch

# Features available to the rules in addition to the word count, as (numerator, denominator) column pairs.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a text, all 0 if it is null. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and ``n_capitals`` the
    uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    text = null_to_empty(text)

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                _word_trigrams(words), _count_words_in_repeated_trigrams
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *alias_columns(
                {name: count.cast("bigint") for name, count in stats.items()}
            )
        )

    nonblank = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(nonblank, lambda lines: build_stats(words, lines)),
    )


def _word_trigrams(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words, lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2])
    )


def _count_words_in_repeated_trigrams(triples: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def count_words(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(ordered, i - 1)
            after = get(ordered, i + 1)
            return (entry["triple"] == before["triple"]) | (
                entry["triple"] == after["triple"]
            )

        positions = transform(
            F.filter(ordered, is_duplicate)["at"], lambda i: array(i, i + 1, i + 2)
        )
        return size(array_distinct(flatten(positions)))

    indexed = transform(
        triples, lambda trigram, i: struct(trigram.alias("triple"), i.alias("at"))
    )
    return when(size(array_distinct(triples)) == size(triples), 0).otherwise(
        let(sort_array(indexed), count_words)
    )


def _apply_base_checks(
    docs: DataFrame, min_words: int, max_repeat_percent: int
) -> DataFrame:
    stats_df = wrap_rows(docs, optimizer_barrier(text_statistics(col("text"))))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return stats_df.withColumn("base_failed", failed)


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: try_divide(*operands) for name, operands in RATIOS.items()}
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DecisionList:
    """Learn rules that flag low-quality documents among those passing the base checks of ``evaluate_quality``.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 (poor) or 1. Other values and null ids are ignored, and an id
    with multiple labels takes the lowest. At most ``max_examples`` labels are sampled by id hash, which keeps them
    small enough to broadcast. No rules are learned unless the labelled documents include both classes.
    """
    valid_labels = labels.where(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("poor")
    )
    sampled_labels = doc_labels.orderBy(
        xxhash64(lit("examples"), "doc_id"), "doc_id"
    ).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    train_df = _with_ratios(
        _apply_base_checks(labelled, min_words, max_repeat_percent)
    ).where(~col("base_failed"))
    features = ["n_words", *RATIOS]
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(
            train_df.select("row.doc_id", "row.poor", *features).hint("rebalance")
        )
        return learn_decision_list(examples, features, "poor", "doc_id")


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``text_statistics`` counts and the ``base_failed``, ``kept`` and ``rejected_by`` columns.

    A text fails the base checks if it has fewer than ``min_words`` words (null and empty texts have none), or if more
    than ``max_repeat_percent`` of its words are in repeated trigrams. Otherwise it is kept unless it matches a rule;
    ``rejected_by`` holds the first match. Rows are evaluated independently, so null and duplicate ids have no effect,
    and empty input gives empty output. Input columns are preserved unless an output column has the same name.
    """
    checked = _apply_base_checks(docs, min_words, max_repeat_percent)
    matched_rule = when(~col("base_failed"), rules.first_match)
    result_cols = {
        "kept": ~col("base_failed") & matched_rule.isNull(),
        "rejected_by": matched_rule,
    }
    return unwrap_rows(
        _with_ratios(checked),
        {name: name for name in checked.drop("row").columns} | result_cols,
    )


def filter_by_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    evaluated = evaluate_quality(
        wrap_rows(docs, col("text")), rules, min_words, max_repeat_percent
    )
    return unwrap_rows(evaluated.where("kept"), {})

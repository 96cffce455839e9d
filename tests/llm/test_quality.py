import math
import random
from collections import Counter

from pyspark.sql.functions import lit, pmod, xxhash64

from featureworks.llm.decision_lists import Condition, DecisionList, learn_decision_list
from featureworks.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.frames import collect_by_key, make_df, get_executed_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_long_texts():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n\n\na b\na b \n \n ",
        "<b>#1 & 50%</b> | $5*",
    ]
    texts.append(random_text(rng, 150_000, vocabulary=60))
    texts += [
        "".join(
            rng.choices(["a", "b", "é ", " ", "\n", "\t", "#"], k=rng.randrange(400))
        )
        for _ in range(60)
    ]
    evaluated_df = evaluate_quality(documents(enumerate(texts)), DecisionList())
    assert collect_by_key(evaluated_df, "doc_id", *COUNT_COLUMNS) == dict(
        enumerate(map(counted_by_hand, texts))
    )
    assert evaluated_df.where("kept = base_failed").isEmpty()


def test_base_checks_at_threshold_boundaries():
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:30] + ["x"] * 30,
        unique_words[:29] + ["x"] * 31,
    ]
    evaluated_df = evaluate_quality(
        documents(enumerate(map(" ".join, texts))), DecisionList()
    )
    assert collect_by_key(evaluated_df, "doc_id", "kept") == {
        0: False,
        1: True,
        2: True,
        3: False,
    }


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = random.Random(2)
    points = [
        (n, rng.random(), rng.uniform(-1, 1), rng.choice([None, rng.random()]))
        for n in range(4000)
    ]
    true_labels = {n: (x > 0.5 and y <= -0.25) or x <= 0.125 for n, x, y, _ in points}
    rows = [
        (*point, true_labels[point[0]] != (rng.random() < 0.03)) for point in points
    ]
    examples_df = make_df(
        "id bigint, x double, y double, noise double, bad boolean", rows
    )
    model = learn_decision_list(
        examples_df.where("id < 3000"), ["noise", "x", "y"], "bad", "id"
    )
    assert sorted(
        sorted({condition.feature for condition in rule}) for rule in model.rules
    ) == [["x"], ["x", "y"]]
    predictions = collect_by_key(
        examples_df.where("id >= 3000"), "id", model.first_match.isNotNull()
    )
    assert (
        sum(predicted == true_labels[n] for n, predicted in predictions.items()) > 980
    )


def test_returns_first_matching_rule_and_missing_values_never_match():
    rules = DecisionList(
        (
            (Condition("x", True, 5.0),),
            (Condition("x", True, 1.0), Condition("x", False, 9.0)),
        )
    )
    actual = values(
        make_df("x double", [7.0, 2.0, 1.0, None, float("nan")]), rules.first_match
    )
    assert actual == ["x > 5.0", "x > 1.0 AND x <= 9.0", None, None, None]


def test_learned_rules_generalize_to_unseen_documents():
    rng = random.Random(3)
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", "### ")}
    docs = documents(
        (n, corruptions.get(n % 5, str)(random_text(rng, rng.randrange(60, 200))))
        for n in range(500)
    )
    labels = [(n, int(n % 5 > 1)) for n in range(300)] + [
        (None, 0),
        (2, None),
        (3, 7),
        (0, 1),
        (9999, 0),
    ]
    evaluated_df = evaluate_quality(
        docs,
        learn_quality_rules(docs, make_df(LABELS_SCHEMA, labels), max_examples=250),
    )
    assert collect_by_key(evaluated_df, "doc_id", "kept") == {
        n: n % 5 > 1 for n in range(500)
    }
    assert not any(
        operator in get_executed_plan(evaluated_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_preserves_rows_with_null_ids_duplicate_ids_and_conflicting_columns():
    text = random_text(random.Random(4), 80)
    docs = with_conflicting_columns(
        documents([(1, text), (1, text), (None, text), (2, None)])
    )
    docs = docs.withColumns({"kept": lit("mine"), "N_WORDS": lit(-1)})
    rules = learn_quality_rules(docs, make_df(LABELS_SCHEMA, []))
    filtered_df = filter_by_quality(docs, rules)
    assert rules == DecisionList() and filtered_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in filtered_df.collect()] == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    evaluated_rows = evaluate_quality(docs, rules).collect()
    assert_conflicting_columns_preserved(evaluated_rows)
    assert [(row.n_words, row.kept) for row in evaluated_rows] == [(80, True)] * 3 + [
        (0, False)
    ]


def test_empty_input_returns_no_rows():
    assert (
        evaluate_quality(
            documents([]),
            learn_quality_rules(documents([]), make_df(LABELS_SCHEMA, [(1, 0)])),
        ).count()
        == 0
    )


def test_first_condition_maximizes_gain_over_all_thresholds():
    rng = random.Random(5)
    rows = [(n, rng.randrange(1, 9), rng.randrange(1, 9)) for n in range(900)]
    rows = [
        (n, a, b, rng.random() < (0.9 if a > 5 and b < 7 else 0.05)) for n, a, b in rows
    ]
    examples_df = make_df("id bigint, a int, b int, bad boolean", rows)
    grow_set = examples_df.where(pmod(xxhash64("id"), lit(3)) != 0).collect()

    def foil_gain(covered: list) -> float:
        n_bad = sum(row.bad for row in covered)
        return (
            n_bad
            * math.log2(
                n_bad / len(covered) * len(grow_set) / sum(row.bad for row in grow_set)
            )
            if n_bad
            else 0
        )

    def get_covered_rows(feature: str, above: bool, threshold: float) -> list:
        return [row for row in grow_set if (row[feature] > threshold) == above]

    candidates = [
        get_covered_rows(name, above, threshold)
        for name in "ab"
        for above in (False, True)
        for threshold in range(1, 8)
    ]
    first = learn_decision_list(examples_df, ["a", "b"], "bad", "id").rules[0][0]
    assert get_covered_rows(first.feature, first.above, first.threshold) == max(
        candidates, key=foil_gain
    )

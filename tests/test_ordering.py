import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
)

from featureworks.operators.ordering import (
    OrderedRows,
    first_per_key,
    forward_fill,
    top_k_per_group,
    with_rank,
)
from featureworks.operators.positions import slice_rows
from featureworks.operators.quantiles import exact_quantiles
from featureworks.operators.tagging import chunk_noun_phrases, repair_tags
from tests.frames import collect_by_key, make_df, get_executed_plan, values


@pytest.mark.parametrize("by", [[], ["g"]])
def test_range_partitioned_scans_match_window_functions(by):
    rng = random.Random(0)
    groups = ["hot"] * 40 + [None] * 20 + [f"g{i}" for i in range(60)]
    rows = [
        (rng.random(), rng.choice(groups), i if rng.random() < 0.02 else None)
        for i in range(3000)
    ]
    df = make_df("o double, g string, v int", rows)
    ordered = (
        OrderedRows.of(df, ["o"], by)
        .sum_before({"s": "v"})
        .previous({"p": "v"})
        .following({"f": "v"})
    )

    def preceding_window(order):
        return (
            Window.partitionBy(*by)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    window_exprs = [
        coalesce(F.sum("v").over(preceding_window("o")), lit(0)),
        last("v", True).over(preceding_window("o")),
        last("v", True).over(preceding_window(desc("o"))),
    ]
    assert collect_by_key(ordered.rows, "o", "s", "p", "f") == collect_by_key(
        df, "o", *window_exprs
    )


def test_with_rank_distributes_large_group_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_rank(
            spark.range(20_000).withColumn("g", lit("all")), "r", ["id"], by=["g"]
        )
        actual = ranked_df.select(
            "id", "r", spark_partition_id().alias("task")
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (actual.id == actual.r).all()
    assert actual.task.value_counts().max() < len(actual) / 3


def test_with_rank_orders_strings_by_code_point_with_nulls_first():
    expected_order = [None, "", " ", "B", "a", "é", "\uffff", "😀"]
    ranked_df = with_rank(
        make_df("t string", reversed(expected_order)), "r", ["t"], start=1
    )
    assert collect_by_key(ranked_df, "r", "t") == dict(
        enumerate(expected_order, start=1)
    )


def test_with_rank_handles_empty_dataframe():
    assert with_rank(make_df("x int", []), "r", ["x"]).count() == 0


def test_forward_fill_leaves_leading_nulls():
    df = make_df("id int, x int", enumerate([None, 1, None, 3]))
    assert collect_by_key(forward_fill(df, ["x"], ["id"]), "id", "x") == {
        0: None,
        1: 1,
        2: 1,
        3: 3,
    }


def test_first_per_key_preserves_nulls():
    df = make_df("k int, t int, x string", [(1, 2, "later"), (1, 1, None)])
    assert collect_by_key(
        first_per_key(df, ["k"], ["t"], n=count("*")), "k", "x", "n"
    ) == {1: (None, 2)}


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(3000).withColumn("g", col("id") % 2)
    top_df = top_k_per_group(df, ["g"], [-col("id")], 1)
    assert collect_by_key(top_df, "g", "id") == {0: 2998, 1: 2999}
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(top_df))
    assert top_k_per_group(df, ["g"], ["id"], 1200).count() == 2400


def test_slice_rows_handles_boundaries_within_duplicates():
    df = make_df(
        "a int, b string",
        [(None, "x"), (1, "y"), (1, "y"), (1, "y"), (1, "z"), (2, "w"), (2, "w")],
    )
    actual = collect_by_key(
        slice_rows(df, ["a", "b"], 2, 6), "b", "first_row_no", "last_row_no", "n_rows"
    )
    assert actual == {"y": (2, 3, 2), "z": (4, 4, 1), "w": (5, 5, 1)}


def test_exact_quantiles_match_numpy_across_distributions():
    rng = np.random.default_rng(0)
    columns = {
        "plain": rng.normal(size=5001),
        "tied": rng.choice([-0.0, 0.0, 1.0, 7.0], 5001),
        "wide": rng.choice([-1, 1], 5001) * 10.0 ** rng.uniform(-300, 300, 5001),
        "narrow": np.append(1 + rng.integers(0, 3000, 5000) * 2.0**-52, 1.001),
    }
    df = make_df(
        ", ".join(f"{name} double" for name in columns),
        np.column_stack(list(columns.values())).tolist(),
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    expected = {
        name: np.quantile(column, probabilities).tolist()
        for name, column in columns.items()
    }
    assert exact_quantiles(df, list(columns), probabilities) == expected


def test_exact_quantiles_interpolate_and_ignore_non_finite_values():
    df = make_df(
        "x double, nothing int",
        [(value, None) for value in [0.0, 0.0, 4.0, 10.0, math.nan, math.inf]],
    )
    assert exact_quantiles(df, df.columns, [0.5, 0.75]) == {
        "x": [2.0, 5.5],
        "nothing": [None, None],
    }


@pytest.mark.parametrize("keep, expected", [("first", "BIIOB"), ("last", "IIBOB")])
def test_repair_tags_merges_consecutive_begin_tags(keep, expected):
    df = make_df(
        "id int, doc int, tag string",
        [(n, 1, tag) for n, tag in enumerate("BBBOB")] + [(5, 2, "B")],
    )
    repaired_df = repair_tags(df, "tag", "fixed", ["id"], ["doc"], keep).orderBy("id")
    assert "".join(values(repaired_df, "fixed")) == expected + "B"


def test_noun_phrase_chunks_match_regex_on_long_sentence():
    rng = random.Random(1)
    letters = "".join(
        rng.choices(["D", "J", "N", "V", "J" * 300], [20, 20, 30, 20, 1], k=600)
    )
    pos_tags = {"D": "DT", "J": "JJ", "N": "NN", "V": "NNS"}
    df = make_df(
        "id int, s int, pos string",
        [(3 * n, 1, pos_tags[letter]) for n, letter in enumerate(letters)],
    )
    expected = dict.fromkeys(range(0, 3 * len(letters), 3), ("O", 0))
    for chunk in re.finditer("D?J*N", letters):
        expected |= {
            3 * n: ("I" if n > chunk.start() else "B", len(chunk[0]))
            for n in range(*chunk.span())
        }
    assert (
        collect_by_key(
            chunk_noun_phrases(df, "pos", ["id"], ["s"]),
            "id",
            "chunk_tag",
            "chunk_length",
        )
        == expected
    )

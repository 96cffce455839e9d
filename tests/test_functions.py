import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from featureworks.functions import categories, dates, draws, numbers
from featureworks.functions.columns import binary_label, finite, alias_columns
from tests.frames import make_df, values


def test_non_finite_values_and_non_binary_labels_become_null():
    df = make_df("`a.b c` double", [1.0, 2.0, math.nan, math.inf, -math.inf, None])
    assert values(df, finite("a.b c")) == [1.0, 2.0, None, None, None, None]
    assert values(df, binary_label("a.b c")) == [1.0, None, None, None, None, None]


def test_clip_keeps_nulls():
    df = make_df("x int", [-1, None, 25])
    assert values(df, numbers.clip("x", 0, 20)) == [0, None, 20]
    assert values(df, numbers.clip("x", highest=20)) == [-1, None, 20]


def test_bucketize_uses_right_closed_intervals():
    df = make_df("x double", [210.0, 380.0, 380.01, None])
    assert values(df, numbers.bucketize("x", [210, 380], ["low", "mid", "high"])) == [
        "low",
        "mid",
        "high",
        None,
    ]
    with pytest.raises(ValueError):
        numbers.bucketize("x", [1], ["only"])


def test_set_where_applies_last_matching_rule():
    rules = [(col("x") > 1, 10), (col("x") > 2, 20)]
    assert values(make_df("x int", [1, 2, 3, None]), numbers.set_where("x", rules)) == [
        1,
        10,
        20,
        None,
    ]


def test_to_counts_rounds_to_non_negative_integers():
    df = make_df("x double", [-3.0, 0.5, 1.5, 2.7, None])
    assert values(df, numbers.to_counts("x")) == [0, 0, 1, 2, None]
    assert values(df, numbers.to_counts("x", "nearest")) == [0, 0, 2, 3, None]


def test_argmax_label_returns_first_label_on_tie():
    df = make_df("p array<double>", [[0.1, 0.4, 0.4], None])
    assert values(df, numbers.argmax_label("p", ["a", "b", "c"])) == ["b", None]


def test_undo_class_weight_recovers_unweighted_probability():
    assert values(
        make_df("p double", [0.0, 0.5, 1.0]), numbers.undo_class_weight("p", 9)
    ) == [0.0, 0.1, 1.0]


def test_parse_date_requires_exact_format_match():
    cases = {
        "31/12/68": date(2068, 12, 31),
        "01/01/69": date(1969, 1, 1),
        "29/02/00": date(2000, 2, 29),
        "2099-1-02": date(2099, 1, 2),
    } | dict.fromkeys(
        ["29/02/01", "1/02/18", "01/02/18\n", "2018-001-1", "+2018-1-1", "", None]
    )
    assert values(
        make_df("t string", cases), dates.parse_date("t", "dd/MM/yy", "yyyy-M-d")
    ) == list(cases.values())


def test_parse_timestamp_preserves_time_in_session_timezone_dst_gap():
    parsed = dates.parse_timestamp("t", "dd-MM-yyyy HH:mm")
    df = make_df("t string", ["12-03-2023 02:30", "12-03-2023 25:00", "soon"])
    assert values(df, parsed) == [datetime(2023, 3, 12, 2, 30), None, None]
    assert values(df, dates.hour_start(parsed)) == [
        datetime(2023, 3, 12, 2),
        None,
        None,
    ]


def test_date_parts_match_pandas():
    days = pd.date_range("2019-12-25", "2021-01-05")
    parts = dates.date_parts("d", dates.CALENDAR_PARTS + dates.BOUNDARY_FLAGS)
    actual = make_df("d date", days.date).select(*alias_columns(parts)).toPandas()
    assert actual.pop("week").tolist() == days.isocalendar().week.tolist()
    for part in actual:
        assert actual[part].tolist() == list(
            getattr(days, f"is_{part}" if part in dates.BOUNDARY_FLAGS else part)
        )


def test_next_period_rolls_over_at_year_end():
    assert values(make_df("p int", [201711, 201712]), dates.next_period("p")) == [
        201712,
        201801,
    ]


def test_cross_columns_avoids_key_collisions():
    df = make_df(
        "a string, b string",
        [("1", "23"), ("12", "3"), (None, "1"), ("1", None), ("null", "1")],
    )
    assert len(set(values(df, categories.cross_columns("a", "b")))) == 5


def test_multi_hot_requires_exact_tag_match():
    df = make_df("t string", ["home|x", "homeoffice||", None])
    assert values(df, categories.multi_hot("t", ["home"], "|")["t_home"]) == [1, 0, 0]
    assert values(df, categories.tag_count("t", "|")) == [2, 3, None]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    samples = (
        spark.range(20_000)
        .select(draws.uniform(["id"], 1), draws.uniform(["id"], 2))
        .toPandas()
        .to_numpy()
    )
    assert np.abs(np.sort(samples[:, 0]) - np.linspace(0, 1, len(samples))).max() < 0.02
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.03
    with pytest.raises(ValueError):
        draws.random_split(["id"], {"train": 0.5, "test": 0.4})


@pytest.mark.parametrize("size", [1, 2, 30, 97])
def test_permute_rank_returns_valid_permutation(spark, size):
    permuted = draws.permute_rank("id", lit(size), lit(2), count=3, seed="test")
    assert sorted(values(spark.range(size), permuted)) == list(range(size))

import math

import pytest
from pyspark.sql.functions import col

from featureworks.operators import missing
from featureworks.operators.aggregates import (
    distinct_levels,
    add_leave_one_out_mean,
    add_row_stats,
)
from featureworks.operators.encoders import (
    TargetEncoder,
    count_encoding,
    label_decoding,
    label_encoding,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.scaling import fit_scales, quantile_bins
from tests.frames import collect_by_key, make_df, values


def test_label_encoding_uses_native_sort_order_and_round_trips(spark, tmp_path):
    label_encoding(make_df("x int", [10, 2, None, 2]), "x", "code").save(str(tmp_path))
    encoding = Lookup.load(spark, str(tmp_path))
    encoded_df = enrich(
        enrich(make_df("x int", [10, 2, None, 5]), encoding),
        label_decoding(encoding, "back"),
    )
    assert collect_by_key(encoded_df, "x", "code", "back") == {
        10: (1, 10),
        2: (0, 2),
        None: (-1, None),
        5: (-1, None),
    }


def test_count_encodings():
    df = make_df("x string", ["b", "b", "c", "a", None])
    lookup_df = count_encoding(
        df, ["x"], count="n", frequency="f", relative="r", rank="k"
    ).table
    expected = {"b": (2, 0.4, 1.0, 0), "a": (1, 0.2, 0.5, 1), "c": (1, 0.2, 0.5, 2)}
    assert collect_by_key(lookup_df, "x", "n", "f", "r", "k") == expected
    assert collect_by_key(
        count_encoding(df, ["x"], rank="k", rarest_first=True).table, "k", "x"
    ) == {0: "c", 1: "a", 2: "b"}


def test_target_encoding_uses_out_of_fold_means(spark, tmp_path):
    train_rows = [("a", 0, 1), ("a", 1, 0), ("a", 1, 1), ("b", 0, 0)]
    rows = train_rows + [(value, None, None) for value in ["a", "b", "unseen", None]]
    df = make_df(
        "id int, x string, fold int, y int",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )
    TargetEncoder.fit(df, {"mean": "x"}, "y", folds=2, smoothing=2).save(
        spark, str(tmp_path)
    )
    encoded_df = TargetEncoder.load(spark, str(tmp_path)).transform(df).orderBy("id")
    assert values(encoded_df, "mean") == pytest.approx(
        [1 / 2, 2 / 3, 2 / 3, 1 / 2, 0.6, 1 / 3, None, None]
    )


def test_swapping_labels_within_fold_does_not_change_its_encodings():
    def encode_fold(first_label: int) -> dict:
        df = make_df(
            "x string, fold int, y int",
            [
                ("a", 0, first_label),
                ("b", 0, 1 - first_label),
                ("a", 1, 1),
                ("b", 1, 0),
            ],
        )
        return collect_by_key(
            TargetEncoder.fit(df, {"mean": "x"}, "y", folds=2)
            .transform(df)
            .where("fold = 0"),
            "x",
            "mean",
        )

    assert encode_fold(0) == encode_fold(1)


def test_leave_one_out_mean_excludes_current_row():
    df = make_df(
        "id int, k int, y int",
        [(1, 1, 1), (2, 1, 0), (3, 1, None), (4, 2, 1), (5, None, 1), (6, None, 1)],
    )
    assert values(add_leave_one_out_mean(df, ["k"], "y", "m").orderBy("id"), "m") == [
        0.0,
        1.0,
        0.5,
        None,
        None,
        None,
    ]


def test_scalers_on_varying_constant_and_empty_columns():
    df = make_df(
        "x int, same double, nothing double",
        [(1, 0.1, math.nan), (3, 0.1, None), (None, 0.1, None)],
    )
    scales = fit_scales(df, df.columns).values()
    assert [values(df, scale.standard) for scale in scales] == [
        [-1, 1, None],
        [0, 0, 0],
        [None] * 3,
    ]
    assert [values(df, scale.min_max) for scale in scales] == [
        [0, 1, None],
        [None] * 3,
        [None] * 3,
    ]


def test_bins_are_right_closed_and_edges_are_deduplicated():
    df = make_df("x int", [0, 0, 0, 0, 0, 5, 5, 10, 10, None])
    assert values(df, fit_scales(df, ["x"])["x"].equal_width_bins(2).index) == [
        0
    ] * 7 + [1, 1, None]
    assert quantile_bins(df, ["x"], 4)["x"].edges == [0, 5, 10]


def test_fill_values_and_indicators():
    df = make_df("x double", [4.0, 4.0, 1.0, 1.0, 20.0, None])
    fill_values = [
        missing.fit_fill_values(df, ["x"], strategy)["x"]
        for strategy in ("mean", "median", "mode")
    ]
    assert fill_values == [6, 4, 1]
    assert tuple(missing.fill_constants(df, {"x": 9}, indicate=["x"]).tail(1)[0]) == (
        9,
        1,
    )


def test_nullifies_sentinels_and_replaces_zeros_with_median():
    df = make_df("x double", [0.0, 0.0, 4.0, 10.0, -1.0, math.inf])
    cleaned_df = missing.nullify(df, {"x": -1})
    assert values(
        missing.replace_with_median(cleaned_df, ["x"], lambda x: x == 0), "x"
    ) == [2, 2, 4, 10, None, None]


def test_group_imputation_skips_null_keys_and_all_null_groups():
    rows = [
        (1, "a", 1.0, "z"),
        (2, "a", 3.0, "y"),
        (3, "a", None, None),
        (4, "b", None, None),
    ]
    df = make_df(
        "id int, k string, x double, c string",
        [*rows, (5, None, 7.0, "q"), (6, None, None, None)],
    )
    imputed = collect_by_key(
        missing.impute_category(missing.impute_by_group(df, ["x"], ["k"]), "c", ["k"]),
        "id",
        "x",
        "c",
    )
    assert [imputed[3], imputed[4], imputed[6]] == [
        (2.0, "y"),
        (None, None),
        (None, None),
    ]


def test_row_statistics_skip_nulls():
    df = add_row_stats(
        make_df("x array<double>", [[1.5, None, 2.5], [None, 4.0], [None]]), "x"
    )
    actual = collect_by_key(df, "n_known", "row_sum", "row_var")
    assert actual == {2: (4.0, 0.5), 1: (4.0, None), 0: (None, None)}


def test_distinct_levels_raises_when_cardinality_exceeds_limit(spark):
    with pytest.raises(ValueError, match="more than 3"):
        distinct_levels(spark.range(4), col("id"), at_most=3)


def test_multi_column_target_encoding_scans_input_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    records = [(n % 3, str(n % 4), None, n % 2, n % 5) for n in range(40)]
    df = make_df("a int, b string, c int, y int, fold int", records)
    columns = {f"{key}_mean": key for key in "abc"}
    encoder = TargetEncoder.fit(
        df.mapInArrow(count_rows, df.schema), columns, "y", folds=5
    )
    assert len(encoder.transform(df).collect()) == rows_scanned.value == 40

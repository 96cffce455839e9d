import re

import numpy as np
import pytest
from pyspark.sql.functions import array, col, when

from featureworks.operators import sampling
from tests.frames import collect_by_key, make_df, values


@pytest.fixture
def labelled(spark):
    """Return a DataFrame with 300 positive, 2,400 negative and 300 unlabelled rows."""
    last_digit = col("id") % 10
    return spark.range(3000).withColumn(
        "y", when(last_digit == 0, 1).when(last_digit < 9, 0)
    )


def test_folds_are_stratified_and_independent_of_partitioning(labelled):
    folds = collect_by_key(
        sampling.assign_folds(labelled, ["id"], 7, stratify="y"), "id", "y", "fold"
    )
    for label in (0, 1):
        assert (
            np.ptp(np.bincount([fold for y, fold in folds.values() if y == label])) <= 1
        )
    assert {fold for y, fold in folds.values() if y is None} == {None}
    assert (
        collect_by_key(
            sampling.assign_folds(labelled.repartition(3), ["id"], 7, stratify="y"),
            "id",
            "y",
            "fold",
        )
        == folds
    )


def test_stratified_holdouts_have_exact_size_and_low_overlap(labelled):
    ranked_df = sampling.shuffle_classes(labelled, ["id"], "y").where("y = 1")
    holdout_masks = np.array(
        values(ranked_df, array(*sampling.stratified_holdouts(4, share=0.2))), dtype=int
    )
    overlaps = holdout_masks.T @ holdout_masks
    assert (np.diag(overlaps) == 60).all() and np.triu(overlaps, 1).max() < 30


def test_class_weights(labelled):
    weights = collect_by_key(
        sampling.class_weights(labelled, "y").table,
        "y",
        "balanced_weight",
        "ratio_weight",
    )
    assert weights == {1: (4.5, 8.0), 0: (0.5625, 1.0)}


@pytest.mark.parametrize(
    "ratio, negatives, band", [(2, 600, 6), (100, 2400, 6), (0, 0, 6), (2, 600, 0)]
)
def test_undersampling_counts_are_exact_for_any_sort_band_width(
    labelled, monkeypatch, ratio, negatives, band
):
    monkeypatch.setattr(sampling, "_BAND_DEVIATIONS", band)
    sample_df = sampling.mark_undersampled(labelled, ["id"], "y", "kept", ratio).where(
        "kept"
    )
    assert sampling.class_counts(sample_df, "y") == (negatives, 300)


def test_shuffled_copies_permute_values_within_class_across_blocks(labelled):
    df = labelled.withColumns({"a": col("id"), "b": col("id")})

    def collect_copies(input_df):
        copies_df = sampling.shuffled_copies(
            input_df, ["id"], "y", ["a", "b"], {1: 2, 0: 1}, block_rows=100
        )
        return copies_df.orderBy("id", "copy_no").toPandas()

    actual = collect_copies(df)
    assert actual.groupby(["y", "copy_no"]).size().to_dict() == {
        (0, 1): 2400,
        (1, 1): 300,
        (1, 2): 300,
    }
    for _, group in actual.groupby(["y", "copy_no"]):
        assert sorted(group.a) == sorted(group.b) == sorted(group.id)
    # A single within-block permutation pass would leave about 30 rows with both values from the same source row.
    assert (actual.a == actual.b).sum() < 12
    assert actual.equals(collect_copies(df.repartition(3)))


def test_shuffled_copies_duplicate_single_row_class():
    df = make_df("id int, y int, a string", [(1, 1, None)])
    assert collect_by_key(
        sampling.shuffled_copies(df, ["id"], "y", ["a"], {1: 2}), "copy_no", "a"
    ) == {1: None, 2: None}


def test_each_permutation_pass_shuffles_once_without_random_columns(labelled, capsys):
    sampling.shuffled_copies(
        labelled.withColumn("a", col("id")), ["id"], "y", ["a"], {1: 2}
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    columns_per_pass = [
        set(re.findall(r"(\w+)#", columns))
        for columns in exchange_inputs
        if "copy_no" in columns
    ]
    assert columns_per_pass == [{"id", "y", "a", "copy_no", "_blocks"}] * 2


def test_shuffled_copies_are_deterministic_with_null_and_duplicate_ids():
    ids = [None, 1, *range(1, 11)]
    rows = [(n, 1, None, n) for n in ids] + [(11, None, None, 11), (12, 0, "x", 12)]
    df = make_df("id int, y int, g string, a int", rows)
    copies_df = sampling.shuffled_copies(
        df, ["id"], "y", ["a"], {1: 1, 0: 0}, by=["g"], block_rows=4
    ).orderBy("id", "a")
    assert values(copies_df, "id") == ids
    assert values(copies_df, "a") == [5, 1, 3, 2, 1, 9, 7, None, 8, 10, 6, 4]

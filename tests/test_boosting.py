import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from featureworks.functions.draws import random_fold, uniform
from featureworks.models import binning, blocks, boosting, learners, stopping
from featureworks.models.boosting import truncate_model
from featureworks.models.features import (
    FeatureSpace,
    feature_vector,
    label_column,
    build_training_matrix,
)
from featureworks.models.stopping import (
    Patience,
    early_stopping,
    make_holdout_splits,
    stop_then_refit,
)
from featureworks.models.trees import loss_curve
from featureworks.models.validation import (
    validate_and_refit,
    fit_stopping_on,
    fold_holdouts,
    model_auc,
)
from featureworks.sources.workspace import Scratch
from tests.frames import get_executed_plan, values
from tests.spark_jobs import count_jobs


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a three-partition training matrix with more rows than the bin-edge sample size.

    Includes a categorical feature and a zero-inflated numeric feature.
    """
    numeric_columns = {
        name: uniform(["id"], name, -1, 2) for name in ["a", "b", "c", "error"]
    }
    df = spark.range(15_000).withColumns(
        numeric_columns | {"kind": col("id") % 7, "fold": random_fold(["id"], 3)}
    )
    df = df.withColumn("b", greatest("b", lit(0.0)))
    label = F.abs("a") + col("b") * (col("kind") % 3) + col("error")
    features = FeatureSpace.fit(df, ["a", "b", "c"], ["kind"]).for_trees()
    return (
        build_training_matrix(df, ["id"], features, label, keep=["fold"])
        .repartition(3, "id")
        .checkpoint()
    )


@pytest.fixture(scope="module")
def classes(matrix):
    weight = (1 + col("id") % 3 / 7).alias("row_weight")
    return matrix.select(
        "features", "fold", label_column(col("label") > 2, classes=2), weight
    )


@pytest.fixture
def many_tasks(monkeypatch):
    monkeypatch.setattr(blocks, "_ROWS_WORTH_A_TASK", 2000)
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_STORED_MARGIN", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_PACKING", 3)
    monkeypatch.setattr(stopping, "_LOOKS_PER_PACKING", 2)


def _assert_equals_mllib(learner, df) -> None:
    estimator, train_df = learners.prepare_fit(learner, df)
    actual = learners.fit(learner, df)
    expected = estimator.fit(train_df)
    assert actual.totalNumNodes == expected.totalNumNodes
    np.testing.assert_allclose(
        *(values(learners.predict(model, df), "score") for model in (actual, expected))
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )


def test_boosted_trees_match_mllib_with_weights_categories_and_subsampling(
    matrix, classes, many_tasks
):
    params = {"rounds": 5, "max_depth": 3, "row_share": 0.7, "feature_share": 0.5}
    _assert_equals_mllib(learners.boosted_regressor(**params), matrix)
    _assert_equals_mllib(learners.boosted_classifier(**params), classes)


def test_deep_trees_with_many_bins_match_mllib(matrix):
    _assert_equals_mllib(
        learners.boosted_regressor(rounds=2, max_depth=9, bins=300), matrix
    )


def test_early_stopping_runs_one_job_per_level_for_all_folds_and_unpersists_rdds(
    spark, matrix
):
    def count_training_jobs(rounds: int) -> int:
        learner = learners.boosted_regressor(rounds=rounds, max_depth=2)
        splits = make_holdout_splits(matrix, fold_holdouts(3))
        return count_jobs(
            spark,
            lambda: early_stopping(
                learner, splits, Patience(4, min_gain=0, first_block=5)
            ),
        )

    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert count_training_jobs(9) - count_training_jobs(5) == 4 * 2 + 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("metric", ["loss", "auc"])
def test_per_round_metrics_are_exact_across_tasks_ties_and_repacking(
    classes, many_tasks, metric
):
    ((train_df, valid_df),) = make_holdout_splits(classes, fold_holdouts(1))
    learner = learners.boosted_classifier(rounds=6, max_depth=1)
    stopping_result = early_stopping(
        learner,
        [(train_df, valid_df), (train_df, valid_df.limit(0))],
        Patience(2, 0, 3),
        metric,
    )
    model = stopping_result.models[0]
    if metric == "auc":
        expected = [
            model_auc(truncate_model(model, rounds), valid_df) for rounds in range(1, 7)
        ]
    else:
        expected = loss_curve(model, valid_df)
    assert stopping_result.curves == [pytest.approx(expected, abs=1e-12), []]


def test_bagged_models_share_jobs_and_stop_independently(spark, matrix):
    def fit_bagged(rounds: int, df=matrix, patience=Patience()) -> list:
        learner = learners.boosted_regressor(rounds=rounds, max_depth=2)
        return fit_stopping_on(
            learner, df, [col("id") % 50 == 0, col("id") % 50 == 1], patience
        )

    assert (
        count_jobs(spark, lambda: fit_bagged(5))
        - count_jobs(spark, lambda: fit_bagged(2))
        == 3 * 2
    )
    inverted_holdout_df = matrix.withColumn(
        "label", when(col("id") % 50 == 0, 4 - col("label")).otherwise(col("label"))
    )
    results = fit_bagged(8, inverted_holdout_df, Patience(2, min_gain=0, first_block=3))
    assert [(result.best_round, len(result.curves[0])) for result in results] == [
        (1, 3),
        (8, 8),
    ]


def test_refit_shares_jobs_with_folds_and_matches_standalone_fit(spark, matrix):
    def run_refit(rounds: int) -> tuple:
        learner = learners.boosted_regressor(rounds=rounds, max_depth=2, row_share=0.8)
        return stop_then_refit(
            learner, matrix, fold_holdouts(2), Patience(2, min_gain=0, first_block=9)
        )

    assert (
        count_jobs(spark, lambda: run_refit(7))
        - count_jobs(spark, lambda: run_refit(4))
        == 3 * 2
    )
    model, stopping_result = run_refit(5)
    standalone_model = learners.fit(
        learners.boosted_regressor(
            rounds=stopping_result.best_round, max_depth=2, row_share=0.8
        ),
        matrix,
    )
    assert values(learners.predict(model, matrix), "score") == values(
        learners.predict(standalone_model, matrix), "score"
    )


def test_fold_rdds_are_unioned_once_for_all_passes(matrix, monkeypatch):
    union_calls = []
    original_union = SparkContext.union
    monkeypatch.setattr(
        SparkContext,
        "union",
        lambda sc, rdds: union_calls.append(rdds) or original_union(sc, rdds),
    )
    learner = learners.boosted_regressor(rounds=3, max_depth=2)
    learners.fit_concurrently(
        [(learner, matrix.where(~holdout)) for holdout in fold_holdouts(3)]
    )
    assert len(union_calls) == 1


def test_validation_and_final_models_share_one_job_per_level(spark, matrix):
    def count_training_jobs(rounds: int) -> int:
        return count_jobs(
            spark,
            lambda: validate_and_refit(
                learners.boosted_regressor(rounds=rounds, max_depth=2), df
            ),
        )

    df = matrix.withColumn("split", when(col("fold") > 0, "train").otherwise("valid"))
    assert count_training_jobs(5) - count_training_jobs(2) == 3 * 2


def test_binning_samples_without_deserializing_and_handles_dense_and_sparse_vectors(
    spark, matrix
):
    assert "SerializeFromObject" not in get_executed_plan(
        binning._sample_like_mllib(matrix, 0.1, seed=1)
    )
    vectors = [
        Vectors.dense(0, 2),
        Vectors.sparse(2, {1: 4}),
        Vectors.sparse(2, {}),
        Vectors.dense(1, 0),
    ]
    df = spark.createDataFrame(
        [(vector, 0.0, 1.0) for vector in vectors], ["features", "label", "row_weight"]
    )
    df = df.withMetadata("features", {"ml_attr": {"num_attrs": 2}})
    assert [edges.tolist() for edges in binning.Binning.fit(df, 8, seed=1).edges] == [
        [0.5],
        [1, 3],
    ]


def test_run_samples_rows_only_for_planned_trees_and_can_be_extended(spark, matrix):
    short_learner, long_learner = (
        learners.boosted_regressor(rounds=n, max_depth=1, row_share=0.5) for n in (2, 4)
    )
    with Scratch(spark) as scratch:
        run = boosting.BoostingRun(
            *learners.prepare_fit(short_learner, matrix), scratch
        )
        assert (
            run._rows.numbered.values().map(lambda block: len(block["drawn"])).first()
            == 1
        )
        models = run.grow_to(4).model, learners.fit(long_learner, matrix)
    np.testing.assert_array_equal(
        *(values(learners.predict(model, matrix), "score") for model in models)
    )


def _count_scans(spark, df, action) -> float:
    """Return how many times ``action`` scans ``df``, asserting that it leaves no new RDDs cached."""
    rows_scanned = spark.sparkContext.accumulator(0)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    scalar_df = df.select("id", "fold", "label", "row_weight")
    action(
        scalar_df.mapInArrow(count_rows, scalar_df.schema).select(
            "*", feature_vector(array("id"), 1)
        )
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    return rows_scanned.value / df.count()


@pytest.mark.parametrize("train", [fit_stopping_on, stop_then_refit])
def test_all_holdouts_share_one_training_matrix_scan(spark, matrix, train):
    learner = learners.boosted_regressor(rounds=1, max_depth=1)
    assert (
        _count_scans(spark, matrix, lambda df: train(learner, df, fold_holdouts(2)))
        == 1
    )

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from featureworks.functions.draws import random_fold, uniform
from featureworks.kernels import network
from featureworks.models import blocks, boosting, learners, linear
from featureworks.models.boosting import BoostingRun, truncate_model
from featureworks.models.clusters import assign_clusters, fit_centres
from featureworks.models.features import (
    FeatureSpace,
    category_sizes,
    label_column,
    build_training_matrix,
)
from featureworks.models.network import fit_neural_regressor
from featureworks.models.stopping import Patience, early_stopping, make_holdout_splits
from featureworks.models.trees import feature_importance, loss_curve, predict_unweighted
from featureworks.models.validation import (
    fit_per_holdout,
    fold_holdouts,
    model_auc,
    model_rmse,
    fit_predict_per_segment,
    predict_out_of_fold,
)
from featureworks.sources.workspace import Scratch
from tests.frames import collect_by_key, make_df, values
from tests.spark_jobs import count_jobs


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a training matrix with label ``abs(x)`` (null in every tenth row) and an irrelevant ``noise`` feature."""
    columns = {
        "x": uniform(["id"], "x", -1, 2),
        "noise": uniform(["id"], "noise"),
        "fold": random_fold(["id"], 2),
    }
    df = spark.range(4000).withColumns(columns)
    features = FeatureSpace.fit(df, ["x", "noise"]).for_trees()
    return build_training_matrix(
        df, ["id"], features, when(col("id") % 10 > 0, F.abs("x")), keep=["fold"]
    )


@pytest.fixture(scope="module")
def classes(matrix):
    return matrix.dropna().select(
        "features", "row_weight", label_column(col("label") > 1, classes=2)
    )


def test_loaded_feature_space_encodes_missing_and_unseen_values(spark, tmp_path):
    train_df = make_df(
        "x double, c string", [(1.0, "a"), (3.0, "b")] * 5 + [(None, "rare")]
    )
    FeatureSpace.fit(train_df, ["x"], ["c"]).save(spark, str(tmp_path / "space.json"))
    space = FeatureSpace.load(spark, str(tmp_path / "space.json"))
    test_df = make_df(
        "x double, c string",
        [(None, "b"), (float("inf"), "rare"), (99.0, None), (2.0, "unseen")],
    )
    assert [list(vector) for vector in values(test_df, space.for_trees())] == [
        [2, 2],
        [2, 3],
        [99, 0],
        [2, 4],
    ]
    standardised = [
        vector.toArray().tolist() for vector in values(test_df, space.standardised())
    ]
    assert standardised == [[0, 0, 1, 0], [0, 0, 0, 1], [97, 0, 0, 0], [0, 0, 0, 0]]


def test_models_learn_infrequent_category_from_small_dataset():
    levels = [level for level in range(1, 51) for _ in range(70 - level)]
    df = make_df(
        "id int, c int, y int",
        [(n, level, int(level == 40)) for n, level in enumerate(levels)],
    )
    space = FeatureSpace.fit(df, [], ["c"])
    stump = learners.boosted_regressor(rounds=1, max_depth=1)
    for features, learner in [
        (space.standardised(), learners.logistic_regression(1e-5)),
        (space.for_trees(), stump),
    ]:
        train_df = build_training_matrix(df, ["id"], features, "y", keep=["c"])
        assert set(
            values(
                learners.predict(learners.fit(learner, train_df), train_df).where(
                    "score > 0.5"
                ),
                "c",
            )
        ) == {40}
    assert learners.fit(stump, train_df.limit(5)).getNumTrees == 1


def test_categorical_is_treated_as_numeric_only_when_cardinality_exceeds_row_count(
    caplog,
):
    df = make_df("id int, wide int, narrow int", [(n, n, n % 2) for n in range(30)])
    matrix_df = build_training_matrix(
        df, ["id"], FeatureSpace.fit(df, [], ["wide", "narrow"]).for_trees(), "narrow"
    )
    _, train_df = learners.prepare_fit(
        learners.boosted_regressor(), matrix_df.where("id < 10")
    )
    assert category_sizes(train_df) == {1: 4} and "count as numbers" in caplog.text


def test_rejects_params_unsupported_by_mllib():
    with pytest.raises(TypeError):
        learners.boosted_classifier(l1_penalty=0.1)


def test_fit_without_labelled_rows_returns_constant_model(matrix, classes):
    regressor = learners.fit(
        learners.boosted_regressor(rounds=1), matrix.where("label IS NULL")
    )
    classifier = learners.fit(
        learners.boosted_classifier(rounds=1), classes.where(lit(False))
    )
    assert set(values(learners.predict(regressor, matrix), "score")) == {0.0}
    assert set(values(learners.predict(classifier, classes), "score")) == {0.5}


def test_truncated_model_matches_shorter_fit_after_save_and_load(matrix, tmp_path):
    full_model, short_model = (
        learners.fit(learners.boosted_regressor(rounds=n, max_depth=2), matrix)
        for n in (3, 2)
    )
    truncate_model(full_model, 2).save(str(tmp_path / "model"))
    loaded_model = GBTRegressionModel.load(str(tmp_path / "model"))
    assert values(learners.predict(loaded_model, matrix), "score") == values(
        learners.predict(short_model, matrix), "score"
    )
    assert feature_importance(loaded_model, ["x", "noise"]) == [
        {"feature": "x", "n_splits": 6, "gain_share": 1.0},
        {"feature": "noise", "n_splits": 0, "gain_share": 0.0},
    ]


def test_stopping_point_respects_patience_and_picks_earliest_best_round():
    assert Patience(2, min_gain=0).stopping_point([3, 2, 2, 2.5, 1]) == (2, 4)
    assert Patience(3, min_gain=0).stopping_point([3, 2, 2, 2.5, 1]) == (5, None)
    assert Patience(2, min_gain=0.1).stopping_point([3, 2, 1.9, 1.85, 1]) == (2, 4)


@pytest.mark.parametrize("loss", ["squared", "absolute", "logistic"])
def test_resumed_boosting_matches_single_fit_and_keeps_learning_rate(
    spark, matrix, loss, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_STORED_MARGIN", 2)
    df, params = matrix.dropna().coalesce(1), {
        "rounds": 6,
        "learning_rate": 0.08,
        "max_depth": 1,
    }
    if loss == "logistic":
        is_positive = col("label") / 8 > uniform(["id"], "outcome")
        df, learner = df.withColumn(
            "label", is_positive.cast("double")
        ), learners.boosted_classifier(**params)
    else:
        learner = learners.boosted_regressor(loss, **params)
    with Scratch(spark) as scratch:
        run = BoostingRun(*learners.prepare_fit(learner, df), scratch)
        assert run.grow_to(2).getNumTrees == 2
        run.grow_to(6).save(str(tmp_path / "model"))
    single_fit_model = learners.fit(learner, df)
    resumed_model = type(single_fit_model).load(str(tmp_path / "model"))
    assert resumed_model.treeWeights == [1.0] + [0.04] * 5
    scores = (
        values(learners.predict(model, df), "score")
        for model in (resumed_model, single_fit_model)
    )
    np.testing.assert_allclose(*scores, atol=1e-9)


def test_early_stopping_limits_rounds_to_remaining_patience(matrix, monkeypatch):
    round_counts, grow_to = [], BoostingRun.grow_to
    monkeypatch.setattr(
        BoostingRun,
        "grow_to",
        lambda run, rounds: round_counts.append(rounds) or grow_to(run, rounds),
    )
    learner = learners.boosted_regressor(rounds=8, max_depth=1)
    df = matrix.dropna()
    improving_fit = early_stopping(
        learner, [(df, df)], Patience(2, min_gain=0, first_block=3)
    )
    assert (improving_fit.best_round, improving_fit.ran_out, round_counts) == (
        8,
        True,
        [3, 5, 7, 8],
    )
    negated_df = df.withColumn("label", -col("label"))
    worsening_fit = early_stopping(
        learner, [(df, negated_df)], Patience(2, first_block=1)
    )
    assert (
        worsening_fit.models[0].getNumTrees,
        worsening_fit.ran_out,
        round_counts[4:],
    ) == (1, False, [3])


def test_huber_loss_is_more_robust_to_outliers_than_squared_loss(matrix):
    # Inject outliers by multiplying one in 50 training labels by 100.
    noisy_label = when(col("id") % 50 == 1, 100 * col("label")).otherwise(col("label"))
    train_df = matrix.where("fold = 0").withColumn("label", noisy_label)
    clean_df = matrix.where("fold = 1").dropna()
    make_learner = partial(
        learners.boosted_regressor, rounds=8, learning_rate=0.5, max_depth=2
    )
    huber_model, squared_model = (
        learners.fit(make_learner(loss), train_df) for loss in ("huber", "squared")
    )
    assert huber_model.treeWeights == [1.0] + [0.25] * 7
    assert (
        model_rmse(huber_model, clean_df) < 0.1
        and model_rmse(squared_model, clean_df) > 1
    )


def test_huber_threshold_is_recomputed_from_residual_quantile_each_round():
    labels = np.array([*range(1, 20), 500.0, 9000.0])
    df = make_df(
        "id int, x double, y double",
        [(n, 1.0, label) for n, label in enumerate(labels)],
    )
    train_df = build_training_matrix(
        df, ["id"], FeatureSpace.fit(df, ["x"]).for_trees(), "y"
    )
    learner = learners.boosted_regressor(
        "huber", rounds=3, learning_rate=0.5, huber_quantile=0.8
    )
    expected = np.median(labels)
    for _ in range(3):
        abs_residuals = np.abs(labels - expected)
        threshold = np.quantile(abs_residuals, 0.8)
        expected += 0.5 * np.average(
            labels - expected, weights=threshold / np.maximum(abs_residuals, threshold)
        )
    assert values(
        learners.predict(learners.fit(learner, train_df), train_df), "score"
    ) == pytest.approx([expected] * 21)


def test_classifier_loss_decreases_and_early_stopping_reports_exact_auc(matrix):
    is_positive = col("label") / 2 > uniform(["id"], "outcome")
    df = matrix.dropna().select(
        "features", "row_weight", "fold", label_column(is_positive, classes=2)
    )
    learner = learners.boosted_classifier(rounds=6, max_depth=1)
    losses = loss_curve(learners.fit(learner, df), df)
    assert len(losses) == 6 and losses == sorted(set(losses), reverse=True)

    splits = make_holdout_splits(df, fold_holdouts(2))
    result = early_stopping(learner, splits, Patience(2, first_block=3), "auc")
    expected_aucs = [
        model_auc(model, validation_df)
        for model, (_, validation_df) in zip(result.models, splits)
    ]
    assert result.record()["best_per_split"] == pytest.approx(expected_aucs)


def test_entropy_forest_grows_with_row_count_and_averages_unweighted_probabilities(
    matrix,
):
    is_positive = col("label") / 8 > uniform(["id"], "outcome")
    df = matrix.dropna().select("id", "features", label_column(is_positive, classes=2))
    df = df.withColumn("row_weight", 1 + 8 * col("label"))
    learner = learners.entropy_forest(trees=3, max_depth=12)
    small_forest = learners.fit(learner, df.where("id < 400"))
    forest = learners.fit(learner, df)
    assert forest.totalNumNodes > 3 * small_forest.totalNumNodes
    for row in predict_unweighted(forest, df, positive_weight=9).take(5):
        class_counts = np.array(
            [tree.predictRaw(row.features) for tree in forest.trees]
        ) / [1, 9]
        assert row.score == pytest.approx(
            (class_counts[:, 1] / class_counts.sum(axis=1)).mean()
        )


def test_out_of_fold_predictions_do_not_leak_labels(matrix):
    df = matrix.withColumn("label", col("label") * 0 + col("fold") * 10)
    holdouts = fold_holdouts(2)
    models = fit_per_holdout(
        learners.boosted_regressor(rounds=1, max_depth=1), df, holdouts
    )
    scored_df = (
        predict_out_of_fold(models, df, holdouts)
        .select("label", "n_models", "score")
        .distinct()
    )
    assert collect_by_key(scored_df, "label", "n_models", "score") == {
        0: (1, 10),
        10: (1, 0),
        None: (2, 5),
    }


def test_random_forest_ranks_minority_class(matrix):
    imbalanced_df = matrix.dropna().withColumn(
        "label", ((col("label") > 1) & (col("id") % 4 == 1)).cast("double")
    )
    forest = learners.fit(
        learners.random_forest(5, max_depth=2, feature_share=1), imbalanced_df
    )
    assert model_auc(forest, imbalanced_df) > 0.8
    assert model_auc(forest, imbalanced_df.where("label = 0")) is None


def test_segments_are_fitted_independently():
    df = make_df("s int, y int", [(1, 1), (1, 3), (2, 9)])
    means_df = fit_predict_per_segment(
        df,
        "s",
        lambda segment_df: segment_df.agg(
            F.max("s").alias("s"), avg("y").alias("mean")
        ),
    )
    assert collect_by_key(means_df, "s", "mean") == {1: 2, 2: 9}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 4, 2, 1]
    weights = network.init_weights(layer_sizes, 0)
    x = rng.normal(size=(9, 3))
    y = rng.normal(size=9)

    def loss(params: np.ndarray) -> float:
        return np.sum((network.predict(params, layer_sizes, x) - y) ** 2) / 2

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.compute_gradient(weights, layer_sizes, x, y), expected, atol=1e-6
    )


def test_network_fits_nonlinear_target_independently_of_partitioning(matrix):
    holdout = col("fold") == 0
    model, losses = fit_neural_regressor(
        matrix.coalesce(1), holdout, patience=Patience(6, min_gain=0.3)
    )
    _, repartitioned_losses = fit_neural_regressor(
        matrix.repartition(32).checkpoint(), holdout, patience=Patience(5, min_gain=1)
    )
    valid_losses = [entry["valid_mse"] for entry in losses]
    assert [entry["valid_mse"] for entry in repartitioned_losses] == pytest.approx(
        valid_losses[:6]
    )
    mse_df = (
        matrix.where(holdout)
        .select((model.prediction - col("label")).alias("e"))
        .agg(avg(col("e") ** 2))
    )
    assert valid_losses[-7] == pytest.approx(mse_df.first()[0])
    assert valid_losses[-7] < 0.01


def test_least_squares_returns_null_without_unique_solution():
    df = make_df(
        "a double, b double, c double, y double",
        [(n / 10, n / 5, 0.1, 3.0 * n + 1) for n in range(7)],
    )
    assert linear.least_squares(linear.moments(df, ["a", "y"])).coefficients == {
        "a": pytest.approx(30)
    }
    for collinear_columns in (["a", "b", "y"], ["a", "c", "y"]):
        model = linear.least_squares(linear.moments(df, collinear_columns))
        assert model.rmse is None and set(values(df, model.prediction)) == {None}
    assert linear.least_squares(linear.moments(df, ["a", "b", "y"]), l2=1).rmse > 0


def test_k_distinct_points_each_become_a_centroid():
    df = make_df("x int", [0] * 500 + [1, 2, 3, None])
    assert sorted(fit_centres(df, ["x"], k=4)) == [[0], [1], [2], [3]]
    assert values(assign_clusters(df.where("x IS NULL"), ["x"], []), "cluster_no") == [
        None
    ]


def test_network_runs_one_job_per_epoch_regardless_of_task_count(
    spark, matrix, monkeypatch
):
    def fit_and_get_losses(epochs: int) -> list[float]:
        losses = fit_neural_regressor(
            df, col("fold") == 0, patience=Patience(epochs, min_gain=1)
        )[1]
        return [entry["valid_mse"] for entry in losses]

    df = matrix.repartition(4).checkpoint()
    single_task_losses = fit_and_get_losses(3)
    monkeypatch.setattr(blocks, "_ROWS_WORTH_A_TASK", 1000)
    assert fit_and_get_losses(3) == pytest.approx(single_task_losses)
    assert (
        count_jobs(spark, lambda: fit_and_get_losses(4))
        - count_jobs(spark, lambda: fit_and_get_losses(1))
        == 3
    )

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from featureworks.functions.draws import uniform
from featureworks.models import learners
from featureworks.models.features import FeatureSpace, build_training_matrix
from featureworks.models.trees import predict_unweighted
from tests.frames import values


@pytest.fixture(scope="module")
def matrix(spark):
    df = spark.range(6000).withColumns(
        {name: uniform(["id"], name) for name in ["a", "b", "c", "d", "outcome"]}
    )
    label = (col("a") * col("b") > col("outcome")).cast("int")
    features = FeatureSpace.fit(df, ["a", "b", "c", "d"]).for_trees()
    weight = 1 + 2 * label + uniform(["id"], "weight")
    return build_training_matrix(
        df, ["id"], features, label, classes=2, weight=weight, costly=True
    )


def _predict_scores(model, matrix) -> list[float]:
    return values(predict_unweighted(model, matrix, positive_weight=3), "score")


def test_single_tree_without_feature_subsampling_matches_mllib(matrix):
    learner = learners.entropy_forest(
        trees=1, feature_share=1, max_depth=6, min_leaf_rows=60
    )
    actual = learners.fit(learner, matrix)
    expected = RandomForestClassifier._fit(learner, matrix)
    assert actual.totalNumNodes == expected.totalNumNodes > 20
    np.testing.assert_allclose(
        _predict_scores(actual, matrix), _predict_scores(expected, matrix), atol=1e-12
    )

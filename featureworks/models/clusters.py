"""K-means cluster features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    sqrt,
)

from featureworks.functions.columns import all_not_null, cols, finite, total
from featureworks.functions.numbers import literal_at
from featureworks.models.features import feature_vector, build_training_matrix
from featureworks.operators.aggregates import aggregate

_MAX_STARTS = 10


def fit_centres(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.02,
    seed: int = 0,
) -> list[list[float]]:
    """Fit ``k`` cluster centres on rows with no missing values, or fewer if there are fewer distinct points.

    Duplicate rows are merged into one weighted point, so random initialisation picks distinct centres. A fit that
    produces an empty cluster is retried with a new seed.
    """
    points = aggregate(
        df.where(all_not_null(map(finite, columns))), columns, {"_copies": count("*")}
    )
    vector = feature_vector(array(*cols(columns)), len(columns))
    matrix = build_training_matrix(points, columns, vector, lit(None), weight="_copies")
    if matrix.isEmpty():
        return []
    for init_seed in range(seed, seed + _MAX_STARTS):
        kmeans = KMeans(
            k=k,
            initMode="random",
            seed=init_seed,
            tol=tolerance,
            maxIter=500,
            weightCol="row_weight",
        )
        model = kmeans.fit(matrix)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return [centre.tolist() for centre in model.clusterCenters()]


def assign_clusters(
    df: DataFrame, columns: Sequence[str], centres: Sequence[list[float]]
) -> DataFrame:
    """Add ``cluster_no``, ``centre`` and ``distance`` for the nearest centre; null for rows with missing values."""
    values = [finite(name) for name in columns]
    deltas = [
        [value - coordinate for value, coordinate in zip(values, centre)]
        for centre in centres
    ]
    squared_distances = array(
        *[total(delta * delta for delta in row) for row in deltas]
    ).cast("array<double>")
    min_squared_distance = array_min("_squares")
    return (
        df.withColumn("_squares", squared_distances)
        .withColumn(
            "cluster_no",
            array_position("_squares", min_squared_distance).cast("int") - 1,
        )
        .withColumn(
            "centre", literal_at(centres, col("cluster_no")).cast("array<double>")
        )
        .withColumn("distance", sqrt(min_squared_distance))
        .drop("_squares")
    )

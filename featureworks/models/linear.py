"""Least squares, ridge regression and PCA, solved exactly from a single aggregation.

One pass reduces any number of rows to their means and cross products. These statistics can be merged
across groups, so the models for all cross-validation folds come from the same pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, get, lit, when

from featureworks.functions.columns import ColumnLike, all_not_null, col, finite, total
from featureworks.operators.aggregates import aggregate

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, means, min/max and centred cross products (``scatter``) for a set of columns."""

    columns: Sequence[str]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of_nothing(cls, columns: Sequence[str]) -> "Moments":
        zeros = np.zeros(len(columns))
        return cls(
            columns, 0, zeros, np.outer(zeros, zeros), zeros + np.inf, zeros - np.inf
        )

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / max(n, 1)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.n * other_weight
        )
        min_values = np.minimum(self.lowest, other.lowest)
        max_values = np.maximum(self.highest, other.highest)
        return Moments(
            self.columns,
            n,
            self.mean + delta * other_weight,
            scatter,
            min_values,
            max_values,
        )


def moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold: ColumnLike, folds: int
) -> list[Moments]:
    """Compute the moments of folds 0 to ``folds - 1``, using only rows where all columns are finite."""
    values = [col(name).cast("double") for name in columns]
    agg_exprs = {
        "n": count("*"),
        "mean": array(*map(avg, values)),
        "covariance": array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)]
        ),
        "lowest": array(*map(F.min, values)),
        "highest": array(*map(F.max, values)),
    }
    valid_df = df.where(
        all_not_null(map(finite, columns)) & col(fold).between(0, folds - 1)
    )
    fold_stats = {
        row.fold: row
        for row in aggregate(valid_df, [col(fold).alias("fold")], agg_exprs).collect()
    }

    def to_moments(row: Row) -> Moments:
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = row.covariance
        scatter = row.n * (upper + np.triu(upper, 1).T)
        return Moments(
            columns,
            row.n,
            np.array(row.mean),
            scatter,
            np.array(row.lowest),
            np.array(row.highest),
        )

    return [
        to_moments(fold_stats[i]) if i in fold_stats else Moments.of_nothing(columns)
        for i in range(folds)
    ]


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    return moments_by_fold(df, columns, lit(0), 1)[0]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If there is no unique solution, all values are ``None`` and predictions are null."""

    coefficients: dict[str, float | None]
    intercept: float | None
    rmse: float | None

    @property
    def prediction(self) -> Column:
        terms = [finite(name) * lit(coef) for name, coef in self.coefficients.items()]
        return total([lit(self.intercept).cast("double"), *terms])


def least_squares(
    stats: Moments, intercept: bool = True, l2: float = 0.0
) -> LinearModel:
    """Regress the last column on the others, minimising squared error plus ``l2`` times the squared coefficients.

    The intercept is not penalised.
    """
    features = stats.columns[:-1]
    products = (
        stats.scatter
        if intercept
        else stats.scatter + stats.n * np.outer(stats.mean, stats.mean)
    )
    gram, xty = products[:-1, :-1], products[:-1, -1]
    has_constant_feature = intercept and (stats.lowest[:-1] == stats.highest[:-1]).any()
    if stats.n == 0 or (l2 == 0 and (has_constant_feature or _is_collinear(gram))):
        return LinearModel(dict.fromkeys(features), None, None)
    coefs = np.linalg.solve(gram + l2 * np.eye(len(features)), xty)
    bias = float(stats.mean[-1] - coefs @ stats.mean[:-1]) if intercept else 0.0
    squared_error = max(products[-1, -1] - 2 * coefs @ xty + coefs @ gram @ coefs, 0.0)
    return LinearModel(
        dict(zip(features, coefs.tolist())), bias, math.sqrt(squared_error / stats.n)
    )


def _is_collinear(gram: np.ndarray) -> bool:
    norms = np.sqrt(np.diag(gram))
    return (
        not norms.all()
        or np.linalg.eigvalsh(gram / np.outer(norms, norms))[0]
        < _COLLINEARITY_TOLERANCE
    )


def predict_linear_out_of_fold(
    df: DataFrame, features: Sequence[str], target: str, folds: int
) -> Column:
    """Return out-of-fold linear predictions. Rows with a null ``fold`` get the mean prediction of all fold models."""
    fold_stats = moments_by_fold(df, [*features, target], "fold", folds)
    empty_stats = Moments.of_nothing([*features, target])
    preds = [
        least_squares(sum(fold_stats[:i] + fold_stats[i + 1 :], empty_stats)).prediction
        for i in range(folds)
    ]
    fold = F.col("fold")
    return when(fold.isNull(), total(preds) / folds).otherwise(get(array(*preds), fold))


@dataclass(frozen=True)
class Component:
    """A principal component's projection expression and explained variance ratio."""

    projection: Column
    variance_share: float | None


def principal_components(stats: Moments, num_components: int) -> list[Component]:
    """Return the top principal components of the centred, unscaled columns, each with its largest loading positive.

    Components are null unless there are more rows than components. Rows with missing values project to null.
    """
    if stats.n <= num_components:
        return [Component(lit(None).cast("double"), None)] * num_components
    eigenvalues, eigenvectors = np.linalg.eigh(stats.scatter)
    centred = [
        finite(name) - mean for name, mean in zip(stats.columns, stats.mean.tolist())
    ]

    def build_component(idx: int) -> Component:
        loadings = eigenvectors[:, idx] * np.sign(max(eigenvectors[:, idx], key=abs))
        projection = total(
            value * weight for value, weight in zip(centred, loadings.tolist())
        )
        variance_ratio = (
            float(max(eigenvalues[idx], 0) / eigenvalues.sum())
            if eigenvalues.sum() > 0
            else None
        )
        return Component(projection, variance_ratio)

    return [build_component(-i) for i in range(1, num_components + 1)]

"""Gradient boosting with resumable training, Spark jobs shared across fits, and Huber loss.

Uses MLlib's params, tree format and model classes, and like MLlib gives the first tree a weight of 1. However, MLlib
cannot resume a fit, and shuffles for every level of every tree of every fit. Here the rows are binned once and cached
on the executors with their running margin. Each level takes one shuffle-free pass for all fits trained together, in
which each task aggregates its rows by node and bin.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from featureworks.kernels.blocks import Block
from featureworks.kernels.boosting import (
    Targets,
    Tree,
    huber_targets,
    level_sums,
    residuals,
    targets,
    with_trees,
)
from featureworks.models.binning import Binning, SharedBinning
from featureworks.models.blocks import Blocks, aggregate_blocks
from featureworks.models.growing import GrowingTree
from featureworks.models.mllib_trees import build_mllib_model
from featureworks.models.seeds import feature_subsets
from featureworks.sources.workspace import Scratch

Booster = GBTClassifier | GBTRegressor
BoostedModel = GBTClassificationModel | GBTRegressionModel
_WeightedTrees = list[tuple[JavaObject, float]]

# Number of trees added between updates of the stored running margin.
_TREES_PER_STORED_MARGIN = 8
# Rebuild the blocks after this many trees, with subsampling masks for the next trees. This also truncates lineage.
_TREES_PER_PACKING = 64
# A quantile's relative rank error is at most the inverse of this value, regardless of row count.
_QUANTILE_ACCURACY = 10_000


class HuberRegressor(GBTRegressor):
    """Gradient-boosted trees with Huber loss, which is quadratic up to a threshold and linear beyond it.

    Each round's threshold is the ``quantile`` of the absolute residuals (Friedman, "Greedy Function
    Approximation", 2001). Rows beyond it are down-weighted proportionally, so each least-squares tree is a step
    towards the Huber minimum. The model starts from the median label and is a standard ``GBTRegressionModel``.
    """

    def __init__(self, quantile: float, **settings: Any):
        if not 0 < quantile <= 1:
            raise ValueError(
                f"the quantile must be above 0 and at most 1, not {quantile}"
            )
        super().__init__(**settings)
        self.quantile = quantile

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        with Scratch(dataset.sparkSession) as scratch:
            return BoostingRun(self, dataset, scratch).grow_to(self.getMaxIter()).model


@dataclass(frozen=True)
class Ensemble:
    """The trees of a boosting run. Delegates to the corresponding MLlib ``model``, which is built lazily."""

    kind: type[BoostedModel]
    grown: Sequence[GrowingTree]
    rate: float
    width: int

    @cached_property
    def model(self) -> BoostedModel:
        trees = (tree.records() for tree in self.grown)
        weights = [1.0] + [self.rate] * (len(self.grown) - 1)
        return build_mllib_model(
            self.kind, trees, weights, "variance", numFeatures=self.width
        )

    def first(self, rounds: int) -> "Ensemble":
        return (
            self
            if rounds >= len(self.grown)
            else replace(self, grown=self.grown[:rounds])
        )

    def __getattr__(self, name: str) -> Any:
        if not hasattr(GBTClassificationModel, name) or name.startswith("_"):
            raise AttributeError(name)
        return getattr(self.model, name)


class BoostingRun:
    """A boosting fit on ``features``, ``label`` and ``row_weight`` that can be resumed while ``scratch`` is open.

    ``peers`` is the number of runs that will be trained together. Runs on the same data can reuse bins via ``shared``.
    """

    def __init__(
        self,
        estimator: Booster,
        train: DataFrame,
        scratch: Scratch,
        peers: int = 1,
        shared: SharedBinning | None = None,
    ):
        self._estimator = estimator
        self._train = train
        self._scratch = scratch
        self._peers = peers
        self.binning = (shared or Binning).fit(
            train, estimator.getMaxBins(), estimator.getSeed()
        )
        if isinstance(estimator, GBTClassifier) and not self.binning.binary:
            raise ValueError("a boosted classifier needs labels that are 0 or 1")
        self.trees: list[Tree] = []
        self._grown: list[GrowingTree] = []
        self._median = 0.0
        self._pack()

    def grow_to(self, rounds: int) -> Ensemble:
        """Return the ensemble after ``rounds`` rounds, training only the trees that are missing."""
        self.grow_together([self], [rounds])
        model_class = (
            GBTClassificationModel
            if isinstance(self._estimator, GBTClassifier)
            else GBTRegressionModel
        )
        return Ensemble(
            model_class,
            self._grown[:rounds],
            self._estimator.getStepSize(),
            len(self.binning.edges),
        )

    @staticmethod
    def grow_together(runs: Sequence["BoostingRun"], rounds: Sequence[int]) -> None:
        """Train each run to its target number of rounds, sharing one Spark job per tree level across all runs."""
        while pending_runs := [
            run
            for run, target_rounds in zip(runs, rounds)
            if len(run.trees) < target_rounds
        ]:
            started = [(run, *run._begin_tree()) for run in pending_runs]
            while active := [
                (run, tree, agg_fn) for run, tree, agg_fn in started if tree.wanted
            ]:
                agg_fns = [
                    partial(agg_fn, growing=tree.for_tasks(), nodes=tree.wanted)
                    for _, tree, agg_fn in active
                ]
                for (_, tree, _), sums in zip(
                    active,
                    aggregate_blocks([run._rows for run, _, _ in active], agg_fns),
                ):
                    tree.split_level(sums)
            for run, tree, _ in started:
                run.trees.append(
                    tree.for_tasks(run._estimator.getStepSize() if run.trees else 1.0)
                )
                run._grown.append(tree)

    def _pack(self) -> None:
        fraction = self._estimator.getSubsamplingRate()
        seed = self._estimator.getSeed()
        start = len(self.trees)
        remaining = self._estimator.getMaxIter() - start
        self._packed_until = start + (
            remaining if 0 < remaining < _TREES_PER_PACKING else _TREES_PER_PACKING
        )
        tree_indices = range(start, self._packed_until) if fraction < 1 else []
        sample_exprs = [
            f"rand({seed + tree_idx + 1}) < {fraction!r}D AS draw{tree_idx}"
            for tree_idx in tree_indices
        ]
        self._rows: Blocks = self.binning.blocks(
            self._train, self.binning.rows, sample_exprs, peers=self._peers
        )
        self._scratch.on_exit(self._rows.release)
        self._packed_at, self._trees_in_margin = start, 0

    def _begin_tree(self) -> tuple[GrowingTree, Callable[..., np.ndarray]]:
        """Return a new tree and the function that computes a level's histograms from a task's blocks."""
        estimator = self._estimator
        binning = self.binning
        tree_idx = len(self.trees)
        if tree_idx >= self._packed_until:
            self._rows.release()
            self._pack()
        if tree_idx - self._trees_in_margin >= _TREES_PER_STORED_MARGIN:
            self._rows.update(
                partial(with_trees, trees=self.trees[self._trees_in_margin :])
            )
            self._trees_in_margin = tree_idx
        num_features = len(binning.edges)
        subset_size = features_per_node(
            estimator.getFeatureSubsetStrategy(), num_features
        )
        subsets = feature_subsets(
            estimator.getSeed() + tree_idx, num_features, subset_size
        )
        agg_fn = partial(
            level_sums,
            trees=self.trees[self._trees_in_margin :],
            sizes=binning.sizes,
            to_learn=self._still_to_learn(),
            draw=tree_idx - self._packed_at,
            weighted=binning.weighted or isinstance(estimator, HuberRegressor),
        )
        return (
            GrowingTree(
                binning,
                estimator.getMaxDepth(),
                estimator.getMinInstancesPerNode(),
                subsets,
            ),
            agg_fn,
        )

    def _still_to_learn(self) -> Callable[[Block], Targets]:
        estimator = self._estimator
        if not isinstance(estimator, HuberRegressor):
            return partial(targets, loss=estimator.getLossType())
        if not self.trees:
            self._median = self._quantile(residuals, 0.5)
        median = self._median
        threshold = self._quantile(
            lambda block: np.abs(residuals(block, median)), estimator.quantile
        )
        return partial(
            huber_targets,
            threshold=threshold,
            median=median,
            rate=estimator.getStepSize(),
        )

    def _quantile(self, value: Callable[[Block], np.ndarray], share: float) -> float:
        """Approximate a quantile from per-task summaries of values at evenly spaced ranks and their row counts."""
        trees = self.trees[self._trees_in_margin :]
        num_points = _QUANTILE_ACCURACY

        def summarise(blocks: Iterable[Block]) -> np.ndarray:
            values = np.sort(
                np.concatenate(
                    [[], *(value(with_trees(block, trees)) for block in blocks)]
                )
            )
            ranks = np.unique(
                np.linspace(0, len(values), num_points + 1).round().astype(int)
            )
            return np.array([values[ranks[1:] - 1], np.diff(ranks)])

        ((values, counts),) = aggregate_blocks(
            [self._rows], [summarise], lambda left, right: np.hstack([left, right])
        )
        order = values.argsort()
        return float(
            values[order][np.searchsorted(counts[order].cumsum(), share * counts.sum())]
        )


def features_per_node(strategy: str, width: int) -> int:
    """Return the number of candidate features per node under MLlib's ``featureSubsetStrategy`` for a single tree."""
    sizes = {
        "all": width,
        "auto": width,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    if strategy in sizes:
        return max(math.ceil(sizes[strategy]), 1)
    return (
        min(int(strategy), width)
        if strategy.isdecimal()
        else math.ceil(float(strategy) * width)
    )


def truncate_model(model: BoostedModel | Ensemble, rounds: int) -> BoostedModel:
    """Return the model limited to its first ``rounds`` trees, without retraining."""
    if isinstance(model, Ensemble):
        return model.first(rounds).model
    if rounds >= model.getNumTrees:
        return model
    return _build_model(_get_weighted_trees(model)[:rounds], type(model))


def _get_weighted_trees(model: BoostedModel) -> _WeightedTrees:
    return list(zip(model._java_obj.trees(), model.treeWeights))


def _build_model(weighted: _WeightedTrees, kind: type[BoostedModel]) -> BoostedModel:
    gateway = SparkSession.active().sparkContext._gateway
    tree_class = getattr(
        gateway.jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    )
    trees, weights = (
        gateway.new_array(java_type, len(weighted))
        for java_type in (tree_class, gateway.jvm.double)
    )
    for i, (tree, weight) in enumerate(weighted):
        trees[i], weights[i] = tree, weight
    constructor = getattr(
        gateway.jvm,
        f"{kind.__module__}.{kind.__name__}".replace("pyspark", "org.apache.spark"),
    )
    return kind(constructor(kind.__name__, trees, weights))

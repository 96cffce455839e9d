"""Early stopping: train until the validation metric stops improving."""

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession

from featureworks.kernels.boosting import with_trees
from featureworks.models.binning import SharedBinning
from featureworks.models.boosting import BoostedModel, Booster, BoostingRun, Ensemble
from featureworks.models.curves import aucs_by_round, losses_by_round
from featureworks.models.features import is_labelled
from featureworks.models.learners import fit, predict, prepare_fit
from featureworks.models.trees import loss_curve
from featureworks.operators.metrics import log_loss
from featureworks.parallel import parallel_map
from featureworks.sources.workspace import Scratch, cached

# The training rows and the labelled validation rows.
Split = tuple[DataFrame, DataFrame]

# Validation rows are repacked after this many evaluations to truncate their lineage.
_LOOKS_PER_PACKING = 12


@dataclass(frozen=True)
class Patience:
    """Stop after ``rounds`` rounds without a relative improvement of more than ``min_gain`` over the best loss.

    Without this threshold, negligible gains on large datasets can continue for thousands of rounds. Boosting trains
    the initial ``first_block`` rounds as one batch, which is cheaper per round and does not affect the stopping point.
    """

    rounds: int = 5
    min_gain: float = 0.002
    first_block: int = 16

    def stopping_point(self, losses: Sequence[float]) -> tuple[int, int | None]:
        """Return the best round (1-based) and the round that triggers early stopping, or ``None`` if none does."""
        best_round = 1
        for round_no, loss in enumerate(losses, start=1):
            if loss < losses[best_round - 1] - self.min_gain * abs(
                losses[best_round - 1]
            ):
                best_round = round_no
            if round_no - best_round >= self.rounds:
                return best_round, round_no
        return best_round, None


@dataclass(frozen=True)
class StoppedFits:
    """Early stopping results: each split's model at the shared ``best_round`` and its validation metric per round.

    A split with no validation rows has an empty curve. ``ran_out`` is true if the round limit was reached before early
    stopping triggered.
    """

    best_round: int
    curves: list[list[float]]
    ran_out: bool
    _longest: list[Ensemble]

    @cached_property
    def ensembles(self) -> list[Ensemble]:
        return [ensemble.first(self.best_round) for ensemble in self._longest]

    @property
    def models(self) -> list[BoostedModel]:
        return parallel_map(lambda ensemble: ensemble.model, self.ensembles)

    def record(self) -> dict:
        return {
            "best_round": self.best_round,
            "best_per_split": [
                curve[self.best_round - 1] for curve in self.curves if curve
            ],
            "ran_out": self.ran_out,
            "mean_per_round": _means(self.curves),
        }

    def against_training(self, train: DataFrame, loss: str) -> list[dict]:
        """Compare training and validation loss for the first split.

        Returns one record per round with ``round_no``, ``train_<loss>``, ``valid_<loss>`` and ``is_best``.
        """
        losses = enumerate(
            zip(loss_curve(self._longest[0].model, train), self.curves[0]), start=1
        )
        return [
            {
                "round_no": n,
                f"train_{loss}": train_loss,
                f"valid_{loss}": valid_loss,
                "is_best": n == self.best_round,
            }
            for n, (train_loss, valid_loss) in losses
        ]


def make_holdout_splits(matrix: DataFrame, holdouts: Sequence[Column]) -> list[Split]:
    labelled_df = matrix.where(is_labelled())
    return [
        (labelled_df.where(~holdout), labelled_df.where(holdout))
        for holdout in holdouts
    ]


def early_stopping(
    estimator: Booster,
    splits: Sequence[Split],
    patience: Patience = Patience(),
    metric: Literal["loss", "auc"] = "loss",
) -> StoppedFits:
    """Boost on all splits concurrently until their mean validation RMSE, log loss or AUC stops improving.

    After the first block, training advances only by the remaining patience, so no later round is wasted. If no split
    has validation rows, all rounds of the first block are kept.
    """
    return early_stopping_by_group(estimator, [splits], patience, metric)[0]


def early_stopping_by_group(
    estimator: Booster,
    groups: Sequence[Sequence[Split]],
    patience: Patience,
    metric: Literal["loss", "auc"] = "loss",
    refits: Sequence[BoostingRun] = (),
) -> list[StoppedFits]:
    """Run ``early_stopping`` for each group of splits. Groups stop independently but share Spark jobs while active.

    The ``refits`` are trained in the same jobs without evaluation, lagging by ``patience.rounds`` rounds.
    """
    max_rounds = estimator.getMaxIter()
    splits = [split for group in groups for split in group]
    results = {}
    target_rounds = dict.fromkeys(
        range(len(groups)),
        min(max(patience.first_block, patience.rounds + 1), max_rounds),
    )
    with Scratch(SparkSession.active()) as scratch:
        run_iter = iter(
            parallel_map(
                lambda split: _EvaluatedRun(estimator, split, scratch, len(splits)),
                splits,
            )
        )
        runs_by_group = [[next(run_iter) for _ in group] for group in groups]
        while target_rounds:
            run_targets = {
                eval_run: target
                for group_id, target in target_rounds.items()
                for eval_run in runs_by_group[group_id]
            }
            refit_targets = [max(target_rounds.values()) - patience.rounds] * len(
                refits
            )
            BoostingRun.grow_together(
                [*(eval_run.run for eval_run in run_targets), *refits],
                [*run_targets.values(), *refit_targets],
            )
            _extend_curves(
                list(run_targets), metric, estimator.getLossType() == "logistic"
            )
            for group_id, current_round in list(target_rounds.items()):
                curves = [eval_run.curve for eval_run in runs_by_group[group_id]]
                ensembles = [
                    eval_run.run.grow_to(current_round)
                    for eval_run in runs_by_group[group_id]
                ]
                losses = [-mean if metric == "auc" else mean for mean in _means(curves)]
                best_round, stop_round = (
                    patience.stopping_point(losses)
                    if losses
                    else (current_round, current_round)
                )
                target_rounds[group_id] = min(best_round + patience.rounds, max_rounds)
                if stop_round or current_round == max_rounds:
                    results[group_id] = StoppedFits(
                        best_round,
                        [curve[:stop_round] for curve in curves],
                        not stop_round,
                        ensembles,
                    )
                    del target_rounds[group_id]
    return [results[group_id] for group_id in range(len(groups))]


def stop_then_refit(
    estimator: Booster,
    matrix: DataFrame,
    holdouts: Sequence[Column],
    patience: Patience = Patience(),
    metric: Literal["loss", "auc"] = "loss",
) -> tuple[BoostedModel, StoppedFits]:
    """Select the number of rounds by early stopping on the holdouts, then refit on all labelled rows."""
    with cached(matrix), Scratch(matrix.sparkSession) as scratch:
        refit = BoostingRun(*prepare_fit(estimator, matrix), scratch, len(holdouts))
        (result,) = early_stopping_by_group(
            estimator,
            [make_holdout_splits(matrix, holdouts)],
            patience,
            metric,
            [refit],
        )
        return refit.grow_to(result.best_round).model, result


def evaluate_at_rounds(
    estimators: Sequence[Booster],
    splits: Sequence[Split],
    binnings: Sequence[SharedBinning],
    rounds: Sequence[int],
    metric: Literal["loss", "auc"],
) -> list[tuple[Ensemble, dict[int, float]]]:
    """Boost without early stopping and return each split's ensemble and validation metrics, if any, at ``rounds``."""
    rounds, peers = sorted(set(rounds)), len(splits)
    with Scratch(SparkSession.active()) as scratch:
        runs = parallel_map(
            lambda i: _EvaluatedRun(
                estimators[i], splits[i], scratch, peers, binnings[i]
            ),
            range(peers),
        )
        for target_round in rounds:
            BoostingRun.grow_together(
                [eval_run.run for eval_run in runs], [target_round] * peers
            )
            for eval_run in runs:
                eval_run.record([], target_round - 1)
            _extend_curves(runs, metric, estimators[0].getLossType() == "logistic")
        return [
            (eval_run.run.grow_to(rounds[-1]), dict(zip(rounds, eval_run.curve)))
            for eval_run in runs
        ]


def fit_network(
    estimator: MultilayerPerceptronClassifier,
    matrix: DataFrame,
    holdout: Column,
    patience: Patience = Patience(2),
) -> MultilayerPerceptronClassificationModel:
    """Train on the rows outside ``holdout`` with early stopping and return the model with the best holdout loss.

    Each round runs the estimator's configured iterations, warm-starting from the previous round's weights.
    """
    ((train, valid),) = make_holdout_splits(matrix, [holdout])
    models, losses = [], []
    while True:
        warm_start_params = (
            {estimator.initialWeights: models[-1].weights} if models else {}
        )
        models.append(fit(estimator.copy(warm_start_params), train))
        losses.append(
            predict(models[-1], valid).agg(log_loss("label", "score")).first()[0]
            or math.inf
        )
        best_round, stop_round = patience.stopping_point(losses)
        if stop_round:
            return models[best_round - 1]


def _means(curves: Sequence[Sequence[float]]) -> list[float]:
    return [
        statistics.fmean(metric_values) for metric_values in zip(*filter(None, curves))
    ]


class _EvaluatedRun:
    """A split's boosting run with its validation rows, row sample and metric curve, all as of round ``judged``."""

    def __init__(
        self,
        estimator: Booster,
        split: Split,
        scratch: Scratch,
        peers: int,
        binning: SharedBinning | None = None,
    ):
        train, valid = split
        self.run = BoostingRun(*prepare_fit(estimator, train), scratch, peers, binning)
        self._packed = partial(
            self.run.binning.blocks, valid, valid.count(), peers=peers
        )
        self.rows, self.sample = self._packed(), {"bins": self.run.binning.sample}
        self.judged, self.curve, self._looks = 0, [], 0
        scratch.on_exit(lambda: self.rows.release())

    def record(self, metric_values: list[float], rounds: int) -> None:
        """Append the metrics of newly evaluated rounds to the curve and update the margins through ``rounds``."""
        pending_trees, self.judged, self._looks = (
            self.run.trees[self.judged : rounds],
            rounds,
            self._looks + 1,
        )
        self.sample, self.curve = (
            with_trees(self.sample, pending_trees),
            self.curve + metric_values,
        )
        if self._looks % _LOOKS_PER_PACKING == 0:
            self.rows.release()
            self.rows, pending_trees = self._packed(), self.run.trees[:rounds]
        self.rows.update(partial(with_trees, trees=pending_trees))


def _extend_curves(
    runs: Sequence[_EvaluatedRun], metric: Literal["loss", "auc"], logistic: bool
) -> None:
    blocks = [eval_run.rows for eval_run in runs]
    new_trees = [eval_run.run.trees[eval_run.judged :] for eval_run in runs]
    if metric == "auc":
        metrics_by_run = aucs_by_round(
            blocks, new_trees, [eval_run.sample for eval_run in runs]
        )
    else:
        metrics_by_run = losses_by_round(blocks, new_trees, logistic)
    for eval_run, metric_values in zip(runs, metrics_by_run):
        eval_run.record(metric_values, len(eval_run.run.trees))

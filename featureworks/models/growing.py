"""Level-wise split finding for regression trees, using histograms aggregated in a pass over all rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from featureworks.kernels.boosting import Tree
from featureworks.models.binning import Binning
from featureworks.models.mllib_trees import node_record

# Relative differences between sums below this tolerance are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass
class _Node:
    """A tree node. Until it has a histogram, its variance is the average remaining after its parent's split."""

    total: float = 0.0
    weight: float = 0.0
    rows: float = 0.0
    variance: float = 0.0
    feature: int = 0
    cut: int = -1
    to_right: np.ndarray | bool = False
    left: int | None = None
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return self.total / self.weight if self.weight else 0.0


class GrowingTree:
    """A least-squares tree grown level by level until ``wanted``, the list of nodes that need histograms, is empty.

    Uses histogram subtraction: only the smaller child of a split is aggregated, and its sibling's histogram is
    derived from the parent's.
    """

    def __init__(
        self,
        binning: Binning,
        depth: int,
        min_leaf_rows: int,
        subsets: Iterator[list[int]],
    ):
        self._binning = binning
        self._levels_left = depth
        self._min_leaf_rows = min_leaf_rows
        self._subsets = subsets
        self._nodes = [_Node()]
        self._open = [0]
        self._siblings = []
        self.wanted = [0]

    def split_level(self, sums: np.ndarray) -> None:
        """Split the nodes of the current level, given the ``level_sums`` of the nodes in ``wanted``."""
        histograms = dict(zip(self.wanted, sums))
        histograms |= {
            larger: parent_hist - histograms[smaller]
            for smaller, larger, parent_hist in self._siblings
        }
        level, self._open, self._siblings = self._open, [], []
        for idx in level:
            if self._split(self._nodes[idx], histograms[idx]):
                children = [len(self._nodes) - 1, len(self._nodes) - 2]
                self._open = children + self._open
                self._siblings.append(
                    (
                        *sorted(children, key=lambda child: self._nodes[child].rows),
                        histograms[idx],
                    )
                )
        self._levels_left -= 1
        if not self._levels_left or all(
            self._nodes[idx].rows < 2 * self._min_leaf_rows for idx in self._open
        ):
            self._siblings = []
        self.wanted = [smaller for smaller, _, _ in self._siblings]

    def for_tasks(self, weight: float = 1.0) -> Tree:
        to_right = np.zeros((len(self._nodes), max(self._binning.sizes)), bool)
        for mask, node in zip(to_right, self._nodes):
            mask[:] = node.to_right
        return {
            "feature": [node.feature for node in self._nodes],
            "cut": [node.cut for node in self._nodes],
            "left": [node.left or idx for idx, node in enumerate(self._nodes)],
            "to_right": to_right,
            "value": np.array([weight * node.mean for node in self._nodes]),
        }

    def records(self) -> Iterator[dict]:
        """Yield the nodes in MLlib's storage format."""
        for idx, node in enumerate(self._nodes):
            impurity_stats = [
                node.weight,
                node.total,
                node.weight * (node.variance + node.mean**2),
            ]
            split = (
                {"left": node.left, "gain": node.gain, "feature": node.feature}
                if node.left
                else {}
            )
            if split and node.cut >= 0:
                split["rule"] = [self._binning.edges[node.feature][node.cut]]
            elif split:
                num_codes = self._binning.sizes[node.feature]
                split |= {
                    "rule": np.flatnonzero(~node.to_right[:num_codes])
                    .astype(float)
                    .tolist(),
                    "codes": num_codes,
                }
            yield node_record(
                idx, node.mean, node.variance, impurity_stats, int(node.rows), **split
            )

    def _split(self, node: _Node, sums: np.ndarray) -> bool:
        """Apply the split with the largest variance reduction (the first on ties) and return whether one was found."""
        sum_squares = sums[0, -1]
        sums = np.where(sums[-1] > 0, sums, 0)[[0, 1, -1]]
        if node is self._nodes[0]:
            node.total, node.weight, node.rows = (
                sums[:, self._binning.layout[0]].sum(axis=1).tolist()
            )
        node.variance = (
            max(sum_squares / node.weight - node.mean**2, 0.0) if node.weight else 0.0
        )
        if not self._levels_left or node.variance < np.finfo(float).eps:
            return False

        features = next(self._subsets)
        bins = sums[:, self._binning.layout[features]]
        is_categorical = self._binning.is_category[features]
        with np.errstate(divide="ignore", invalid="ignore"):
            # With categories sorted by mean target, the optimal subset is contiguous.
            means = np.where(
                is_categorical[:, None],
                np.where(bins[1] > 0, bins[0] / bins[1], np.inf),
                0,
            )
            order = means.argsort(axis=1, kind="stable")
            left = np.take_along_axis(bins, order[None], axis=2).cumsum(axis=2)
            right = left[:, :, -1:] - left
            gains = (
                left[1]
                * right[1]
                * ((left[0] / left[1] - right[0] / right[1]) / node.weight) ** 2
            )
        min_child_weight, min_child_rows = np.minimum(left[1:], right[1:])
        gains[
            (min_child_rows < self._min_leaf_rows)
            | (min_child_weight <= _ROUNDING_TOLERANCE * node.weight)
        ] = 0
        if (gain := gains.max()) <= (_ROUNDING_TOLERANCE * node.mean) ** 2:
            return False

        best, bin_idx = divmod(
            int((gains >= gain * (1 - _ROUNDING_TOLERANCE)).argmax()), gains.shape[1]
        )
        node.feature, node.cut = features[best], -1 if is_categorical[best] else bin_idx
        node.to_right, node.left, node.gain = (
            order[best].argsort() > bin_idx,
            len(self._nodes),
            gain,
        )
        self._nodes += [
            _Node(*side[:, best, bin_idx].tolist(), max(node.variance - gain, 0.0))
            for side in (left, right)
        ]
        return True

"""Per-task aggregations over blocks of binned rows for gradient boosting.

For each node, a tree stores the split ``feature``, a ``to_right`` bin mask, the equivalent threshold ``cut`` (negative
if there is none), the ``left`` child index (the right child is ``left + 1``) and a ``value``. A leaf is its own left
child. A row's ``margin`` is the sum of the tree predictions so far; for a classifier, this is half the log odds.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np

from featureworks.kernels.blocks import Block, take_rows

Tree = dict[str, Any]
Targets = tuple[np.ndarray, np.ndarray]

# Adjacent features share a joint histogram of up to this many cells, small enough to fit in a CPU core's cache.
_MAX_JOINT_HISTOGRAM_CELLS = 8192


def traverse_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row.

    Large trees are traversed level by level. For small trees, comparing whole columns at each node is faster.
    """
    node_ids = np.zeros(bins.shape[1], np.uint8)
    if len(tree["left"]) > 255:
        left_children = np.array(tree["left"])
        features = np.array(tree["feature"])
        row_indices = np.arange(len(node_ids))
        while ((left := left_children[node_ids]) != node_ids).any():
            node_ids = (
                left + tree["to_right"][node_ids, bins[features[node_ids], row_indices]]
            )
        return node_ids
    for node, (feature, cut, left) in enumerate(
        zip(tree["feature"], tree["cut"], tree["left"])
    ):
        if left != node:
            goes_right = (
                bins[feature] > cut
                if cut >= 0
                else tree["to_right"][node].take(bins[feature])
            )
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right.view(np.uint8) + (left - node)
            )
    return node_ids


def margins(block: Block, trees: Sequence[Tree]) -> Iterator[np.ndarray]:
    """Yield the cumulative margin of every row after each tree."""
    margin = block.get("margin", 0.0)
    for tree in trees:
        margin = margin + tree["value"].take(traverse_tree(tree, block["bins"]))
        yield margin


def with_trees(block: Block, trees: Sequence[Tree]) -> Block:
    for margin in margins(block, trees):
        block = block | {"margin": margin}
    return block


def residuals(block: Block, start: float = 0.0) -> np.ndarray:
    return block["label"] - block.get("margin", np.float64(start))


def targets(block: Block, loss: str) -> Targets:
    """Return the next tree's targets and row weights. The first tree fits labels; later ones fit negative gradients."""
    label, weight = block["label"], block["weight"]
    if "margin" not in block:
        return 2.0 * label - 1 if loss == "logistic" else label.astype(float), weight
    if loss == "logistic":
        sign = 2.0 * label - 1
        return 4 * sign / (1 + np.exp(2 * sign * block["margin"])), weight
    return (
        np.where(residuals(block) < 0, -1.0, 1.0)
        if loss == "absolute"
        else 2 * residuals(block)
    ), weight


def huber_targets(
    block: Block, threshold: float, median: float, rate: float
) -> Targets:
    """Return the next tree's targets and row weights for Huber loss.

    The first tree gets no shrinkage, so its target includes both the median and the step scaled by ``rate``.
    """
    residual = residuals(block, median)
    abs_error = np.abs(residual)
    weight = block["weight"] * np.divide(
        threshold, abs_error, out=np.ones_like(abs_error), where=abs_error > threshold
    )
    return 2 * residual if "margin" in block else median + rate * 2 * residual, weight


def level_sums(
    blocks: Iterable[Block],
    trees: Sequence[Tree],
    growing: Tree,
    nodes: Sequence[int],
    sizes: Sequence[int],
    to_learn: Callable[[Block], Targets],
    draw: int,
    weighted: bool,
) -> np.ndarray:
    """Build per-node feature histograms of weighted target sums, weight sums and, if ``weighted``, row counts.

    A final extra bin holds the weighted sum of squared targets. If a block has a ``drawn`` sampling bitmask, only rows
    with bit ``draw`` set are included.
    """
    shapes = [[len(nodes)]]
    for size in sizes:
        if (
            len(shapes[-1]) > 4
            or len(shapes[-1]) > 1
            and math.prod(shapes[-1]) * size > _MAX_JOINT_HISTOGRAM_CELLS
        ):
            shapes.append([len(nodes)])
        shapes[-1].append(size)
    sums = [np.zeros(math.prod(shape), complex) for shape in shapes]
    counts = [np.zeros(len(histogram)) for histogram in sums]
    sum_squares = np.zeros((len(nodes), 2 + weighted, 1))
    node_to_slot = np.full(
        len(growing["left"]), len(nodes), np.min_scalar_type(max(map(len, sums)))
    )
    node_to_slot[nodes] = np.arange(len(nodes))

    for block in blocks:
        block = block | {
            "slot": node_to_slot.take(traverse_tree(growing, block["bins"]))
        }
        row_mask = block["slot"] < len(nodes)
        if "drawn" in block:
            row_mask &= block.pop("drawn")[draw // 8] & (1 << draw % 8) > 0
        block = with_trees(
            block if row_mask.all() else take_rows(block, np.flatnonzero(row_mask)),
            trees,
        )
        target, weight = to_learn(block)
        # Pack the weighted target and the weight into a complex number to accumulate both in one scatter-add.
        packed_stats = np.empty(len(target), complex)
        packed_stats.real, packed_stats.imag = weight * target, weight
        sum_squares[:, 0, 0] += np.bincount(
            block["slot"], packed_stats.real * target, len(nodes)
        )
        columns = iter(block["bins"])
        for shape, group_sums, group_counts in zip(shapes, sums, counts):
            cell_indices = block["slot"]
            for size in shape[1:]:
                cell_indices = cell_indices * size + next(columns)
            cell_indices = cell_indices.astype(np.intp)
            np.add.at(group_sums, cell_indices, packed_stats)
            if weighted:
                group_counts += np.bincount(cell_indices, minlength=len(group_counts))

    bin_sums = _marginalize_histograms(sums, shapes)
    stats = [
        bin_sums.real,
        bin_sums.imag,
        *([_marginalize_histograms(counts, shapes)] if weighted else []),
    ]
    return np.concatenate([np.stack(stats, axis=1), sum_squares], axis=2)


def _marginalize_histograms(
    joint_histograms: Sequence[np.ndarray], shapes: Sequence[Sequence[int]]
) -> np.ndarray:
    marginals = [
        np.einsum(histogram.reshape(shape), range(len(shape)), [0, axis])
        for histogram, shape in zip(joint_histograms, shapes)
        for axis in range(1, len(shape))
    ]
    return np.concatenate(marginals, axis=1)


def loss_sums(
    blocks: Iterable[Block], trees: Sequence[Tree], logistic: bool
) -> np.ndarray:
    """Return the total row weight, followed by the total weighted log loss or squared error after each tree."""
    sums = np.zeros(1 + len(trees))
    for block in blocks:
        label = block["label"].astype(float)
        weight = block["weight"].astype(float)
        sums[0] += weight.sum()
        for iteration, margin in enumerate(margins(block, trees), start=1):
            loss = (
                np.logaddexp(0, (2 - 4 * label) * margin)
                if logistic
                else (label - margin) ** 2
            )
            sums[iteration] += (weight * loss).sum()
    return sums


def score_cells(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Map scores to ordered bucket indices: odd for scores equal to a cut point, even for the intervals between."""
    buckets = np.zeros(len(scores), np.min_scalar_type(2 * len(cuts)))
    for cut in cuts:
        buckets += (scores >= cut).view(np.uint8) + (scores > cut).view(np.uint8)
    return buckets


def count_concordant_pairs(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Count positive-negative pairs in which the positive has the higher score. Ties count as 0.5."""
    positives, negatives = np.sort(positives), np.sort(negatives)
    return (
        sum(
            np.searchsorted(negatives, positives, side).sum()
            for side in ("left", "right")
        )
        / 2
    )

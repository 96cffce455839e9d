"""Validation metrics per boosting round, computed incrementally by evaluating only the new trees."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np

from featureworks.kernels.blocks import Block, concat_blocks, take_rows
from featureworks.kernels.boosting import (
    Tree,
    loss_sums,
    margins,
    count_concordant_pairs,
    score_cells,
)
from featureworks.models.blocks import Blocks, aggregate_blocks, estimate_task_count


def losses_by_round(
    tables: Sequence[Blocks], trees: Sequence[Sequence[Tree]], logistic: bool
) -> list[list[float]]:
    """Return each table's log loss or RMSE after each new tree, or an empty list if the table has no rows."""
    totals = aggregate_blocks(
        tables,
        [partial(loss_sums, trees=new_trees, logistic=logistic) for new_trees in trees],
    )
    return [
        ((sums[1:] / sums[0]) ** (1 if logistic else 0.5)).tolist() if sums[0] else []
        for sums in totals
    ]


def aucs_by_round(
    tables: Sequence[Blocks], trees: Sequence[Sequence[Tree]], samples: Sequence[Block]
) -> list[list[float]]:
    """Return each table's exact AUC after each new tree, or an empty list if either class is missing.

    Each round's scores are range-partitioned by quantiles of the table's sample. Pairs across ranges and ties on a
    boundary, which include all large groups of ties, are derived from counts. Only pairs within a range need a shuffle.
    """
    bounds = [
        [
            _compute_range_bounds(scores, estimate_task_count(table.rows) + 1)
            for scores in margins(sample, new_trees)
        ]
        for table, new_trees, sample in zip(tables, trees, samples)
    ]

    def count_by_bucket(blocks: Iterable[Block], table_idx: int) -> np.ndarray:
        counts = np.zeros(
            (2, len(bounds[table_idx]), 2 * max(map(len, bounds[table_idx])) + 1)
        )
        for block in blocks:
            for round_idx, scores in enumerate(margins(block, trees[table_idx])):
                buckets = score_cells(
                    scores, bounds[table_idx][round_idx]
                ) + counts.shape[2] * (block["label"] == 1)
                counts[:, round_idx] += np.bincount(
                    buckets, minlength=2 * counts.shape[2]
                ).reshape(2, -1)
        return counts

    bucket_counts = aggregate_blocks(
        tables, [partial(count_by_bucket, table_idx=i) for i in range(len(tables))]
    )
    curves = []
    for (negatives, positives), within_range in zip(
        bucket_counts, _count_pairs_within_ranges(tables, trees, bounds)
    ):
        cross_range = (positives * (negatives.cumsum(axis=1) - negatives)).sum(axis=1)
        ties = (positives * negatives)[:, 1::2].sum(axis=1)
        total_pairs = positives[0].sum() * negatives[0].sum()
        curves.append(
            ((cross_range + ties / 2 + within_range) / total_pairs).tolist()
            if total_pairs
            else []
        )
    return curves


def _compute_range_bounds(scores: np.ndarray, num_ranges: int) -> np.ndarray:
    return np.unique(
        np.quantile(scores, np.arange(1, num_ranges) / num_ranges, method="lower")
    )


def _count_pairs_within_ranges(
    tables: Sequence[Blocks],
    trees: Sequence[Sequence[Tree]],
    bounds: Sequence[Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Count concordant pairs within score ranges, per table and round.

    Scores change slowly between rounds, so a row is shuffled once per range it falls in rather than once per round.
    """
    table_indices = {table.number: i for i, table in enumerate(tables)}

    def key_by_range(
        keyed_block: tuple[int, Block],
    ) -> Iterator[tuple[tuple[int, int], Block]]:
        table_idx = table_indices[keyed_block[0]]
        block = keyed_block[1]
        buckets = np.array(
            list(map(score_cells, margins(block, trees[table_idx]), bounds[table_idx]))
        )
        for bucket in range(0, int(buckets.max()) + 1, 2):
            yield (table_idx, bucket), take_rows(
                block, np.flatnonzero((buckets == bucket).any(axis=0))
            )

    def count_pairs(
        group: tuple[tuple[int, int], Iterable[Block]],
    ) -> tuple[int, np.ndarray]:
        (table_idx, bucket), block = group[0], concat_blocks(list(group[1]))
        is_positive, counts = block["label"] == 1, []
        for scores, round_bounds in zip(
            margins(block, trees[table_idx]), bounds[table_idx]
        ):
            in_range = score_cells(scores, round_bounds) == bucket
            counts.append(
                count_concordant_pairs(
                    scores[in_range & is_positive], scores[in_range & ~is_positive]
                )
            )
        return table_idx, np.array(counts)

    blocks_rdd = tables[0].numbered.context.union([table.numbered for table in tables])
    num_partitions = 2 * estimate_task_count(sum(table.rows for table in tables))
    pair_counts = (
        blocks_rdd.flatMap(key_by_range)
        .groupByKey(num_partitions)
        .map(count_pairs)
        .collect()
    )
    return [
        sum(counts for table_idx, counts in pair_counts if table_idx == i)
        for i in range(len(tables))
    ]

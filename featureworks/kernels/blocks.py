"""Helpers for row blocks: dicts of NumPy arrays whose last axis indexes rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Block = dict[str, np.ndarray]

# Below this number of bin edges, a vectorized linear scan is faster than a binary search per value.
_MAX_LINEAR_SCAN_EDGES = 64


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(-1, width)


def downcast_to_byte(values: np.ndarray) -> np.ndarray:
    """Downcast to ``uint8`` if the cast is lossless; otherwise return the values unchanged."""
    downcast = values.clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, values) else values


def take_rows(block: Block, indices: np.ndarray) -> Block:
    return {name: array.take(indices, axis=-1) for name, array in block.items()}


def concat_blocks(blocks: Sequence[Block]) -> Block:
    return {
        name: np.concatenate([block[name] for block in blocks], axis=-1)
        for name in blocks[0]
    }


def to_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (features, rows). Each counts the feature's sorted edges below the value."""
    bins = np.empty(features.shape[::-1], np.min_scalar_type(max(map(len, edges))))
    for feature_bins, column, bin_edges in zip(
        bins, np.ascontiguousarray(features.T), edges
    ):
        use_scan = len(bin_edges) < _MAX_LINEAR_SCAN_EDGES
        feature_bins[:] = (
            (column > bin_edges[:, None]).view(np.uint8).sum(0, np.uint8)
            if use_scan
            else np.searchsorted(bin_edges, column)
        )
    return bins


def binned(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> Block:
    """Convert the first three columns of an Arrow batch to a block of ``bins``, ``label`` and ``weight``.

    Any remaining columns are sampling flags, which are bit-packed into ``drawn``.
    """
    label, weight, *flags = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
    )
    features = to_matrix(batch.column(0), len(edges))
    if (
        not all(np.isfinite(array).all() for array in (features, label, weight))
        or (weight < 0).any()
    ):
        raise ValueError(
            "features, labels and weights must be finite, and weights must not be negative"
        )
    packed_flags = (
        {"drawn": np.packbits(flags, axis=0, bitorder="little")} if flags else {}
    )
    return {
        "bins": to_bins(features, edges),
        "label": downcast_to_byte(label),
        "weight": downcast_to_byte(weight),
        **packed_flags,
    }

"""Linear-time suffix array construction and repeated window detection.

Uses Baier's algorithm ("Linear-time Suffix Sorting: A New Approach for Suffix Array Construction", 2016), which first
groups suffixes by their longest Lyndon prefix and then sorts each group, without recursion.
"""

from collections import defaultdict, deque
from itertools import chain

import numpy as np

# Bytes per symbol. Suffixes start only at symbol boundaries.
SYMBOL_BYTES = 8


def build_suffix_array(symbols: list[int]) -> list[int]:
    """Return the start index of every suffix in lexicographic order. ``symbols`` must be zero-based ranks."""
    group_ids, prev_smaller, next_slot = _build_lyndon_groups(symbols)
    suffixes = [0] * len(symbols)
    pending = [True] * len(symbols) + [False]
    # Induced sorting: suffixes in a group take the order of the smaller suffixes that follow their common prefix.
    # Scanning upward from the empty suffix therefore fills each slot before it is read.
    for suffix in chain([len(symbols)], suffixes):
        start = suffix - 1
        while pending[start]:
            pending[start] = False
            group = group_ids[start]
            suffixes[next_slot[group]] = start
            next_slot[group] += 1
            start = prev_smaller[start]
    return suffixes


def _build_lyndon_groups(
    symbols: list[int],
) -> tuple[list[int], list[int], dict[int, int]]:
    """Return each suffix's final group, its previous smaller suffix (-1 if none), and each group's first slot.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A group's prefix is
    appended to those of its members' previous smaller suffixes, which move to a new group just above their old one.
    """
    members = [[] for _ in range(max(symbols, default=-1) + 1)]
    for start, symbol in enumerate(symbols):
        members[symbol].append(start)
    group_ids = list(symbols)
    sizes = [len(bucket) for bucket in members]
    prev_smaller = [None] * (len(symbols) + 1)
    subgroups = defaultdict(deque)
    first_slot = {}
    free_slots = len(symbols)
    stack = list(range(len(members)))
    while stack:
        if higher_groups := subgroups.get(stack[-1]):
            stack.append(higher_groups.popleft())
            continue
        group = stack.pop()
        first_slot[group] = free_slots = free_slots - sizes[group]
        pointer_counts = {}
        for start in members[group]:
            if group_ids[start] == group:
                smaller = start - 1
                while prev_smaller[smaller] is not None:
                    smaller = prev_smaller[smaller]
                prev_smaller[start] = smaller
                if smaller >= 0 and sizes[group_ids[smaller]] > 1:
                    pointer_counts[smaller] = pointer_counts.get(smaller, 0) + 1
        if not pointer_counts:
            continue
        splits = defaultdict(list)
        for smaller, count in pointer_counts.items():
            splits[-count, group_ids[smaller]].append(smaller)
        # Groups with more repeats of the prefix rank higher, and earlier splits rank above later ones.
        for (_, old_group), moved in sorted(splits.items()):
            for smaller in moved:
                group_ids[smaller] = len(members)
            subgroups[old_group].append(len(members))
            sizes[old_group] -= len(moved)
            sizes.append(len(moved))
            members.append(moved)
    return group_ids, prev_smaller, first_slot


def mark_repeated_windows(data: bytes, weights: np.ndarray, window: int) -> np.ndarray:
    """Return a mask marking the start of each window whose total weight across all occurrences is at least 2.

    ``weights`` has one entry per byte, 0 where no window starts. Identical windows must start at the same offset within
    a symbol. A window consists of a head of bytes up to the next symbol boundary, followed by a prefix of the suffix
    starting there, so all its occurrences fall in one contiguous interval of the suffix array.
    """
    padded = data + bytes(window + SYMBOL_BYTES + -(len(data) + window) % SYMBOL_BYTES)
    symbols = np.frombuffer(padded, ">u8").astype(np.uint64)
    num_symbols = -(-len(data) // SYMBOL_BYTES)
    suffixes = np.array(
        build_suffix_array(
            np.unique(symbols[:num_symbols], return_inverse=True)[1].tolist()
        ),
        np.int64,
    )
    lcp = _compute_lcp_bytes(symbols, suffixes, window)
    is_repeated = np.zeros(len(data), bool)
    for head_bytes in range(SYMBOL_BYTES):
        starts = suffixes * SYMBOL_BYTES - head_bytes
        is_valid = (starts >= 0) & (weights.take(starts, mode="clip") > 0)
        interval_ids = np.cumsum(lcp < window - head_bytes)[is_valid]
        heads = symbols[suffixes[is_valid] - 1] & np.uint64((1 << 8 * head_bytes) - 1)
        sort_order = np.lexsort((heads, interval_ids))
        starts = starts[is_valid][sort_order]
        interval_ids = interval_ids[sort_order]
        heads = heads[sort_order]
        group_ids = np.cumsum(
            (interval_ids != np.roll(interval_ids, 1)) | (heads != np.roll(heads, 1))
        )
        is_repeated[starts] = np.bincount(group_ids, weights[starts])[group_ids] >= 2
    return is_repeated


def _compute_lcp_bytes(
    symbols: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, in bytes, stopping once at ``limit``."""
    lcp = np.zeros(len(suffixes), np.int64)
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    active_indices = np.arange(1, len(suffixes))
    for step in range(-(-limit // SYMBOL_BYTES)):
        difference = (
            symbols[suffixes[active_indices] + step]
            ^ symbols[suffixes[active_indices - 1] + step]
        )
        lcp[active_indices] += SYMBOL_BYTES - np.searchsorted(
            byte_limits, difference, "right"
        )
        active_indices = active_indices[difference == 0]
    return lcp

"""Shingle sets and prefix-filter signatures. Two similar sets are guaranteed to share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text", 2016. Shingles are ordered by increasing
frequency and divided into classes. A rare shingle is a signature by itself; frequent ones are combined into pairs or
triples, which far fewer documents share. The prefix is extended to compensate.
"""

from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

# A shingle's level is ceil(log2(document frequency)). Shingles are indexed individually up to the first threshold,
# in pairs up to the second, and in triples above it.
CLASS_LEVELS = (5, 10)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_MASK = (1 << 63) - 1


def shingle_set(texts: list[bytes], width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. A shorter text is a single shingle."""
    hashes = np.sort(np.concatenate([_hash_shingles(text, width) for text in texts]))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_size = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return hashes


def overlap_sizes(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two shingle sets."""
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return overlap, len(left) + len(right) - overlap


def prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, percent: int
) -> dict[int, int]:
    """Map each signature of a set to an upper bound on the overlap with any set that shares no earlier signature.

    Level 0 shingles occur in no other document, so they count toward the prefix length but produce no signature.
    """
    min_overlap = -(-percent * len(shingles) // 100)
    if not 0 < min_overlap <= np.count_nonzero(levels):
        return {}
    tokens = shingles[levels > 0]
    levels = levels[levels > 0]
    arities = 1 + np.searchsorted(CLASS_LEVELS, levels)
    order = np.lexsort((tokens, np.where(arities == 1, levels, 0), arities))
    tokens = tokens[order].tolist()
    arities = arities[order].tolist()

    signatures = {}
    # Two sets match under the smaller set's partitioning, so also cover those that smaller candidates could use.
    for bits in range(_slice_bits(min_overlap), _slice_bits(len(shingles)) + 1):
        if not _extend_prefix(signatures, tokens, arities, bits, min_overlap):
            _extend_prefix(signatures, tokens, [1] * len(tokens), bits, min_overlap)
    return signatures


def _slice_bits(size: int) -> int:
    """Return how many leading hash bits to partition a class by, leaving a few shingles per partition to combine."""
    return max(size.bit_length() - 2, 0)


def _extend_prefix(
    signatures: dict[int, int],
    tokens: list[int],
    arities: list[int],
    bits: int,
    min_overlap: int,
) -> bool:
    """Add signatures until any similar set must share one. Return False if the tokens are exhausted first.

    A set that shares no signature has fewer than ``arity`` tokens from each partition, so every further token in that
    partition lowers the maximum possible overlap by one.
    """
    max_overlap = len(tokens)
    current_partition = None
    seen_tokens = []
    for token, arity in zip(tokens, arities):
        if (partition := (arity, token >> (64 - bits))) != current_partition:
            current_partition, seen_tokens = partition, []
        for others in combinations(seen_tokens, arity - 1):
            signature = (token + sum(others)) & _SIGNATURE_MASK
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
        seen_tokens.append(token)
        max_overlap -= len(seen_tokens) >= arity
        if max_overlap < min_overlap:
            return True
    return False

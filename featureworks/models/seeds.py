"""Reproduce MLlib's random number generation, so the same seed yields the same trees as in MLlib."""

import struct
from collections.abc import Iterator

_32_BITS, _48_BITS, _64_BITS = ((1 << bits) - 1 for bits in (32, 48, 64))
_JAVA_MULTIPLIER = 0x5DEECE66D


def sample_seed(seed: int) -> int:
    """Derive the seed of the row sample used to compute bin edges."""
    return _to_signed_int32(next(_xorshift(seed)) & _32_BITS)


def feature_subsets(
    seed: int, num_features: int, subset_size: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of ``subset_size`` feature indices for each successive tree node."""
    node_seeds = _java_longs(seed)
    while True:
        reservoir = list(range(subset_size))
        rng = _xorshift(next(node_seeds))
        for feature in range(subset_size, num_features):
            uniform = ((next(rng) % (1 << 26) << 27) + next(rng) % (1 << 27)) / (
                1 << 53
            )
            if (index := int(uniform * (feature + 1))) < subset_size:
                reservoir[index] = feature
        yield reservoir


def _to_signed_int32(word: int) -> int:
    return word - (word >> 31 << 32)


def _java_longs(seed: int) -> Iterator[int]:
    low = (seed ^ _JAVA_MULTIPLIER) & _48_BITS
    while True:
        high = (low * _JAVA_MULTIPLIER + 11) & _48_BITS
        low = (high * _JAVA_MULTIPLIER + 11) & _48_BITS
        yield (_to_signed_int32(high >> 16) << 32) + _to_signed_int32(low >> 16)


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= (state << 21) & _64_BITS
        state ^= state >> 35
        state ^= (state << 4) & _64_BITS
        yield state


def _murmur3(value: int, state: int) -> int:
    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | (word & _32_BITS) >> (32 - bits)) & _32_BITS

    for word in struct.unpack("<II", struct.pack(">Q", value & _64_BITS)):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        ) & _32_BITS
    state ^= 8
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = ((state ^ state >> shift) * factor) & _32_BITS
    return state

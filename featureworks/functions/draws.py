"""Deterministic sampling and splitting based on a hash of each row's IDs and a seed.

Results are stable across partitioning, row order and task retries.
Different seeds give independent draws. A seed can be a string that describes its purpose.
"""

import math
import random
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

from featureworks.functions.columns import ColumnLike, col, cols
from featureworks.functions.numbers import bucketize, literal_at

Seed = int | str

# Strides in this range keep ``rank * stride`` from overflowing a bigint for up to two trillion rows per class.
_STRIDES = range(1 << 20, 1 << 22)


def random_key(id_columns: Sequence[ColumnLike], seed: Seed) -> Column:
    return xxhash64(lit(str(seed)), *cols(id_columns))


def uniform(
    id_columns: Sequence[ColumnLike], seed: Seed, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed value in ``[low, high)``."""
    return (
        shiftrightunsigned(random_key(id_columns, seed), 11) * ((high - low) / 2**53)
        + low
    )


def random_split(
    id_columns: Sequence[ColumnLike],
    fractions: Mapping[str, float],
    seed: Seed = "split",
) -> Column:
    """Assign each row a split name with the given probabilities."""
    if not math.isclose(sum(fractions.values()), 1):
        raise ValueError(f"the shares must add up to 1: {fractions}")
    return bucketize(
        uniform(id_columns, seed),
        list(accumulate(fractions.values()))[:-1],
        list(fractions),
    )


def holdout_split(
    id_columns: Sequence[ColumnLike], label: ColumnLike, valid_share: float
) -> Column:
    """Randomly split labelled rows into ``valid`` and ``train``, and assign unlabelled rows to ``test``."""
    split = random_split(id_columns, {"valid": valid_share, "train": 1 - valid_share})
    return when(col(label).isNotNull(), split).otherwise("test")


def random_fold(id_columns: Sequence[ColumnLike], num_folds: int) -> Column:
    """Assign each row a 0-based fold index. Folds have the same expected size."""
    return pmod(random_key(id_columns, "fold"), lit(num_folds)).cast("int")


def random_holdouts(
    id_columns: Sequence[ColumnLike], count: int, share: float
) -> list[Column]:
    """Return predicates for ``count`` independent holdouts, each selecting rows with probability ``share``."""
    return [uniform(id_columns, f"holdout {index}") < share for index in range(count)]


def early_stopping_holdout(id_columns: Sequence[ColumnLike]) -> Column:
    """Return a predicate that holds out about 20% of rows for early stopping, independently of other splits."""
    return uniform(id_columns, "stopping") < 0.2


def permute_rank(
    rank: ColumnLike,
    size: ColumnLike,
    permutation_index: Column,
    count: int,
    seed: Seed,
) -> Column:
    """Permute the ranks ``0 .. size - 1`` using one of ``count`` permutations, selected by ``permutation_index``.

    A prime stride modulo ``size`` visits each rank exactly once. If the ranks are already in random
    order, this produces additional random orderings without another sort.
    """
    rng = random.Random(str(seed))
    stride = literal_at(
        [_next_prime(rng.choice(_STRIDES)) for _ in range(count)], permutation_index
    )
    step = when(col(size) % stride == 0, 1).otherwise(stride)
    offset = pmod(random_key([permutation_index], seed), col(size))
    return (col(rank).cast("bigint") * step + offset) % col(size)


def _next_prime(number: int) -> int:
    while any(number % divisor == 0 for divisor in range(2, math.isqrt(number) + 1)):
        number += 1
    return number

"""Decision lists learnt by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the remaining third. The
examples it covers are then removed, and the next rule is learnt from the rest. Each step is a single Spark aggregation
whose output size depends on the range of the features, not on the number of examples.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    signum,
    when,
    xxhash64,
)

from featureworks.functions.columns import all_of, col, finite

_BINS_PER_DOUBLING = 8
_BELOW_SMALLEST_EXPONENT = -1076
# A condition's gain must exceed its description length: the bits needed to encode its feature, direction and threshold.
_MIN_GAIN_BITS = 10.0


@dataclass(frozen=True)
class Condition:
    """Tests ``feature > threshold`` if ``above``, else ``feature <= threshold``. Null and non-finite values fail."""

    feature: str
    above: bool
    threshold: float

    @property
    def holds(self) -> Column:
        value = finite(self.feature)
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions that predicts the positive class."""

    rules: tuple[Rule, ...] = ()

    @property
    def first_match(self) -> Column:
        """A single ``CASE`` expression returning the text of the first matching rule, or null if none match."""
        cases = when(lit(False), lit(""))
        for rule in self.rules:
            cases = cases.when(_rule_predicate(rule), _format_rule(rule))
        return cases

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    examples: DataFrame, features: Sequence[str], label_col: str, key_col: str
) -> DecisionList:
    """Learn rules that predict the boolean ``label_col``. ``examples`` is scanned repeatedly, so materialise it first.

    Rows are assigned to the growing or pruning set by a hash of ``key_col``. Rows with a null label are ignored.
    Learning stops at the first rule whose precision on the pruning set is 50% or less. No rules are learnt unless both
    classes are present. Ties between conditions are broken by the widest margin.
    """
    values = [finite(name).cast("double") for name in features]
    in_prune_set = pmod(xxhash64(col(key_col)), lit(3)) == 0
    is_positive = col(label_col)
    remaining = examples.where(is_positive.isNotNull())
    rules = []
    while grown_rule := _grow_rule(
        remaining.where(~in_prune_set), features, values, is_positive
    ):
        rule = _prune_rule(remaining.where(in_prune_set), grown_rule, is_positive)
        if not rule:
            break
        rules.append(rule)
        remaining = remaining.where(~_rule_predicate(rule))
    return DecisionList(tuple(rules))


class _Split(NamedTuple):
    gain: float
    margin: float
    condition: Condition
    others_covered: int


def _grow_rule(
    df: DataFrame, features: Sequence[str], values: list[Column], is_positive: Column
) -> Rule:
    """Greedily add conditions by FOIL gain until the rule covers only positives or the best gain is too small."""
    rule = ()
    while True:
        bins = _count_bins(df.where(_rule_predicate(rule)), values, is_positive)
        by_feature = groupby(bins, lambda row: features[row.feature])
        splits = [
            split
            for feature, group in by_feature
            for split in _candidate_splits(feature, list(group))
        ]
        best = max(splits, key=lambda split: (split.gain, split.margin), default=None)
        if best is None or best.gain < _MIN_GAIN_BITS:
            return rule
        rule += (best.condition,)
        if not best.others_covered:
            return rule


def _count_bins(df: DataFrame, values: list[Column], is_positive: Column) -> list[Row]:
    """Count rows and positives per feature and log-scale bin, sorted ascending with the missing-value bin first."""
    long_df = df.select(
        is_positive.alias("is_target"),
        posexplode(array(*values)).alias("feature", "value"),
    )
    magnitude = floor(
        (log2(F.abs("value")) - _BELOW_SMALLEST_EXPONENT) * _BINS_PER_DOUBLING
    )
    bins = long_df.groupBy(
        "feature", (signum("value") * coalesce(magnitude, lit(0))).alias("bin")
    ).agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        count("*").alias("rows"),
        count_if("is_target").alias("targets"),
    )
    return sorted(
        bins.collect(),
        key=lambda row: (row.feature, -math.inf if row.lo is None else row.lo),
    )


def _candidate_splits(feature: str, bins: list[Row]) -> Iterator[_Split]:
    """Yield the ``<=`` and ``>`` splits between adjacent bins of a feature, skipping any that cover no positives."""
    base_rate = sum(row.targets for row in bins) / sum(row.rows for row in bins)
    non_null_bins = [row for row in bins if row.lo is not None]
    total_rows = sum(row.rows for row in non_null_bins)
    total_positives = sum(row.targets for row in non_null_bins)
    rows_below = positives_below = 0
    for lower, upper in pairwise(non_null_bins):
        rows_below = rows_below + lower.rows
        positives_below = positives_below + lower.targets
        sides = {
            False: (rows_below, positives_below),
            True: (total_rows - rows_below, total_positives - positives_below),
        }
        margin = (upper.lo - lower.hi) / (abs(upper.lo) + abs(lower.hi))
        threshold = _round_number_between(lower.hi, upper.lo)
        for above, (n_rows, n_positives) in sides.items():
            if n_positives:
                gain = n_positives * math.log2(n_positives / n_rows / base_rate)
                yield _Split(
                    gain,
                    margin,
                    Condition(feature, above, threshold),
                    n_rows - n_positives,
                )


def _round_number_between(low: float, high: float) -> float:
    """Pick a number with few significant digits from the middle half of the interval, to keep rules readable."""
    midpoint = low / 2 + high / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(df: DataFrame, rule: Rule, is_positive: Column) -> Rule:
    """Return the shortest prefix with the best smoothed precision, or an empty rule if that precision is <= 0.5."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    predicates = [_rule_predicate(prefix) for prefix in prefixes]
    precisions = df.agg(
        *[
            (count_if(pred & is_positive) + 1) / (count_if(pred) + 2)
            for pred in predicates
        ]
    ).first()
    best = max(precisions)
    return prefixes[list(precisions).index(best)] if best > 0.5 else ()


def _rule_predicate(rule: Rule) -> Column:
    return all_of(condition.holds for condition in rule)


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))

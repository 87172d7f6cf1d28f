"""Decision lists: ordered rules of threshold conditions, learned by sequential covering.

Each rule is grown on two thirds of the examples by information gain, and pruned on the other third
(Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994). The examples that it covers are
then removed, and the next rule is learned on the rest.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)

# Among splits with at least this fraction of the best gain, choose the one with the widest margin.
# A slightly higher gain is often noise, while a wide margin generalises to unseen examples.
_NEAR_BEST_RATIO = 0.85


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the rule on Spark columns or NumPy arrays."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict one class, evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build one ``CASE`` expression giving the first matching rule's text, or null if none."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    weights: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules for the target class from weighted examples, which must be in random order.

    Learning stops at the first rule that covers fewer than ``min_support`` target examples or has a
    weighted precision below ``min_precision``. Ties between splits of one feature go to the lowest
    threshold. Among conditions with nearly equal gain, the one with the widest margin between the
    values on either side wins, then the feature that comes first.
    """
    examples = _Examples(features, weights * is_target, weights * ~is_target)
    rules = []
    while examples.target_weights.any():
        grow_set, prune_set = examples.split()
        conditions = _grow_rule(grow_set)
        if not conditions:
            break
        prefixes = [Rule(conditions[: i + 1]) for i in range(len(conditions))]
        rule = max(
            prefixes,
            key=lambda prefix: (prune_set.worth(prefix), grow_set.worth(prefix)),
        )
        covered = rule.holds(examples.statistics)
        support = np.count_nonzero(examples.target_weights[covered])
        if support < min_support or examples.where(covered).precision < min_precision:
            break
        rules.append(rule)
        examples = examples.where(~covered)
    return DecisionList(tuple(rules))


@dataclass(frozen=True)
class _Examples:
    """Weighted examples. Each has its weight in the array for its class and 0 in the other."""

    statistics: Mapping[str, np.ndarray]
    target_weights: np.ndarray
    other_weights: np.ndarray

    @property
    def precision(self) -> float:
        return (
            self.target_weights.sum() / (self.target_weights + self.other_weights).sum()
        )

    def where(self, mask: np.ndarray) -> "_Examples":
        features = {name: values[mask] for name, values in self.statistics.items()}
        return _Examples(features, self.target_weights[mask], self.other_weights[mask])

    def split(self) -> tuple["_Examples", "_Examples"]:
        """Split into a grow set (two thirds) and a prune set (one third), stratified by class."""
        is_target = self.target_weights > 0
        is_holdout = (
            np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 0
        )
        return self.where(~is_holdout), self.where(is_holdout)

    def worth(self, rule: Rule) -> float:
        """Return the weight of the rule's true positives minus that of its false positives."""
        return (self.target_weights - self.other_weights)[
            rule.holds(self.statistics)
        ].sum()


class _Split(NamedTuple):
    """A condition, its information gain, and the relative margin around its threshold."""

    condition: Condition
    gain: float
    gap: float


def _grow_rule(examples: _Examples) -> tuple[Condition, ...]:
    """Greedily add conditions until only target examples are covered or no split has any gain."""
    conditions = []
    while examples.other_weights.any():
        candidates = [
            split
            for name in examples.statistics
            for split in _find_best_splits(examples, name)
        ]
        if not candidates:
            break
        min_gain = _NEAR_BEST_RATIO * max(split.gain for split in candidates)
        condition = max(
            candidates, key=lambda split: (split.gain >= min_gain, split.gap)
        ).condition
        conditions.append(condition)
        examples = examples.where(condition.holds(examples.statistics))
    return tuple(conditions)


def _find_best_splits(examples: _Examples, feature: str) -> Iterator[_Split]:
    """Yield the highest-gain split in each direction, if its gain is positive."""
    values, value_indices = np.unique(examples.statistics[feature], return_inverse=True)
    target_weights = np.bincount(value_indices, examples.target_weights)
    total_weights = target_weights + np.bincount(value_indices, examples.other_weights)
    for above in (True, False):
        true_positives, covered = (
            _sums_on_split_side(sums, above) for sums in (target_weights, total_weights)
        )
        lift = np.where(
            true_positives > 0, true_positives / covered / examples.precision, 1
        )
        gains = np.round(true_positives * np.log2(lift), 9)
        if gains.max(initial=0) > 0:
            low, high = values[gains.argmax() :][:2]
            margin = (high - low) / (abs(high) + abs(low))
            yield _Split(
                Condition(feature, above, float(low + high) / 2), gains.max(), margin
            )


def _sums_on_split_side(sums: np.ndarray, above: bool) -> np.ndarray:
    """Return the cumulative sum above or below each split point between adjacent values."""
    return np.cumsum(sums[:0:-1])[::-1] if above else np.cumsum(sums[:-1])

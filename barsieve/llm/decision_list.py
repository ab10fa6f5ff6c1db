"""Decision lists of threshold conjunctions, learned by sequential covering.

As in incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), a rule is grown
on two thirds of the examples and pruned on the remaining third. The examples it covers are then
removed, and the next rule is learned from the rest.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_SPLITS_PER_RULE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate the conjunction on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression giving the text of the first matching rule, or null if none match."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, seed: int = 0
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive ``labels``.

    Learning stops when several consecutive random splits yield no rule that passes the minimum
    description length (MDL) test. No rules are returned unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while 0 < labels.sum() < len(labels) and failures < _SPLITS_PER_RULE:
        grow_mask = _stratified_split(labels, rng)
        conditions = _grow_rule(
            _select_examples(features, grow_mask), labels[grow_mask]
        )
        rule = _prune_rule(
            conditions, _select_examples(features, ~grow_mask), labels[~grow_mask]
        )
        if rule is None or not _passes_mdl_test(rule, features, labels):
            failures += 1
            continue
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features = _select_examples(features, uncovered)
        labels = labels[uncovered]
        failures = 0
    return rules


def _select_examples(
    features: dict[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _stratified_split(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    grow_mask = np.ones(len(labels), bool)
    for class_mask in (labels, ~labels):
        grow_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = False
    return grow_mask


def _grow_rule(features: dict[str, np.ndarray], labels: np.ndarray) -> list[Condition]:
    """Add the highest-gain condition until only positives are covered or no condition has any gain."""
    conditions = []
    while not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_thresholds(name, features[name], labels)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 1e-9:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _select_examples(features, covered), labels[covered]
    return conditions


def _find_best_thresholds(name: str, values: np.ndarray, labels: np.ndarray):
    """Yield the FOIL gain, relative margin and condition of the best threshold in each direction."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return
    coverage = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    for above, (n_positive, n_covered) in coverage.items():
        gains = n_positive * (
            np.log(np.maximum(n_positive, 1) / n_covered) - math.log(labels.mean())
        )
        best_split = splits[gains.argmax()]
        low, high = values[best_split : best_split + 2]
        margin = (high - low) / (values[-1] - values[0])
        yield gains.max(), margin, Condition(name, above, float((low + high) / 2))


def _prune_rule(
    conditions: list[Condition], features: dict, labels: np.ndarray
) -> Rule | None:
    """Return the shortest prefix of ``conditions`` with the fewest errors on held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(features)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    candidates = [
        Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)
    ]
    return max(candidates, key=score_rule, default=None)


def _passes_mdl_test(rule: Rule, features: dict, labels: np.ndarray) -> bool:
    """Return whether a rule has precision above 0.5 and reduces the total description length."""
    covered = rule.holds(features)
    entropy_reduction = (
        _entropy(labels) - _entropy(labels[covered]) - _entropy(labels[~covered])
    )
    rule_cost = len(rule.conditions) * math.log(2 * len(features) * len(labels))
    return labels[covered].mean() > 0.5 and entropy_reduction > rule_cost


def _entropy(labels: np.ndarray) -> float:
    counts = (int(labels.sum()), int((~labels).sum()))
    return -sum(count * math.log(count / len(labels)) for count in counts if count)

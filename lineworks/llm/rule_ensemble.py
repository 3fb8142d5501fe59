"""Sparse rule ensembles (Friedman and Popescu, 2008).

Candidate rules are the decision paths to each node of shallow boosted trees. Lasso regression selects and weights a
small subset. The result is a short, human-readable rule list that evaluates as a single Spark column expression.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.llm.logistic import fit_logistic, sigmoid

_NUM_SPLIT_POINTS = 128
_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns, looked up by feature name."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of the positive class, given a struct column of features."""
        terms = (
            F.when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise so that the expression tree stays shallow even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Fit a rule ensemble on finite `features` and boolean `labels`, with L1 strength `penalty` * sqrt(row count)."""
    rules_by_mask: dict[bytes, Rule] = {}
    # Deduplicate rules that match the same rows, keeping the shortest.
    for rule in (
        sorted(_generate_boosted_rules(features, labels, n_trees, max_depth), key=len)
        if len(labels)
        else ()
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design_matrix = (
        np.array([evaluate_rule(rule, features) for rule in rules])
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_logistic(
        design_matrix, labels, l1=penalty * len(labels) ** 0.5
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees, each fit on a random 50% of features and 70% of rows."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, _NUM_SPLIT_POINTS)
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.7))]
        while nodes:
            rule, rows = nodes.pop()
            splits = (
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in names
            )
            gain, split_bin, name = max(splits) if len(rule) < max_depth else (0, 0, "")
            if gain > 0:
                is_right, values = bins[name][rows] > split_bin, features[name][rows]
                threshold = float(values[~is_right].max() + values[is_right].min()) / 2
                for above in (False, True):
                    nodes.append(
                        (
                            (*rule, Condition(name, above, threshold)),
                            rows[is_right == above],
                        )
                    )
                    yield nodes[-1][0]
            elif rule:
                margins[evaluate_rule(rule, features)] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the maximum second-order split gain and the last bin of the left child."""
    counts, residual_sums, hessian_sums = (
        np.bincount(bins, weights, _NUM_SPLIT_POINTS).cumsum()
        for weights in (None, residuals, hessians)
    )
    left = residual_sums**2 / (hessian_sums + 1)
    right = (residual_sums[-1] - residual_sums) ** 2 / (
        hessian_sums[-1] - hessian_sums + 1
    )
    gains = np.where(
        np.minimum(counts, counts[-1] - counts) >= _MIN_LEAF_ROWS,
        left + right - left[-1],
        0,
    )
    return float(gains.max()), int(gains.argmax())

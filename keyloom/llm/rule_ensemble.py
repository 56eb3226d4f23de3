"""A sparse rule ensemble for binary classification (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then fits the rule weights, setting most to zero. The result
is a short, human-readable list of rules that compiles into a single Spark column expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]
# (feature name, "<=" or ">", threshold). A rule matches when all of its conditions are true.
Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]

_COMPARISON_OPERATORS = {"<=": operator.le, ">": operator.gt}
_LEARNING_RATE = 0.3
_MIN_SAMPLES_LEAF = 2
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature struct. A rule never matches a null feature."""
        weighted = zip(self.rules, self.weights)
        terms = [
            F.when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in weighted
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_json(self) -> str:
        """Serialise the model to a JSON string that `from_json` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Load a model serialised by `to_json`."""
        fields = json.loads(text)
        rules = tuple(tuple(map(tuple, rule)) for rule in fields["rules"])
        return cls(fields["intercept"], rules, tuple(fields["weights"]))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f} always"]
        for rule, weight in zip(self.rules, self.weights):
            conditions = (
                f"{name} {op} {threshold:.4g}" for name, op, threshold in rule
            )
            lines.append(f"{weight:+.3f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def holds(rule: Rule, features: Features | Column) -> Any:
    """Evaluate a rule, returning a boolean mask for feature arrays or a column for a feature struct."""
    conditions = (
        _COMPARISON_OPERATORS[op](features[name], threshold)
        for name, op, threshold in rule
    )
    return reduce(operator.and_, conditions)


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. ``penalty`` is the L1 coefficient relative to mean log loss.

    With fewer than two classes, the model has no rules and predicts the smoothed positive rate.
    """
    labels = labels.astype(float)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior)
    candidates = sorted(
        _generate_boosted_rules(features, labels, prior, n_trees, max_depth, seed),
        key=len,
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules = list(
        {
            np.packbits(holds(r, features)).tobytes(): r for r in candidates[::-1]
        }.values()
    )
    if not rules:
        return RuleEnsemble(prior)
    matrix = np.array([holds(rule, features) for rule in rules])
    intercept, weights = lasso_logistic(matrix, labels, penalty)
    selected = sorted(np.flatnonzero(weights), key=lambda i: -abs(weights[i]))
    return RuleEnsemble(
        intercept, tuple(rules[i] for i in selected), tuple(weights[selected].tolist())
    )


def lasso_logistic(
    matrix: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 100
) -> tuple[float, np.ndarray]:
    """Fit lasso logistic regression on a boolean rules-by-examples matrix; return intercept and weights.

    Uses active-set coordinate descent. Each iteration adds the inactive rules whose gradients exceed
    the penalty the most, until none does and the weights have converged.
    """
    l1_threshold = penalty * len(labels)
    all_rows = np.arange(len(labels))
    intercept = 0.0
    weights = np.zeros(len(matrix))
    log_odds = np.zeros(len(labels))

    def update_coordinate(
        rows: np.ndarray, weight: float, l1_threshold: float
    ) -> float:
        probs = _logistic(log_odds[rows])
        hessian = (probs * (1 - probs)).sum() + 1e-9
        numerator = weight * hessian + (labels[rows] - probs).sum()
        target_weight = (
            np.sign(numerator) * max(abs(numerator) - l1_threshold, 0) / hessian
        )
        delta = float(np.clip(target_weight - weight, -1, 1))
        log_odds[rows] += delta
        return delta

    for _ in range(max_iter):
        abs_grads = np.abs(
            np.einsum("re,e->r", matrix, labels - _logistic(log_odds))
        ) * (weights == 0)
        added = [
            i
            for i in np.argsort(-abs_grads)[:4]
            if abs_grads[i] > l1_threshold * (1 + _TOLERANCE)
        ]
        active = {
            i: np.flatnonzero(matrix[i]) for i in [*np.flatnonzero(weights), *added]
        }
        prev_log_odds = log_odds.copy()
        for _ in range(4):
            intercept += update_coordinate(all_rows, intercept, 0)
            for i, rows in active.items():
                weights[i] += update_coordinate(rows, weights[i], l1_threshold)
        if not added and np.abs(log_odds - prev_log_odds).mean() < _TOLERANCE:
            break
    return intercept, weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _generate_boosted_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the node paths of gradient-boosted trees, each fit on a random subset of rows and features."""
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), prior)
    sample_size = int(min(0.8 * len(labels), 100 + 10 * len(labels) ** 0.5)) + 1
    for _ in range(n_trees):
        rows = rng.choice(len(labels), sample_size, replace=False)
        names = rng.permutation(sorted(features))[: len(features) // 2 + 1].tolist()
        sample = {name: features[name][rows] for name in names}
        probs = _logistic(log_odds[rows])
        residuals = labels[rows] - probs
        for path, leaf_rows in _grow_tree(
            sample, residuals, np.arange(sample_size), (), max_depth
        ):
            if path:
                leaf_value = residuals[leaf_rows].sum() / (
                    (probs * (1 - probs))[leaf_rows].sum() + 1
                )
                log_odds[holds(path, features)] += _LEARNING_RATE * leaf_value
                yield from (path[:length] for length in range(1, len(path) + 1))


def _grow_tree(
    features: Features,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit a least-squares tree to the residuals and yield each leaf's path and row indices."""
    splits = [
        (*_find_best_split(values[rows], residuals[rows]), name)
        for name, values in features.items()
    ]
    gain, threshold, name = max(splits)
    if gain < 1e-9:
        yield path, rows
        return
    for op, compare in _COMPARISON_OPERATORS.items():
        child_path = (*path, (name, op, threshold))
        child_rows = rows[compare(features[name][rows], threshold)]
        if max_depth > 1:
            yield from _grow_tree(
                features, residuals, child_rows, child_path, max_depth - 1
            )
        else:
            yield child_path, child_rows


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    sums = np.cumsum(residuals[order] - residuals.mean())
    n_left = np.arange(_MIN_SAMPLES_LEAF, len(values) - _MIN_SAMPLES_LEAF + 1)
    n_left = n_left[values[n_left - 1] < values[n_left]]
    if not len(n_left):
        return 0.0, 0.0
    gains = sums[n_left - 1] ** 2 * len(values) / (n_left * (len(values) - n_left))
    best = n_left[np.argmax(gains)]
    return float(gains.max()), float(values[best - 1] + values[best]) / 2

"""Sparse rule ensembles: a few weighted conjunctions that compile into one column expression.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow
gradient-boosted trees generate candidate rules, one for the path to each node. A logistic
regression with an L1 (lasso) penalty then fits the rule weights, shrinking most of them to zero.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from assaymill.functions.numeric import sum_columns

_LEARNING_RATE = 0.2
# Subsample rows per tree and features per node by these fractions to diversify the rules.
_ROW_SHARE, _STATISTIC_SHARE = 0.7, 0.4
_LASSO_STEPS, _LASSO_TOLERANCE = 5000, 1e-6


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Sample = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native expression on a struct of ``features``."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum_columns([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: Sample,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    penalty: float = 0.3,
) -> RuleEnsemble:
    """Fit to 0/1 ``labels``. ``penalty`` is the L1 cost in log likelihood per unit of weight.

    Training is deterministic. With fewer than two classes, the model predicts a constant: the
    proportion of label 1 with add-one (Laplace) smoothing, which is 0.5 for empty input.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(prior, {})

    # Deduplicate rules that split the training rows identically, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_paths(features, labels, prior, n_trees, depth), key=len
    ):
        matches = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(unique_rules.values())
    intercept, *weights = _fit_l1_logistic(
        [_evaluate_rule(rule, features) for rule in rules], labels, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _boosted_paths(
    features: Sample, labels: np.ndarray, prior: float, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Fit each tree to the current residuals and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    max_features = max(1, round(_STATISTIC_SHARE * len(features)))
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        is_sampled = rng.random(len(labels)) < _ROW_SHARE
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & is_sampled)
            names = rng.choice(list(features), max_features, replace=False).tolist()
            candidate_features = {
                name: features[name][rows] for name in names if len(path) < depth
            }
            split = _find_best_split(
                candidate_features, residuals[rows], hessians[rows]
            )
            if split is None:
                log_odds[node_mask] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield (*path, condition)


def _find_best_split(
    features: Sample, residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the midpoint split that most reduces the logistic loss, or None if no split does."""
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_gain = resid_sum**2 / (hess_sum + 1)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_vals = values[order]
        splits = np.flatnonzero(sorted_vals[1:] > sorted_vals[:-1])
        left_resid = np.cumsum(residuals[order])[splits]
        left_hess = np.cumsum(hessians[order])[splits]
        gains = left_resid**2 / (left_hess + 1) + (resid_sum - left_resid) ** 2 / (
            hess_sum - left_hess + 1
        )
        if len(splits) and gains.max() > best_gain:
            idx = splits[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(sorted_vals[idx] + sorted_vals[idx + 1]) / 2
            )
    return best_split


def _fit_l1_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1 logistic regression by accelerated proximal gradient; return intercept and weights."""
    # Collapse rows with the same rule matches and label into one row, weighted by their count.
    bits = np.column_stack([labels == 1, np.ones(len(labels), bool), *columns])
    patterns, counts = np.unique(np.packbits(bits, axis=1), axis=0, return_counts=True)
    unique_rows = np.unpackbits(patterns, axis=1, count=bits.shape[1]).astype(float)
    targets = unique_rows[:, 0]
    design = unique_rows[:, 1:]
    # Centring the rule columns does not change the optimum and allows a much larger step size.
    means = np.r_[0.0, np.average(design[:, 1:], axis=0, weights=counts)]
    design = design - means
    step_size = 4 / np.linalg.eigvalsh(design.T @ (design * counts[:, None]))[-1]
    shrinkage = np.r_[0.0, np.full(len(columns), step_size * penalty)]

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            design.T @ (counts * (_sigmoid(design @ lookahead) - targets))
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        delta, weights = updated - weights, updated
        lookahead = weights + iteration / (iteration + 3) * delta
        if np.abs(delta).max() < _LASSO_TOLERANCE:
            break
    return np.r_[weights[0] - means @ weights, weights[1:]]

"""Sparse rule ensembles (Friedman and Popescu, Annals of Applied Statistics 2008).

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression selects a
sparse subset, which compiles into a single human-readable Spark expression.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources import files

_LEARNING_RATE = 0.2
_ROWS_PER_TREE = 4_000
_MIN_LEAF_ROWS = 3
_TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A threshold predicate on a single feature."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


def _evaluate_rule(rule: Rule, features):
    return reduce(
        lambda acc, condition: acc & condition.holds(features),
        rule[1:],
        rule[0].holds(features),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a native column expression over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file to any file system Spark supports."""
        files.write_text(
            spark, path, json.dumps({"intercept": self.intercept, "rules": self.rules})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        """Load a saved model. It reproduces the original scores exactly."""
        payload = json.loads(files.read_text(spark, path))
        rules = (
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _best_split(
    features: Features, rows: np.ndarray, residuals: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce squared error on ``rows``, or None if no split helps."""
    best_gain, best_split = 1e-9, None
    n_left = np.arange(1, len(rows))
    centred = residuals[rows] - residuals[rows].mean()
    meets_min_leaf_size = np.minimum(n_left, len(rows) - n_left) >= _MIN_LEAF_ROWS
    for name, column in features.items() if meets_min_leaf_size.any() else ():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        gains = np.cumsum(centred[order])[:-1] ** 2 / (n_left * (len(rows) - n_left))
        gains *= meets_min_leaf_size & (values[1:] > values[:-1])
        if gains[idx := gains.argmax()] > best_gain:
            best_gain = gains[idx]
            best_split = (name, float(values[idx : idx + 2].mean()))
    return best_split


def _leaves(
    features: Features, rows: np.ndarray, residuals: np.ndarray, depth: int
) -> Iterator[Rule]:
    """Grow one regression tree and yield its root-to-leaf paths."""
    split = _best_split(features, rows, residuals) if depth and len(rows) else None
    if split is None:
        yield ()
        return
    for condition in (
        Condition(split[0], is_above, split[1]) for is_above in (False, True)
    ):
        for path in _leaves(
            features, rows[condition.holds(features)[rows]], residuals, depth - 1
        ):
            yield condition, *path


def tree_rules(
    features: Features, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Extract one rule per node of boosted trees, keeping the shortest of any rules that match the same rows."""
    rng = np.random.default_rng(seed)
    margins = np.zeros(len(labels))
    paths = {}
    for _ in range(n_trees):
        rows = rng.permutation(len(labels))[
            : min(math.ceil(0.7 * len(labels)), _ROWS_PER_TREE)
        ]
        probs = _sigmoid(margins)
        for path in filter(None, _leaves(features, rows, labels - probs, max_depth)):
            in_leaf = _evaluate_rule(path, features)
            margins[in_leaf] += (
                _LEARNING_RATE
                * (labels - probs)[in_leaf].sum()
                / (1 + in_leaf @ (probs - probs**2))
            )
            paths |= dict.fromkeys(path[:length] for length in range(1, len(path) + 1))
    rules_by_mask = {}
    for rule in sorted(paths, key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def _newton_step(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights minimising the penalised quadratic approximation of the loss, using coordinate descent."""
    probs = _sigmoid(design @ weights)
    # Floor the curvature at half the absolute error so badly misclassified rows don't cause overshoot.
    curvature = np.maximum(probs * (1 - probs), np.abs(labels - probs) / 2) + 1e-6
    hessian = design.T @ (design * curvature[:, None]) / len(labels)
    neg_gradient = design.T @ (labels - probs) / len(labels)
    weights = weights.copy()
    for _ in range(50):
        prev_weights = weights.copy()
        for idx, penalty in enumerate(penalties):
            rho = neg_gradient[idx] + hessian[idx, idx] * weights[idx]
            weight = math.copysign(max(abs(rho) - penalty, 0), rho) / hessian[idx, idx]
            neg_gradient -= hessian[idx] * (weight - weights[idx])
            weights[idx] = weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights for binary columns, minimising mean log loss plus ``penalty`` times the L1 norm.

    Uses an active-set method: each iteration adds the columns that most violate the optimality conditions.
    """
    columns = [np.ones(len(labels), bool), *columns]
    weights = np.zeros(len(columns))
    penalties = np.array([0] + [penalty] * (len(columns) - 1))
    margins = np.zeros(len(labels))
    for _ in range(100):
        residuals = (labels - _sigmoid(margins)) / len(labels)
        neg_gradient = np.array([column @ residuals for column in columns])
        violations = np.where(
            weights == 0,
            np.abs(neg_gradient) - penalties,
            np.abs(neg_gradient - penalties * np.sign(weights)),
        )
        if violations.max() < _TOLERANCE:
            break
        active = np.unique(
            [
                0,
                *np.flatnonzero(weights),
                *np.argsort(-violations * (weights == 0), kind="stable")[:5],
            ]
        )
        design = np.column_stack([columns[idx] for idx in active]).astype(np.float64)
        weights[active] = _newton_step(
            design, labels, weights[active], penalties[active]
        )
        margins = design @ weights[active]
    return float(weights[0]), weights[1:]


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. If a class is missing, return an intercept-only model of the smoothed base rate."""
    n_positive = int(labels.sum())
    n_negative = int(len(labels) - labels.sum())
    if not (n_positive and n_negative):
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), ())
    rules = tree_rules(features, labels, n_trees, max_depth, seed)
    intercept, weights = lasso_logistic(
        [_evaluate_rule(rule, features) for rule in rules], labels, penalty
    )
    selected = np.argsort(-np.abs(weights), kind="stable")[: np.count_nonzero(weights)]
    return RuleEnsemble(
        intercept, tuple((rules[idx], float(weights[idx])) for idx in selected)
    )

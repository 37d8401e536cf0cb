"""Fit a sparse rule ensemble (RuleFit).

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Boosted trees
generate candidate rules, and lasso logistic regression selects a small subset.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.fitting import sigmoid

LEARNING_RATE = 0.1
MIN_LEAF_SIZE = 2
NEW_RULES_PER_STEP = 20
JITTER = 0.15
MIN_JITTERED_ROWS = 4000


class Condition(NamedTuple):
    """A feature predicate: ``value > threshold`` if ``above``, otherwise ``value <= threshold``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy all of the rule's conditions."""
    mask = np.ones(len(features), bool)
    for feature, above, threshold in rule:
        mask &= (features[:, feature] > threshold) == above
    return mask


def with_jitter(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append copies of the rows with small Gaussian noise to favour rules with wide margins."""
    num_copies = max(1, MIN_JITTERED_ROWS // len(labels))
    noise = np.random.default_rng(0).normal(size=(num_copies, *features.shape))
    jittered = features + JITTER * features.std(axis=0) * noise
    return np.vstack([features, *jittered]), np.tile(labels, num_copies + 1)


def _best_split(features: np.ndarray, targets: np.ndarray) -> tuple[int, float] | None:
    """Find the split that most reduces squared error, breaking ties by the widest relative gap."""
    order = np.argsort(features, axis=0)
    values = np.take_along_axis(features, order, axis=0)
    count = len(targets)
    left_counts = np.arange(1, count)[:, None]
    gaps = np.diff(values, axis=0)
    gains = np.cumsum(targets[order] - targets.mean(), axis=0)[:-1] ** 2 / (
        left_counts * (count - left_counts)
    )
    gains[
        (gaps == 0) | (np.minimum(left_counts, count - left_counts) < MIN_LEAF_SIZE)
    ] = 0
    if gains.max(initial=0) < 1e-12:
        return None
    relative_gaps = gaps / np.maximum(values[-1] - values[0], 1e-300)
    best_index = np.argmax(
        np.where(gains >= gains.max() * (1 - 1e-9), relative_gaps, -1)
    )
    row, column = np.unravel_index(best_index, gains.shape)
    return int(column), float(values[row, column] + gaps[row, column] / 2)


def _paths(
    features: np.ndarray,
    targets: np.ndarray,
    columns: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, float | None]]:
    """Grow a regression tree and yield each node's path with its mean target (None if not a leaf)."""
    split = _best_split(features[:, columns], targets) if depth else None
    yield path, None if split else float(targets.mean())
    if split:
        for above in (False, True):
            condition = Condition(int(columns[split[0]]), above, split[1])
            mask = evaluate_rule((condition,), features)
            yield from _paths(
                features[mask], targets[mask], columns, depth - 1, (*path, condition)
            )


def tree_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Return deduplicated rules from boosted trees of 1 to ``depth`` levels, shortest first.

    Each tree uses a random half of the features to diversify the rules.
    """
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    residuals, rules = labels - labels.mean(), {}
    for tree_index in range(trees):
        columns = rng.choice(num_features, (num_features + 1) // 2, replace=False)
        for path, leaf_mean in list(
            _paths(features, residuals, columns, 1 + tree_index % depth)
        ):
            mask = evaluate_rule(path, features)
            if leaf_mean is not None:
                residuals[mask] -= LEARNING_RATE * leaf_mean
            dedup_key = np.packbits(mask).tobytes()
            if path and len(path) < len(rules.setdefault(dedup_key, path)):
                rules[dedup_key] = path
    return sorted(rules.values(), key=len)


def lasso_logistic(
    terms: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss + ``penalty`` * sum |weight|.

    ``terms`` is a boolean matrix. Each Newton step runs coordinate descent on the active set: the
    nonzero terms plus those with the largest KKT violations. Duplicate rows are first merged into
    weighted samples, which usually leaves few rows.
    """
    rows = np.column_stack([labels > 0, np.ones(len(labels), bool), terms])
    _, unique_indices, counts = np.unique(
        np.packbits(rows, axis=1), axis=0, return_index=True, return_counts=True
    )
    targets = rows[unique_indices, 0]
    design = rows[unique_indices, 1:].astype(float)
    sample_weights = counts / len(labels)
    weights, penalties = np.zeros(design.shape[1]), np.full(design.shape[1], penalty)
    penalties[0] = 0

    def loss(trial: np.ndarray) -> float:
        log_odds = design @ trial
        return sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalties @ np.abs(trial)

    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = (sample_weights * (probs - targets)) @ design
        violations = np.where(weights == 0, np.abs(gradient) - penalties, 0)
        candidates = np.argsort(-violations, kind="stable")[:NEW_RULES_PER_STEP]
        active = np.union1d(
            np.flatnonzero(weights), [0, *candidates[violations[candidates] > 0]]
        )
        active_design = design[:, active]
        hessian = (
            active_design.T * (sample_weights * probs * (1 - probs))
        ) @ active_design
        proposal = weights.copy()
        proposal[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )
        current_loss = loss(weights)
        trials = (
            weights + 0.5**halvings * (proposal - weights) for halvings in range(20)
        )
        new_weights = next(
            (trial for trial in trials if loss(trial) < current_loss - 1e-9), None
        )
        if new_weights is None:
            break
        weights = new_weights
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray,
    initial_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = initial_gradient.copy()
    for _ in range(50):
        previous_weights = weights.copy()
        for j, curvature in enumerate(np.maximum(hessian.diagonal(), 1e-12).tolist()):
            unpenalized = weights[j] - gradient[j] / curvature
            shrinkage = penalties[j] / curvature
            new_weight = max(unpenalized - shrinkage, 0.0) + min(
                unpenalized + shrinkage, 0.0
            )
            if new_weight != weights[j]:
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-5:
            break
    return weights

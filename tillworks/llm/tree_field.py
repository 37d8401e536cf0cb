"""A tree-structured conditional random field (CRF) that labels nodes as content or non-content.

A labelling's score is the sum of the content nodes' weighted features, plus a pairwise potential
for each parent-child edge. Sum-product message passing is exact on a tree: one upward pass and one
downward pass compute all marginals. Multiple trees are processed as a batch, one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillworks.llm.batches import sizes_to_offsets
from tillworks.llm.fitting import minimise_adam, sigmoid

PAIR_POTENTIALS = 4


class Forest:
    """A batch of trees, each given as (parent indices, features) with parents before children."""

    def __init__(self, trees: Sequence[tuple[Sequence[int], np.ndarray]]) -> None:
        self.features = np.vstack([features for _, features in trees])
        self.starts = sizes_to_offsets([len(parents) for parents, _ in trees])
        parents, depths = [], []
        for start, (tree_parents, _) in zip(self.starts.tolist(), trees):
            for parent in tree_parents:
                parents.append(start + parent if parent >= 0 else -1)
                depths.append(depths[start + parent] + 1 if parent >= 0 else 0)
        self.parents = np.array(parents)
        by_depth = np.argsort(depths, kind="stable")
        self._levels_below_roots = np.split(by_depth, np.cumsum(np.bincount(depths)))[
            1:-1
        ]

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and the expected count of each label pair.

        ``weights`` has one entry per feature, followed by the potentials for the (parent, child)
        labels 00, 01, 10 and 11. Messages are stored as log odds to avoid underflow.
        """
        w00, w01, w10, w11 = weights[-PAIR_POTENTIALS:]
        subtree_logits = self.features @ weights[:-PAIR_POTENTIALS]
        up_messages = np.zeros(len(subtree_logits))
        for level in reversed(self._levels_below_roots):
            parent_on_score = np.logaddexp(w10, w11 + subtree_logits[level])
            up_messages[level] = parent_on_score - np.logaddexp(
                w00, w01 + subtree_logits[level]
            )
            np.add.at(subtree_logits, self.parents[level], up_messages[level])

        belief = subtree_logits.copy()
        for level in self._levels_below_roots:
            cavity_logits = belief[self.parents[level]] - up_messages[level]
            child_on_score = np.logaddexp(w01, w11 + cavity_logits)
            belief[level] += child_on_score - np.logaddexp(w00, w10 + cavity_logits)

        probs = sigmoid(belief)
        is_child = self.parents >= 0
        conditional_probs = sigmoid(subtree_logits[is_child] + w11 - w10)
        return probs, self._pair_counts(
            probs, probs[self.parents[is_child]] @ conditional_probs
        )

    def _pair_counts(self, probs: np.ndarray, n11: float) -> np.ndarray:
        is_child = self.parents >= 0
        n01 = probs[is_child].sum() - n11
        n10 = probs[self.parents[is_child]].sum() - n11
        n00 = is_child.sum() - n01 - n10 - n11
        return np.array([n00, n01, n10, n11])

    def fit(
        self, labels: np.ndarray, prior: np.ndarray, l2_penalty: float, steps: int = 150
    ) -> np.ndarray:
        """Maximise the log likelihood per tree minus ``l2_penalty`` / 2 * |weights - prior|^2."""
        is_child = self.parents >= 0
        n_trees = len(self.starts) - 1
        observed = self._pair_counts(
            labels, labels[self.parents[is_child]] @ labels[is_child]
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            probs, expected = self.marginals(weights)
            nll_gradient = np.concatenate(
                [(probs - labels) @ self.features, expected - observed]
            )
            return nll_gradient / n_trees + l2_penalty * (weights - prior)

        return minimise_adam(compute_gradient, prior, steps, 0.1)

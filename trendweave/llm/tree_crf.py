"""A binary tree-structured conditional random field, with exact inference by sum-product message passing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from trendweave.llm.gru import sigmoid
from trendweave.llm.optimiser import Adam

_OWN_WEIGHT = 0.5


@dataclass(frozen=True)
class Forest:
    """Trees with nodes in depth-first order. Operations are vectorized across trees, one level at a time."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depths == 0)

    @cached_property
    def trees(self) -> np.ndarray:
        """The tree index of each node."""
        return np.cumsum(self.depths == 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return ``values`` with each zero filled from the node's nearest nonzero ancestor."""
        values = values.copy()
        for level in self.levels:
            values[level] = np.where(
                values[level], values[level], values[self.parents[level]]
            )
        return values

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask selecting the first highest-scoring node of each tree, if its score is positive."""
        max_nodes = np.flatnonzero(
            (scores > 0)
            & (scores == np.maximum.reduceat(scores, self.roots)[self.trees])
        )
        mask = np.zeros(len(scores), bool)
        mask[max_nodes[np.unique(self.trees[max_nodes], return_index=True)[1]]] = True
        return mask

    def tree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the sum of ``values`` over its entire tree."""
        return np.bincount(self.trees, values)[self.trees]


@dataclass(frozen=True)
class TreeCRF:
    """A tree-structured CRF, parameterized by log potentials.

    Attributes:
        unary: Log potentials of state 1, indexed by feature.
        pairwise: Log potentials indexed by edge type, parent state and child state.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1, both marginal and conditional on each parent state.

        ``features`` has one column of feature indices per node. ``edge_types`` describes each node's parent edge.
        """
        log_odds = self.unary[features].sum(axis=0)
        edges = self.pairwise[edge_types]
        for level in reversed(forest.levels):
            message = np.logaddexp(
                edges[level, :, 0], edges[level, :, 1] + log_odds[level, None]
            )
            np.add.at(log_odds, forest.parents[level], message[:, 1] - message[:, 0])
        conditionals = sigmoid(log_odds[:, None] + edges[:, :, 1] - edges[:, :, 0])
        marginals = sigmoid(log_odds)
        for level in forest.levels:
            parent_probs = marginals[forest.parents[level]]
            marginals[level] = (1 - parent_probs) * conditionals[
                level, 0
            ] + parent_probs * conditionals[level, 1]
        return marginals, conditionals

    def fit(
        self,
        forest: Forest,
        features: np.ndarray,
        edge_types: np.ndarray,
        states: np.ndarray,
        steps: int,
        ridge: float,
    ) -> None:
        """Minimise the negative log-likelihood of ``states``, whose gradient is expected minus observed counts.

        An auxiliary loss makes each node predict its state from its own features. Without it, children
        over-rely on their parent, and on a long page their small errors can add up to outweigh it.
        """
        children = np.flatnonzero(forest.depths > 0)
        parents = forest.parents[children]
        bins = (4 * edge_types[children, None] + np.arange(4)).ravel()
        observed = np.bincount(
            4 * edge_types[children] + 2 * states[parents] + states[children],
            None,
            self.pairwise.size,
        )
        optimiser = Adam({"unary": self.unary, "pairwise": self.pairwise})
        for step in range(steps):
            marginals, conditionals = self.marginals(forest, features, edge_types)
            parent_probs = np.stack(
                [1 - marginals[parents], marginals[parents]], axis=1
            )[:, :, None]
            joint = parent_probs * np.stack(
                [1 - conditionals[children], conditionals[children]], axis=2
            )
            pairwise_grad = (
                np.bincount(bins, joint.ravel(), self.pairwise.size) - observed
            ).reshape(self.pairwise.shape)
            errors = (
                marginals
                - states
                + _OWN_WEIGHT * (sigmoid(self.unary[features].sum(axis=0)) - states)
            )
            unary_grad = sum(
                np.bincount(row, errors, len(self.unary)) for row in features
            )
            gradients = {
                "unary": unary_grad + ridge * self.unary,
                "pairwise": pairwise_grad + ridge * self.pairwise,
            }
            optimiser.step(gradients, rate=0.3 * (1 - step / steps))


def fit_log_odds(
    features: np.ndarray,
    states: np.ndarray,
    num_features: int,
    steps: int,
    ridge: float,
) -> np.ndarray:
    """Fit per-feature log odds of state 1 by logistic regression, treating nodes as independent."""
    weights = np.zeros(num_features)
    optimiser = Adam({"weights": weights})
    for step in range(steps):
        errors = sigmoid(weights[features].sum(axis=0)) - states
        gradient = (
            sum(np.bincount(row, errors, num_features) for row in features)
            + ridge * weights
        )
        optimiser.step({"weights": gradient}, rate=0.3 * (1 - step / steps))
    return weights

"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node's log potential is the sum of its feature weights, and each edge's depends on the parent and child
states. Messages are passed for all trees at once, one depth level at a time.
"""

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_PENALTY = 0.5


class Trees(NamedTuple):
    """A batch of trees: node `parents`, `features` as one row of indices per feature type, and node indices by level."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]


def build_trees(parents: np.ndarray, depths: np.ndarray, features: np.ndarray) -> Trees:
    """Build trees from nodes in document order, with roots at depth 0."""
    return Trees(
        parents,
        features,
        np.split(np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]),
    )


def _softmax(log_potentials: np.ndarray) -> np.ndarray:
    potentials = np.exp(log_potentials - log_potentials.max(axis=0))
    return potentials / potentials.sum(axis=0)


class TreeModel(NamedTuple):
    """Log potentials: `node_weights[state, feature]` and `edge_weights[parent_state, child_state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each state (row) at each node, and expected parent-child state pair counts."""
        edge_potentials = np.exp(self.edge_weights)
        inside_scores = sum(
            self.node_weights.take(feature_ids, axis=1)
            for feature_ids in trees.features
        )
        upward_pass = []
        for nodes in reversed(trees.levels[1:]):
            belief = _softmax(inside_scores.take(nodes, axis=1))
            message = edge_potentials @ belief
            parents = trees.parents[nodes]
            first_children = np.flatnonzero(np.diff(parents, prepend=-1))
            inside_scores[:, parents[first_children]] += np.add.reduceat(
                np.log(message), first_children, axis=1
            )
            upward_pass.append((nodes, parents, belief, message))

        marginals = _softmax(inside_scores)
        pair_counts = np.zeros_like(edge_potentials)
        for nodes, parents, belief, message in reversed(upward_pass):
            downward_message = marginals.take(parents, axis=1) / message
            marginals[:, nodes] = belief * (edge_potentials.T @ downward_message)
            pair_counts += edge_potentials * (downward_message @ belief.T)
        return marginals, pair_counts


def fit_tree_model(
    trees: Trees, states: np.ndarray, n_states: int, n_features: int, steps: int = 100
) -> TreeModel:
    """Maximise the L2-regularised conditional likelihood of the nodes' `states` using Adam."""
    targets = (states == np.arange(n_states)[:, None]).astype(float)
    children = np.flatnonzero(trees.parents != np.arange(len(states)))
    observed_pairs = targets[:, trees.parents[children]] @ targets[:, children].T

    weights = np.zeros((n_states, n_features + n_states))
    model = TreeModel(weights[:, :n_features], weights[:, n_features:])
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        marginals, expected_pairs = model.infer(trees)
        errors = marginals - targets
        node_gradient = [
            sum(
                np.bincount(feature_ids, error, n_features)
                for feature_ids in trees.features
            )
            for error in errors
        ]
        gradient = (
            np.hstack([node_gradient, expected_pairs - observed_pairs])
            + _PENALTY * weights
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return model

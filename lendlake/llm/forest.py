"""A random forest binary classifier (Breiman, 2001), small enough to ship in a task closure."""

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np

# Both children of a leaf point back to it, so all rows can be traversed for a fixed depth.
_NODE_DTYPE = np.dtype(
    [("feature", int), ("threshold", float), ("children", int, 2), ("share", float)]
)


class RandomForest(NamedTuple):
    trees: list[np.ndarray]
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over its leaves in all trees."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            node_ids = np.zeros(len(features), int)
            for _ in range(self.depth):
                is_above = (
                    features[rows, tree["feature"][node_ids]]
                    > tree["threshold"][node_ids]
                )
                node_ids = tree["children"][node_ids, is_above.astype(int)]
            total += tree["share"][node_ids]
        return total / len(self.trees)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    """Return the (feature, threshold) of lowest Gini impurity over sampled non-constant features."""
    non_constant = np.flatnonzero(np.ptp(features, axis=0))
    if not len(non_constant):
        return None
    candidates = rng.permutation(non_constant)[: ceil(sqrt(features.shape[1]))]
    order = np.argsort(features[:, candidates], axis=0)
    values = np.take_along_axis(features[:, candidates], order, axis=0)
    left_positives = labels[order].cumsum(axis=0)[:-1]
    left_size = np.arange(1, len(labels))[:, None]
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / left_size) + right_positives * (
        1 - right_positives / (len(labels) - left_size)
    )
    impurity[values[:-1] == values[1:]] = np.inf
    split_index, column = np.unravel_index(impurity.argmin(), impurity.shape)
    return candidates[column], values[split_index : split_index + 2, column].mean()


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, rng: np.random.Generator
) -> np.ndarray:
    nodes = []

    def build_node(rows: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        positive_rate = labels[rows].mean()
        nodes.append((0, 0.0, (node_id, node_id), positive_rate))
        can_split = depth < max_depth and 0 < positive_rate < 1
        if can_split and (split := _find_best_split(features[rows], labels[rows], rng)):
            is_above = features[rows, split[0]] > split[1]
            children = build_node(rows[~is_above], depth + 1), build_node(
                rows[is_above], depth + 1
            )
            nodes[node_id] = (*split, children, positive_rate)
        return node_id

    build_node(rng.integers(len(labels), size=len(labels)), 0)
    return np.array(nodes, _NODE_DTYPE)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 14,
    seed: int = 0,
) -> RandomForest:
    """Fit each tree on a bootstrap sample of the rows. Requires at least one row."""
    rng = np.random.default_rng(seed)
    return RandomForest(
        [_grow_tree(features, labels, max_depth, rng) for _ in range(num_trees)],
        max_depth,
    )

"""Gradient-boosted trees for binary classification, with monotonic constraints.

The model is fitted on a bounded sample and stored as a few flat arrays, so it can be serialised
with each task and score a whole batch with a few vectorised operations per tree level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.calibration import sigmoid

# Split candidates per feature: this many quantiles, plus as many evenly spaced values.
_NUM_CUTS = 32
_NUM_BINS = 2 * _NUM_CUTS + 1

# The L2 penalty on leaf values, and the minimum sum of Hessians required in a leaf.
_L2_PENALTY = 1.0
_MIN_LEAF_WEIGHT = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so every row can take ``depth`` steps in every tree.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of ``features``."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)


@dataclass
class _Node:
    value: float
    left: int
    feature: int = 0
    threshold: float = np.inf


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit a forest to finite ``features`` and 0/1 ``labels`` by Newton boosting with logistic loss.

    ``directions`` sets each feature's monotonic constraint on the margin: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained. With no training rows, every margin is 0.
    """
    builder = _TreeBuilder(features, np.array(directions), depth)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(trees):
        probs = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += learning_rate * builder.add_tree(labels - probs, probs * (1 - probs))
    return Forest(
        bias,
        depth,
        np.array(roots),
        feature=np.array([node.feature for node in builder.nodes]),
        threshold=np.array([node.threshold for node in builder.nodes]),
        left=np.array([node.left for node in builder.nodes]),
        value=learning_rate * np.array([node.value for node in builder.nodes]),
    )


class _TreeBuilder:
    """Histogram-based tree builder that stores all trees in a single node list."""

    def __init__(self, features: np.ndarray, directions: np.ndarray, depth: int):
        self.nodes: list[_Node] = []
        self._directions, self._depth = directions, depth
        self._cuts = [_cut_points(column) for column in features.T]
        bins = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(self._cuts, features.T)
        ]
        self._slots = np.column_stack(bins) + _NUM_BINS * np.arange(len(directions))

    def add_tree(self, residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Add a tree and return its prediction for each row.

        After a split on a constrained feature, the midpoint of the two child values bounds all
        leaves in each subtree. This enforces monotonicity for the whole tree, not just that split.
        """
        predictions = np.zeros(len(residuals))
        root = self._add_leaf(residuals.sum() / (weights.sum() + _L2_PENALTY))
        stack = [(root, np.arange(len(residuals)), (-np.inf, np.inf), 0)]
        while stack:
            node, rows, (low, high), level = stack.pop()
            predictions[rows] = node.value
            if level == self._depth:
                continue
            split = self._best_split(rows, residuals, weights, low, high)
            if split is None:
                continue
            slot, *values = split
            node.feature, cut_idx = divmod(slot, _NUM_BINS)
            node.threshold, node.left = self._cuts[node.feature][cut_idx], len(
                self.nodes
            )
            midpoint = sum(values) / 2
            sign = self._directions[node.feature]
            bounds = (
                [(low, midpoint), (midpoint, high)][::sign]
                if sign
                else [(low, high)] * 2
            )
            left_mask = self._slots[rows, node.feature] <= slot
            for value, child_rows, bound in zip(
                values, (rows[left_mask], rows[~left_mask]), bounds
            ):
                stack.append((self._add_leaf(value), child_rows, bound, level + 1))
        return predictions

    def _add_leaf(self, value: float) -> _Node:
        self.nodes.append(_Node(value, left=len(self.nodes)))
        return self.nodes[-1]

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, float, float] | None:
        """Return the left child's last histogram slot and both leaf values, or None if no gain."""
        slots = self._slots[rows].ravel()
        n_cols = len(self._directions)

        def sum_by_side(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                slots, np.repeat(values[rows], n_cols), n_cols * _NUM_BINS
            )
            left = histogram.reshape(n_cols, _NUM_BINS).cumsum(axis=1)
            return np.stack([left, left[:, -1:] - left])

        def value_and_gain(
            residual: np.ndarray, weight: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            value = np.clip(residual / (weight + _L2_PENALTY), low, high)
            return value, value * (2 * residual - value * (weight + _L2_PENALTY))

        child_weights = sum_by_side(weights)
        (left, right), child_gains = value_and_gain(
            sum_by_side(residuals), child_weights
        )
        _, parent_gain = value_and_gain(residuals[rows].sum(), weights[rows].sum())
        is_valid = (child_weights >= _MIN_LEAF_WEIGHT).all(axis=0)
        is_valid &= (right - left) * self._directions[:, None] >= 0
        gain = np.where(is_valid, child_gains.sum(axis=0) - parent_gain, 0).ravel()
        if gain.max() < 1e-6:
            return None
        # All cut points in an empty gap between classes tie on gain. The middle one is most robust.
        best_slots = np.flatnonzero(gain == gain.max())
        slot = int(best_slots[len(best_slots) // 2])
        return slot, left.flat[slot], right.flat[slot]


def _cut_points(column: np.ndarray) -> np.ndarray:
    if not len(column):
        return column
    fractions = (np.arange(_NUM_CUTS) + 0.5) / _NUM_CUTS
    return np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )

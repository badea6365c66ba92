"""Probability calibration of raw scores (Platt scaling)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NEWTON_STEPS = 100
_RIDGE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps raw scores to probabilities."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by maximum likelihood on held-out 0/1 labels. With no labels, always predict 0.5.

        Targets use add-one smoothing, so the slope is finite even if the scores separate the
        classes perfectly.
        """
        if not len(scores):
            return cls()
        positives = labels.sum()
        negatives = len(labels) - positives
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        centre = scores.mean()
        scale = np.ptp(scores) or 1.0
        design = np.column_stack([(scores - centre) / scale, np.ones(len(scores))])

        def loss(weights: np.ndarray) -> float:
            margins = design @ weights
            return (np.logaddexp(0, margins) - targets * margins).sum()

        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (targets - probs))
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        slope = weights[0] / scale
        return cls(float(slope), float(weights[1] - slope * centre))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each score."""
        return sigmoid(self.slope * scores + self.intercept)

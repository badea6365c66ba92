"""Tests for boosted trees and calibration on data with known ground truth."""

import numpy as np
import pytest

from tallyhouse.llm.boosting import fit_forest
from tallyhouse.llm.calibration import Calibration, sigmoid


def test_forest_learns_two_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000], [0, 0, 0])
    assert ((forest.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    features = np.random.default_rng(1).random((2000, 2))
    signal = direction * 6 * (features[:, 0] - 0.5) + 3 * np.sin(
        20 * features.prod(axis=1)
    )
    labels = (signal > 0).astype(int)
    grid = np.stack(
        np.meshgrid(*[np.linspace(0, 1, 60)] * 2, indexing="ij"), -1
    ).reshape(-1, 2)

    def compute_margin_deltas(constraints):
        margins = fit_forest(features, labels, constraints, trees=20).margins(grid)
        return direction * np.diff(margins.reshape(60, 60), axis=0)

    constrained_deltas = compute_margin_deltas([direction, 0])
    assert constrained_deltas.min() >= -1e-12 and constrained_deltas.max() > 0.5
    assert compute_margin_deltas([0, 0]).min() < -0.5


@pytest.mark.parametrize("labels, sign", [([], 0), ([1] * 5, 1), ([0] * 5, -1)])
def test_empty_or_single_class_input_gives_constant_prediction(labels, sign):
    forest = fit_forest(np.ones((len(labels), 2)), np.array(labels), [1, 0], trees=3)
    assert np.sign(forest.margins(np.array([[0.0, 0], [5, 5]]))).tolist() == [
        sign,
        sign,
    ]


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(2)
    scores = rng.normal(0.02, 0.01, 50_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(200 * scores - 3)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (200, -3), rel=0.05
    )


def test_calibration_is_not_overconfident_on_separable_or_constant_scores():
    labels = np.array([0] * 8 + [1] * 8)
    separable = Calibration.fit(labels.astype(float), labels)
    assert separable.probabilities(np.array([0, 1])) == pytest.approx([0.1, 0.9])
    assert Calibration.fit(np.ones(16), labels).probabilities(
        np.ones(1)
    ) == pytest.approx([0.5])

"""Tests that the label model recovers known accuracies and the linear scorer recovers known weights."""

import numpy as np
import pytest

from tiffin.llm.weak_labels import SparseFeatures, LabelModel, LinearScorer


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    y_true = np.where(rng.random(60_000) < 0.7, 1, -1)
    votes = (
        y_true[:, None]
        * np.where(rng.random((len(y_true), 5)) < accuracies, 1, -1)
        * (rng.random((len(y_true), 5)) < 0.8)
    )
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), least_accuracy=0
    )
    assert model.shares[0] == pytest.approx(0.7, abs=0.02)
    assert model.accuracies[0] == pytest.approx(accuracies, abs=0.03)
    assert model.accuracies[1] == pytest.approx(accuracies, abs=0.03)
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == (y_true > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (y_true > 0))
        > majority_accuracy + 0.05
    )


def test_label_model_detects_rare_defect_despite_class_imbalance():
    clean = [1, 1, 1, 1, 1, 1]
    common_defect = [-1, -1, -1, -1, 1, 1]
    rare_defect = [1, 1, 1, 1, -1, -1]
    votes = np.array([clean, common_defect, rare_defect])
    model = LabelModel.fit(votes, np.array([9000, 900, 100]), detects=votes[1:] < 0)
    assert model.posterior(votes) == pytest.approx([1, 0, 0], abs=0.01)
    assert model.shares == pytest.approx([0.9, 0.09, 0.01], abs=0.002)


def test_linear_scorer_fits_soft_labels():
    dense = np.random.default_rng(7).normal(size=(500, 3))
    features = SparseFeatures(
        np.arange(0, 1501, 3), np.tile([5, 1, 9], 500), dense.ravel()
    )
    labels = 1 / (1 + np.exp(-dense @ [2, -1, 0.5]))
    scorer = LinearScorer.fit(features, labels, dimensions=16, penalty=1e-6)
    assert scorer.weights[[5, 1, 9, 0]] == pytest.approx([2, -1, 0.5, 0], abs=0.01)
    assert scorer.probabilities(features) == pytest.approx(labels, abs=0.01)

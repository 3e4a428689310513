"""Weak supervision: train a classifier from cheap labellers that may overlap, conflict or abstain.

`LabelModel` estimates each labeller's accuracy from agreement between labellers, without ground truth (Dawid
and Skene, 1979). Its posterior probabilities serve as soft labels for training a `LinearScorer`, which can
generalise beyond the labellers (Ratner et al., 2016).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, pmod

from tiffin.llm.arrays import offsets_to_parent_indices, unpack_lists

YES, ABSTAIN, NO = 1, 0, -1

_EM_ROUNDS, _EM_TOLERANCE = 200, 1e-7

# Prior accuracy of a labeller on the classes it targets, and the prior's weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 5.0

_DESCENT_ROUNDS = 100
_DESCENT_TOLERANCE = 1e-6
_REMEMBERED_STEPS = 8


class LabelModel(NamedTuple):
    """Dawid-Skene model with class priors (``shares``) and an accuracy per class and labeller.

    The first class is the positive class. There may be several negative classes, each detected by only some
    labellers. If they were merged into one class, the most frequent would dominate the others.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        detects: np.ndarray | None = None,
        shares: Sequence[float] | None = None,
        least_accuracy: float = 0.6,
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``.

        ``detects`` has one row per negative class, marking the labellers that target it. The default is one
        negative class targeted by all labellers. Accuracy on a targeted class is floored at
        ``least_accuracy`` to prevent label switching. Pass ``shares`` to fix the class priors when labellers
        overlap too rarely to estimate them.
        """
        all_labellers = np.ones((1, votes.shape[1]), bool)
        target_mask = np.vstack(
            [all_labellers, all_labellers if detects is None else detects]
        )
        prior = np.where(target_mask, _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY)
        model = cls(
            np.array(shares or [1 / len(target_mask)] * len(target_mask)), prior
        )
        posteriors = model._membership(votes)
        for _ in range(_EM_ROUNDS):
            soft_counts = posteriors.T * counts
            correct_votes = np.vstack(
                [soft_counts[:1] @ (votes == YES), soft_counts[1:] @ (votes == NO)]
            )
            accuracies = (correct_votes + prior * _PRIOR_VOTES) / (
                soft_counts @ (votes != ABSTAIN) + _PRIOR_VOTES
            )
            estimated_shares = (soft_counts.sum(axis=1) + 1) / (
                counts.sum() + len(target_mask)
            )
            model = cls(
                model.shares if shares else estimated_shares,
                np.maximum(accuracies, target_mask * least_accuracy),
            )
            posteriors, prev_posteriors = model._membership(votes), posteriors
            if np.abs(posteriors - prev_posteriors).max(initial=0) < _EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return self._membership(votes)[:, 0]

    def _membership(self, votes: np.ndarray) -> np.ndarray:
        yes_probs = np.vstack([self.accuracies[:1], 1 - self.accuracies[1:]]).T
        likelihood = self.shares * np.exp(
            (votes == YES) @ np.log(yes_probs) + (votes == NO) @ np.log1p(-yes_probs)
        )
        return likelihood / likelihood.sum(axis=1, keepdims=True)


class SparseFeatures(NamedTuple):
    """Hashed features in CSR format: row ``i`` is ``offsets[i]:offsets[i + 1]`` of ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray


class LinearScorer(NamedTuple):
    """Logistic regression on hashed features. A feature present in every row acts as the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        dimensions: int,
        penalty: float,
    ) -> "LinearScorer":
        """Fit by minimising cross-entropy against the soft ``labels``, plus an L2 ``penalty``."""
        active_indices, columns = np.unique(features.indices, return_inverse=True)
        rows = offsets_to_parent_indices(features.offsets)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = np.bincount(rows, weights[columns] * features.values, len(labels))
            loss = (
                np.sum(np.logaddexp(0, margins) - labels * margins)
                + penalty / 2 * weights @ weights
            )
            gradient_terms = (_sigmoid(margins) - labels)[rows] * features.values
            return (
                loss,
                np.bincount(columns, gradient_terms, len(active_indices))
                + penalty * weights,
            )

        weights = np.zeros(dimensions, np.float32)
        weights[active_indices] = _minimise_lbfgs(
            loss_and_gradient, np.zeros(len(active_indices))
        )
        return cls(weights)

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        terms = self.weights[features.indices] * features.values.astype(np.float64)
        return _sigmoid(
            np.bincount(
                offsets_to_parent_indices(features.offsets),
                terms,
                len(features.offsets) - 1,
            )
        )


def vote_matrix(votes: pa.ChunkedArray, num_labellers: int) -> np.ndarray:
    """Convert a column of vote lists to a matrix with one row per item and one column per labeller."""
    return unpack_lists(votes)[1].reshape(-1, num_labellers)


def in_hash_sample(hash_key: Column, sample_size: int, total_rows: Column) -> Column:
    """Return a predicate that samples about ``sample_size`` of ``total_rows`` by hash, without a shuffle."""
    return pmod(hash_key, greatest(total_rows, lit(1))) < sample_size


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex ``objective`` that returns its loss and gradient."""
    (loss, gradient), history = objective(x), []
    for _ in range(_DESCENT_ROUNDS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        if -gradient @ direction <= _DESCENT_TOLERANCE * max(loss, 1):
            break
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [*history, (direction, trial[1] - gradient)][-_REMEMBERED_STEPS:]
        x, (loss, gradient) = x + direction, trial
    return x

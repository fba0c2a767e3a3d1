"""Weak supervision: train on heuristic labelling functions instead of ground-truth labels.

Spark counts the occurrences of each vote pattern across all rows. Expectation-maximisation needs
only those counts (Dawid and Skene, 1979), and its posterior labels are used to train a classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

YES, ABSTAIN, NO = 1, 0, -1

# Pseudocounts that give each labelling function a prior accuracy of 80% on both classes.
ASSUMED_RIGHT, ASSUMED_WRONG = 4.0, 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabelModel:
    """Model of labelling functions that are conditionally independent given the true label.

    Abstentions contribute no evidence.

    Attributes:
        prior: The fraction of positive rows.
        sensitivity: Each labelling function's accuracy when it votes on a positive row.
        specificity: Each labelling function's accuracy when it votes on a negative row.
    """

    prior: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        first_guess: np.ndarray,
        num_iterations: int = 200,
    ) -> LabelModel:
        """Run EM on distinct ``votes`` and their ``counts``, initialised from ``first_guess``."""
        yes_mask, no_mask = votes == YES, votes == NO

        def estimate_accuracy(
            weights: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
        ) -> np.ndarray:
            correct_counts = weights @ correct + ASSUMED_RIGHT
            return correct_counts / (
                correct_counts + weights @ incorrect + ASSUMED_WRONG
            )

        posterior = first_guess
        for _ in range(num_iterations):
            positive_counts = counts * posterior
            negative_counts = counts * (1 - posterior)
            model = cls(
                (positive_counts.sum() + 1) / (counts.sum() + 2),
                estimate_accuracy(positive_counts, yes_mask, no_mask),
                estimate_accuracy(negative_counts, no_mask, yes_mask),
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is positive, given its votes."""
        yes_log_ratio = np.log(self.sensitivity / (1 - self.specificity))
        no_log_ratio = np.log((1 - self.sensitivity) / self.specificity)
        log_likelihood_ratio = (votes == YES) @ yes_log_ratio + (
            votes == NO
        ) @ no_log_ratio
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)


def fit_logistic_regression(
    row_lengths: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.1,
    num_iterations: int = 150,
) -> np.ndarray:
    """Fit L2-regularised logistic regression on sparse rows and return the weights.

    ``targets`` are probabilities. Row i consists of the next ``row_lengths[i]`` entries of
    ``feature_indices`` and ``values``, and the values must be non-negative. Nesterov-accelerated
    gradient descent is preconditioned with a per-feature curvature bound, so rare features
    converge as fast as common ones.
    """
    row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths)
    row_sums = np.bincount(row_indices, values, len(row_lengths))
    curvature = (
        np.bincount(feature_indices, values * row_sums[row_indices], num_features) / 4
        + l2_penalty
    )
    weights = lookahead = np.zeros(num_features)
    for step in range(num_iterations):
        errors = (
            sigmoid(
                np.bincount(
                    row_indices, values * lookahead[feature_indices], len(row_lengths)
                )
            )
            - targets
        )
        gradient = np.bincount(
            feature_indices, values * np.repeat(errors, row_lengths), num_features
        )
        new_weights = lookahead - (gradient + l2_penalty * lookahead) / curvature
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights

"""Weak supervision: estimate labeler accuracies and train a classifier on the soft labels.

Both steps operate on a histogram with one row per distinct combination of votes and features.
It summarises the whole corpus, but its size depends only on the number of labelers.
"""

from __future__ import annotations

import numpy as np

# A labeler's prior accuracy is weighted as this many pseudo-votes plus this fraction of its votes.
# The fraction keeps a labeler's polarity from flipping when the corpus has no positives of its type.
_PRIOR_VOTES = 20
_PRIOR_POSITIVE_RATE = 0.25

# Sample weight for an extra copy of each example with its votes masked. This makes the classifier
# learn from the features instead of just reproducing the labelers' votes.
_HIDDEN_WEIGHT = 0.2
_L2_PENALTY = 5.0
_MAX_ITERATIONS = 200


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    is_certain: np.ndarray,
    prior_accuracies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being positive.

    Uses expectation-maximisation. ``votes`` are 1, -1 or 0 (abstain). Labeler errors are assumed
    to be independent, and rows flagged in ``is_certain`` are known positives.
    """
    n_votes = counts @ (votes != 0)
    prior_weight = _PRIOR_VOTES + _PRIOR_POSITIVE_RATE * n_votes
    accuracies = prior_accuracies
    for _ in range(_MAX_ITERATIONS):
        posteriors = np.where(is_certain, 1.0, _sigmoid(votes @ _logit(accuracies)))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = accuracies
        accuracies = (n_correct + prior_weight * prior_accuracies) / (
            n_votes + prior_weight
        )
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies, posteriors


def fit_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    accuracies: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights for votes and features to soft labels by damped Newton steps.

    With few examples, the L2 penalty keeps the weights close to those implied by ``accuracies``.
    """
    inputs = np.block([[votes, features], [np.zeros_like(votes), features]])
    counts = np.concatenate([counts, _HIDDEN_WEIGHT * counts])
    soft_labels = np.tile(soft_labels, 2)
    prior_mean = np.concatenate([_logit(accuracies), np.zeros(features.shape[1])])
    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (soft_labels - predicted)) - _L2_PENALTY * (
            weights - prior_mean
        )
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + _L2_PENALTY * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))

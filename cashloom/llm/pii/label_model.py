"""Train a span classifier from labeler votes using weak supervision.

Candidates with the same votes and traits are interchangeable, so Spark counts each combination
over the whole corpus and training uses only those counts. The number of combinations is bounded
regardless of data size: at most ``3 ** labelers * 2 ** traits``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.llm.pii.labelers import TRAITS, VotedKind
from cashloom.scale.pieces import number_array

# Prior probabilities that a labeler votes negative, abstains or votes positive, for non-PII
# (first row) and PII (second row) candidates. The prior's strength is a pseudo-count of
# candidates. A vote in either direction starts with a likelihood ratio of about 17 to 1.
_PRIOR_VOTES = np.array([[0.17, 0.8, 0.03], [0.01, 0.49, 0.5]])
_PRIOR_STRENGTH = 20.0
# The classifier is regularised towards a majority vote in which each vote has this weight.
_VOTE_WEIGHT = 2.0
_L2_PENALTY = 0.5
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanModel:
    """A logistic classifier with a weight for each of a signal's values -1, 0 and 1.

    ``reliabilities`` maps each labeler to its estimated accuracy, excluding abstentions.
    """

    bias: float
    weights: list[float]
    reliabilities: dict[str, float]

    @classmethod
    def fit(cls, kind: VotedKind, counts: Mapping[tuple[int, ...], int]) -> SpanModel:
        """Fit the model to counts per signal combination. Empty counts give a majority vote."""
        n_labelers = len(kind.labelers)
        combinations = sorted(counts)
        signals = np.array(combinations, np.int64).reshape(-1, n_labelers + len(TRAITS))
        one_hot = np.eye(3)[signals + 1]
        frequencies = np.array([*map(counts.get, combinations)], float)
        posteriors, vote_counts = _expectation_maximisation(
            one_hot[:, :n_labelers], frequencies
        )

        prior_weights = _VOTE_WEIGHT * np.array(
            [-0.5, *[-1, 0, 1] * n_labelers, *[0, 0, 0] * len(TRAITS)]
        )
        active_signals = (one_hot * [1, 0, 1]).reshape(
            len(combinations), len(prior_weights) - 1
        )
        features = np.column_stack([np.ones(len(combinations)), active_signals])
        bias, *weights = _fit_logistic_regression(
            features, posteriors, frequencies, prior_weights
        ).tolist()
        correct = vote_counts[0, :, 0] + vote_counts[1, :, 2]
        incorrect = vote_counts[0, :, 2] + vote_counts[1, :, 0]
        names = [labeler.name for labeler in kind.labelers]
        return cls(
            bias, weights, dict(zip(names, (correct / (correct + incorrect)).tolist()))
        )

    def probability(self, signals: Column) -> Column:
        weights = number_array(self.weights)
        terms = F.transform(
            signals, lambda value, index: F.get(weights, 3 * index + value + 1)
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.bias), add)))


def _expectation_maximisation(
    votes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each combination's posterior PII probability and the vote counts by class and labeler.

    Uses the Dawid-Skene (1979) model, where labelers are conditionally independent given the true
    label, initialised from the majority vote. Candidates with no positive vote are always non-PII,
    which prevents label switching. Conflicting votes are resolved by the labelers' accuracy on
    other candidates; if the corpus has no such evidence, the positive vote tends to win.
    """
    negative_votes, _, positive_votes = votes.sum(axis=1).T
    has_positive_vote = positive_votes > 0
    posteriors = (positive_votes > negative_votes).astype(float)
    while True:
        expected_counts = frequencies[:, None] * np.column_stack(
            [1 - posteriors, posteriors]
        )
        vote_counts = np.einsum("nc,nlv->clv", expected_counts, votes)
        vote_counts += _PRIOR_STRENGTH * _PRIOR_VOTES[:, None]
        class_counts = expected_counts.sum(axis=0) + _PRIOR_STRENGTH
        log_p_non_pii, log_p_pii = np.log(vote_counts / class_counts[:, None, None])
        log_odds = np.einsum("nlv,lv->n", votes, log_p_pii - log_p_non_pii) + np.log(
            class_counts[1] / class_counts[0]
        )
        previous = posteriors
        posteriors = has_positive_vote * _sigmoid(log_odds)
        if np.allclose(posteriors, previous, rtol=0, atol=_TOLERANCE):
            return posteriors, vote_counts


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    frequencies: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit soft targets using damped Newton steps and an L2 penalty centred on ``prior_weights``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _L2_PENALTY / 2 * np.square(weights - prior_weights).sum()
        return frequencies @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior_weights
    while True:
        predicted = _sigmoid(features @ weights)
        errors = frequencies * (predicted - targets)
        gradient = features.T @ errors + _L2_PENALTY * (weights - prior_weights)
        hessian = (features.T * frequencies * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(prior_weights)), gradient
        )
        while (above_tolerance := np.abs(step).max() > _TOLERANCE) and loss(
            weights - step
        ) >= loss(weights):
            step /= 2
        if not above_tolerance:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

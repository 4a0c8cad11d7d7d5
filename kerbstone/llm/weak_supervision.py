"""Weak supervision: learn from labelers of unknown accuracy, without ground-truth labels.

Both models are fitted to vote pattern counts, which Spark aggregates over the whole corpus. The
number of distinct patterns depends only on the labelers, not on the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_ITERATIONS = 100
NEWTON_ITERATIONS = 50

# The prior is weighted as this many pseudo-examples plus this fraction of the observed examples.
# This prevents label switching and class collapse at any corpus size.
PRIOR_PSEUDO_COUNT = 20.0
PRIOR_WEIGHT_FRACTION = 0.05


@dataclass(frozen=True)
class CandidatePatterns:
    """Distinct combinations of candidate group, votes and features, with their counts."""

    groups: np.ndarray
    # One column per labeler: 1 if it fires, 0 if it does not, and NaN if it abstains.
    votes: np.ndarray
    # Additional binary features, used only by the classifier.
    traits: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression with a bias per group and separate weights for each feature's 1 and 0."""

    biases: np.ndarray
    if_yes: np.ndarray
    if_no: np.ndarray

    def probabilities(self, groups: np.ndarray, features: np.ndarray) -> np.ndarray:
        feature_logits = (features == 1) @ self.if_yes + (features == 0) @ self.if_no
        return _sigmoid(self.biases[groups] + feature_logits)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model (1979): conditionally independent labelers with individual error rates."""

    # Prior probability of a positive candidate in each group.
    priors: np.ndarray
    # True positive rate and false positive rate of each labeler.
    on_true: np.ndarray
    on_false: np.ndarray

    def fitted(self, patterns: CandidatePatterns) -> LabelModel:
        """Fit the rates by expectation-maximisation, with this model as initial value and prior."""
        fired = patterns.votes == 1
        voted = ~np.isnan(patterns.votes)
        group_one_hot = np.eye(len(self.priors))[patterns.groups]
        model = self
        for _ in range(EM_ITERATIONS):
            pos_counts = patterns.counts * model.soft_labels(patterns)
            neg_counts = patterns.counts - pos_counts
            model = LabelModel(
                _smoothed_rate(
                    pos_counts @ group_one_hot,
                    patterns.counts @ group_one_hot,
                    self.priors,
                ),
                _smoothed_rate(pos_counts @ fired, pos_counts @ voted, self.on_true),
                _smoothed_rate(neg_counts @ fired, neg_counts @ voted, self.on_false),
            )
        return model

    def soft_labels(self, patterns: CandidatePatterns) -> np.ndarray:
        return self._log_odds(0).probabilities(patterns.groups, patterns.votes)

    def teach(self, patterns: CandidatePatterns) -> SpanClassifier:
        """Train a classifier on the soft labels, using ``votes`` and ``traits`` as features.

        A ridge penalty shrinks the weights towards this model, which dominates where data is sparse.
        """
        features = np.hstack([patterns.votes, patterns.traits])
        design = np.hstack(
            [np.eye(len(self.priors))[patterns.groups], features == 1, features == 0]
        )
        prior = self._log_odds(patterns.traits.shape[1])
        weights = prior_weights = np.concatenate(
            [prior.biases, prior.if_yes, prior.if_no]
        )
        labels = self.soft_labels(patterns)
        # Sharpen the labels by squaring the odds, so that the classifier learns which features
        # correlate with confident votes instead of just reproducing the votes.
        labels = labels**2 / (labels**2 + (1 - labels) ** 2)
        ridge = PRIOR_PSEUDO_COUNT + PRIOR_WEIGHT_FRACTION**2 * patterns.counts.sum()
        for _ in range(NEWTON_ITERATIONS):
            predicted = _sigmoid(design @ weights)
            gradient = design.T @ (patterns.counts * (predicted - labels)) + ridge * (
                weights - prior_weights
            )
            hessian = (
                design.T * (patterns.counts * predicted * (1 - predicted))
            ) @ design
            step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
            weights = weights - step / max(1.0, np.abs(step).max())
        biases, feature_weights = np.split(weights, [len(self.priors)])
        return SpanClassifier(biases, *np.split(feature_weights, 2))

    def _log_odds(self, num_extra_features: int) -> SpanClassifier:
        return SpanClassifier(
            np.log(self.priors / (1 - self.priors)),
            np.pad(np.log(self.on_true / self.on_false), (0, num_extra_features)),
            np.pad(
                np.log((1 - self.on_true) / (1 - self.on_false)),
                (0, num_extra_features),
            ),
        )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    prior_weight = PRIOR_PSEUDO_COUNT + PRIOR_WEIGHT_FRACTION * trials
    return (successes + prior_weight * prior) / (trials + prior_weight)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

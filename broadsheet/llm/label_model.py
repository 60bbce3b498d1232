"""A generative label model that estimates the accuracies and dependencies of noisy labelling functions (LFs).

Votes are generated from a latent class. Each LF fires or abstains, conditioned on the class and at most one other
LF. The dependency graph is the maximum spanning forest of the within-class correlations, which avoids double-counting
redundant LFs. The model is fitted by expectation-maximisation on vote pattern counts, not individual documents.
"""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.linear import softmax

ITERATIONS = 50
MIN_CORRELATION = 0.2
# Pseudocount that keeps the rates of rarely firing LFs away from 0 and 1.
SMOOTHING = 0.5
# Weight of a labelled document relative to an unlabelled one. The model fits only approximately when a class has
# several subpopulations, and unlabelled documents would otherwise pull a whole subpopulation into the wrong class.
LABELLED_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. `firing[c, s, v]` is the probability that LF `v` fires given class `c` and parent vote `s`.

    An LF with no dependency has parent -1. An LF's accuracy is how often it is correct when it fires.
    """

    prior: np.ndarray
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        firing_probs = self.firing[
            :,
            _parent_votes(votes, self.parents).astype(int),
            np.arange(len(self.parents)),
        ]
        return softmax(
            np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(axis=2).T
            + np.log(self.prior)
        )[:, 1]


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the model to the boolean patterns in `votes`, given their `counts` and `labels` (NaN if unlabelled).

    `polarities` holds the class each LF votes for. No labelled rows are required, but any present anchor the fit.
    """
    posterior = np.where(votes @ (2 * polarities - 1) > 0, 0.9, 0.01)
    counts = counts * np.where(np.isnan(labels), 1, LABELLED_WEIGHT)
    for _ in range(ITERATIONS):
        posterior = np.where(np.isnan(labels), posterior, labels)
        model = _maximization_step(
            votes, np.stack([1 - posterior, posterior]) * counts, polarities
        )
        posterior = model.posterior(votes)
    return model


def _maximization_step(
    votes: np.ndarray, soft_counts: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Estimate the maximum-likelihood model, where `soft_counts[c]` is each pattern's expected count in class `c`."""
    class_counts = soft_counts.sum(axis=1) + SMOOTHING
    fire_counts = soft_counts @ votes
    covariance = (votes.T * soft_counts.sum(axis=0)) @ votes - (
        fire_counts.T / class_counts
    ) @ fire_counts
    std = np.sqrt(np.diag(covariance) + SMOOTHING)
    correlations = covariance / np.outer(std, std)
    parents = _maximum_spanning_forest(np.abs(correlations))

    parent_fired = _parent_votes(votes, parents)
    rates = [
        (soft_counts @ (votes & state) + SMOOTHING)
        / (soft_counts @ state + 2 * SMOOTHING)
        for state in (~parent_fired, parent_fired)
    ]
    firing_probs = np.stack(rates, axis=1)
    # An LF may be uninformative, but it must never become evidence for the class opposite to its polarity.
    firing_probs[1] = np.where(
        polarities == 1, firing_probs.max(axis=0), firing_probs.min(axis=0)
    )
    accuracies = (fire_counts[polarities, np.arange(len(polarities))] + SMOOTHING) / (
        fire_counts.sum(axis=0) + 2 * SMOOTHING
    )
    return LabelModel(
        class_counts / class_counts.sum(),
        parents,
        firing_probs,
        accuracies,
        correlations,
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges above `MIN_CORRELATION` (Prim's algorithm)."""
    node_count = len(weights)
    parents = np.full(node_count, -1)
    best_weights = np.full(node_count, MIN_CORRELATION)
    unvisited = np.ones(node_count, bool)
    for _ in range(node_count):
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        is_better = unvisited & (weights[node] > best_weights)
        parents[is_better], best_weights[is_better] = node, weights[node, is_better]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)

"""A generative model of labelling function (LF) votes given a latent binary label, fitted by expectation maximization.

To avoid double-counting correlated LFs, each LF depends on the label and on one other LF, following the tree of
strongest conditional dependencies (tree-augmented naive Bayes; Friedman et al., "Bayesian Network Classifiers",
1997). The model is fitted on the counts of distinct vote patterns, whose number doesn't grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudo-counts of an LF abstaining and firing, for label 0 and label 1. They encode the prior that a vote is evidence
# for label 1, which makes the classes identifiable when there is no labelled data.
_PSEUDO_COUNTS = np.array([[1.99, 0.01], [1.8, 0.2]])


@dataclass(frozen=True, eq=False)
class LabelModel:
    """``joint[y, i, j, a, b]`` is the weighted count of rows with label y where LF i outputs a and LF j outputs b.

    LF 0 is the root of the dependency tree, and every other LF depends on its entry in ``parents``.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> LabelModel:
        """Fit on ``votes``, one boolean row per pattern, and each pattern's ``counts`` of label 0, label 1 and unlabelled rows.

        The E-step assumes a pattern's unlabelled rows are distributed like its labelled rows, counting the posterior as
        one extra observation. Otherwise a type of toxic text that the tree models poorly could drift into the other class.
        """
        negatives, positives, unlabelled = counts.T
        posterior = np.where(votes.any(axis=1), 0.9, 0.01)
        for _ in range(iterations):
            expected_positives = (
                unlabelled * (positives + posterior) / (negatives + positives + 1)
            )
            weights = (
                negatives + unlabelled - expected_positives,
                positives + expected_positives,
            )
            joint = np.stack(
                [_pair_counts(votes, label_weights) for label_weights in weights]
            )
            model = cls(joint, _maximum_spanning_tree(joint))
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_indexes = np.arange(len(self.parents))
        vote_values = votes.astype(np.intp)
        tables = self.joint[:, self.parents, lf_indexes].copy()
        tables[:, 0] = tables[:, 0].sum(axis=1, keepdims=True)
        tables += _PSEUDO_COUNTS[:, None, None]
        log_probs = np.log(tables / tables.sum(axis=3, keepdims=True))
        log_negatives, log_positives = np.log(
            self.joint[:, 0, 0].sum(axis=(1, 2)) + _PSEUDO_COUNTS.sum(axis=0)
        )
        return sigmoid(
            log_positives
            - log_negatives
            + (log_probs[1] - log_probs[0])[
                lf_indexes, vote_values[:, self.parents], vote_values
            ].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated precision of each LF, or 0.5 if it never fires."""
        false_positives, true_positives = (
            self.joint[..., 1, 1].diagonal(axis1=1, axis2=2) + 0.5
        )
        return true_positives / (false_positives + true_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        cooccurrences = self.joint[..., 1, 1]
        totals = self.joint.sum(axis=(3, 4)) + 1e-12
        vote_counts = cooccurrences.diagonal(axis1=1, axis2=2)
        covariance = (
            cooccurrences - vote_counts[:, :, None] * vote_counts[:, None, :] / totals
        ).sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        return covariance / np.outer(std, std)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    return np.tensordot(
        one_hot * weights[:, None, None], one_hot, axes=(0, 0)
    ).transpose(0, 2, 1, 3)


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of mutual information conditional on the label."""
    joint = joint + 1e-9
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    mutual_info = (
        joint
        * np.log(
            joint * marginal_i.sum(axis=3, keepdims=True) / (marginal_i * marginal_j)
        )
    ).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), np.intp)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        frontier_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], visited[child] = parent, True
    return parents

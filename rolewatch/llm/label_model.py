"""A generative label model for labeling functions (LFs) that are correlated and vary in accuracy.

Conditioned on the latent class, the LFs form a dependency tree in which each has one parent (Chow and Liu, 1968).
Correlated LFs end up linked, so their agreement is not double-counted. Expectation-maximization jointly estimates
the tree and its probabilities from the document count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of the joint distribution of the class and the LF votes.

    ``joint[c, i, j, a, b]`` is the probability of class ``c`` with LFs ``i`` and ``j`` in states ``a`` and ``b``.
    State 1 is a vote for the LF's class in ``sides``, and state 0 is an abstention. LF 0 is the root of the tree.
    """

    sides: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of ``votes``."""
        lf_indices = np.arange(len(self.sides))
        parent_votes = votes[:, self.parents]
        pair_probs = self.joint[:, lf_indices, self.parents, votes, parent_votes]
        parent_marginals = self.joint.sum(axis=3)[
            :, lf_indices, self.parents, parent_votes
        ]
        log_probs = np.log(parent_marginals[:, :, 0]) + np.log(
            pair_probs / parent_marginals
        )[:, :, 1:].sum(axis=2)
        return (1 + np.tanh((log_probs[1] - log_probs[0]) / 2)) / 2

    def accuracies(self) -> np.ndarray:
        """Return each LF's probability of being correct when it does not abstain."""
        lf_indices = np.arange(len(self.sides))
        vote_probs = self.joint.sum(axis=4)[:, lf_indices, lf_indices, 1]
        return vote_probs[self.sides, lf_indices] / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, controlling for the class."""
        joint = self.joint
        expected = (
            joint[..., 1, :].sum(axis=3)
            * joint[..., 1].sum(axis=3)
            / joint.sum(axis=(3, 4))
        )
        covariance = (joint[..., 1, 1] - expected).sum(axis=0)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-300))
        return covariance / stddev / stddev[:, None]


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximizes class-conditional mutual information."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = (
        joint * np.log(joint * joint.sum(axis=(3, 4), keepdims=True) / marginal_product)
    ).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    polarities: np.ndarray,
    gold_labels: np.ndarray,
    max_steps: int = 50,
) -> LabelModel:
    """Fit the model to vote patterns and their ``counts`` using EM, initialized by majority vote.

    ``gold_labels`` holds the known class of each pattern's documents, or NaN if unknown. Known classes are not
    required, but they keep the latent classes aligned with the true ones.
    """
    n_lfs = len(polarities)
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(float)
    )
    posteriors = np.where(
        np.isnan(gold_labels), votes @ (2 * polarities - 1) > 0, gold_labels
    )
    for _ in range(max_steps):
        pair_counts = (
            np.stack(
                [
                    (one_hot.T * counts * class_probs) @ one_hot
                    for class_probs in (1 - posteriors, posteriors)
                ]
            )
            + SMOOTHING
        )
        joint = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4) / (
            counts.sum() + 8 * SMOOTHING
        )
        model = LabelModel(polarities, joint, _build_chow_liu_tree(joint))
        prev_posteriors, posteriors = posteriors, np.where(
            np.isnan(gold_labels), model.posteriors(votes), gold_labels
        )
        if np.allclose(prev_posteriors, posteriors, atol=1e-6):
            break
    return model

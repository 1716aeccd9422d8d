"""Generative label model in which each vote depends on a latent label and on at most one other labelling function.

The dependencies form a forest, learned from the conditional mutual information between labelling functions given the
label (Chow and Liu, 1968; Friedman, Geiger and Goldszmidt, 1997), so a redundant function adds no evidence. The model
is fitted by expectation-maximization on the counts of distinct vote patterns, which summarize the whole corpus.
"""

from dataclasses import dataclass

import numpy as np

# Two labelling functions are treated as independent if their mutual information is below this fraction of the smaller
# of their entropies.
_MIN_DEPENDENCE = 0.1

# Pseudocount that shrinks each per-label firing rate toward the rate pooled over both labels.
_SMOOTHING = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


@dataclass(frozen=True)
class LabelModel:
    prior: float
    parents: np.ndarray
    """Index of each labelling function's parent in the dependency forest, or -1 for a root."""
    firing: np.ndarray
    """Firing probabilities, indexed by label, parent vote and labelling function."""
    accuracies: np.ndarray
    """Probability that each labelling function is correct when it fires."""
    correlations: np.ndarray
    """Pairwise correlations between labelling functions after controlling for the label."""

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of ``votes``."""
        firing_probs = self.firing[
            :, _parent_votes(votes, self.parents).astype(int), np.arange(votes.shape[1])
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )


def _m_step(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray, says_toxic: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from ``weights``, the expected clean and toxic document counts per vote pattern."""
    parent_votes = _parent_votes(votes, parents)
    parent_counts = np.stack([weights @ ~parent_votes, weights @ parent_votes], axis=1)
    fired_counts = np.stack(
        [weights @ (votes & ~parent_votes), weights @ (votes & parent_votes)], axis=1
    )
    pooled_probs = (fired_counts.sum(axis=0) + 1e-6) / (
        parent_counts.sum(axis=0) + 2e-6
    )
    firing_probs = (fired_counts + _SMOOTHING * pooled_probs) / (
        parent_counts + _SMOOTHING
    )
    # A labelling function may be uninformative but must not favor the opposite class. This also prevents label switching.
    firing_probs = np.where(
        (firing_probs[1] >= firing_probs[0]) == says_toxic, firing_probs, pooled_probs
    ).clip(1e-12, 1 - 1e-12)

    class_totals = weights.sum(axis=1)
    hits = fired_counts.sum(axis=1)
    accuracies = (np.where(says_toxic, hits[1], hits[0]) + 0.5) / (hits.sum(axis=0) + 1)
    residuals = votes - (hits / (class_totals[:, None] + 1e-9))[:, None]
    covariances = sum(
        (residual.T * weight) @ residual for residual, weight in zip(residuals, weights)
    )
    std_devs = np.sqrt(np.diag(covariances)) + 1e-9
    prior = (class_totals[1] + 0.1) / (class_totals.sum() + 1)
    return LabelModel(
        prior,
        parents,
        firing_probs,
        accuracies,
        covariances / np.outer(std_devs, std_devs),
    )


def _fit_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each labelling function's parent in the maximum spanning forest of conditional mutual information."""
    mutual_info = np.zeros((votes.shape[1], votes.shape[1]))
    for weight in weights:
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                joint_counts = (left.T * weight) @ right + 1e-12
                expected_counts = (
                    np.outer(weight @ left, weight @ right) / (weight.sum() + 1e-12)
                    + 1e-12
                )
                mutual_info += joint_counts * np.log(joint_counts / expected_counts)
    entropy = np.diag(mutual_info)
    mutual_info = np.where(
        mutual_info > _MIN_DEPENDENCE * np.minimum.outer(entropy, entropy) + 1e-6,
        mutual_info,
        0,
    )

    parents = np.full(len(entropy), -1)
    visited = np.arange(len(entropy)) == entropy.argmax()
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -1)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], visited[child] = (
            parent if edge_weights[parent, child] > 0 else -1
        ), True
    return parents


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    says_toxic: np.ndarray,
    n_steps: int = 30,
) -> LabelModel:
    """Fit the label model to the vote patterns in ``votes``, weighted by their document ``counts``.

    Labelled data is optional. Patterns with non-negative ``labels`` keep their label and together weigh at least as
    much as all unlabelled patterns, so that a large corpus cannot make the latent label drift away from toxicity.
    """
    is_labelled = labels >= 0
    sample_weights = counts * np.where(
        is_labelled,
        1,
        min(
            1,
            (counts[is_labelled].sum() or np.inf) / max(counts[~is_labelled].sum(), 1),
        ),
    )
    toxic_probs = np.where(
        is_labelled, labels, sigmoid(2.0 * (votes @ np.where(says_toxic, 1, -1)) - 3)
    )
    parents = np.full(votes.shape[1], -1)
    for step in range(2 * n_steps):
        weights = np.stack([1 - toxic_probs, toxic_probs]) * sample_weights
        if step == n_steps:
            parents = _fit_dependency_forest(votes, weights)
        model = _m_step(votes, weights, parents, says_toxic)
        toxic_probs = np.where(is_labelled, labels, model.posterior(votes))
    return model

"""Batched linear-chain conditional random field (CRF) with sparse features per item type."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.2
_TRANSITION_LEARNING_RATE = 0.5
_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Chains:
    """A batch of concatenated sequences with the given ``lengths``. Item ``i`` has type ``kinds[i]``, and type
    ``owners[j]`` has feature ``features[j]``. Every type has at least one feature.
    """

    lengths: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission ``weights[label, feature]`` and transition scores ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        type_scores = np.stack(
            [
                np.bincount(chains.owners, weights.take(chains.features))
                for weights in self.weights
            ]
        )
        potentials = np.exp(type_scores - type_scores.max(axis=0))
        return forward_backward(
            potentials.take(chains.kinds, axis=1),
            np.exp(self.transitions),
            chains.lengths,
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals of each item and the expected transition counts summed over all sequences.

    ``emissions[label, item]`` and ``transitions[label, next_label]`` are exponentiated scores. Sequences are processed
    together, sorted by descending length, so the ones active at each position are always the leading columns.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()

    alphas: list[np.ndarray] = []
    for pos, batch_size in enumerate(batch_sizes):
        belief = emissions.take(offsets[:batch_size] + pos, axis=1)
        if alphas:
            belief *= transitions.T @ alphas[-1][:, :batch_size]
        alphas.append(belief / belief.sum(axis=0))

    marginals = np.empty_like(emissions)
    pair_sums = np.zeros_like(transitions)
    next_marginals = emissions[:, :0]
    for pos in reversed(range(len(batch_sizes))):
        belief = alphas.pop()
        active_belief = belief[:, : next_marginals.shape[1]]
        smoothing_ratio = next_marginals / (transitions.T @ active_belief)
        pair_sums += active_belief @ smoothing_ratio.T
        active_belief *= transitions @ smoothing_ratio
        marginals[:, offsets[: batch_sizes[pos]] + pos] = next_marginals = belief
    return marginals, pair_sums * transitions


def fit_chain_model(
    chains: Chains,
    labels: np.ndarray,
    label_count: int,
    feature_count: int,
    epochs: int,
) -> ChainModel:
    """Maximize the L2-regularized conditional log-likelihood of ``labels`` with a fixed number of AdaGrad steps."""
    model = ChainModel(
        np.zeros((label_count, feature_count), np.float32),
        np.zeros((label_count, label_count)),
    )
    one_hot_labels = np.arange(label_count)[:, None] == labels
    non_final_indices = np.setdiff1d(
        np.arange(len(labels)), np.cumsum(chains.lengths) - 1
    )
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(
        observed_transitions,
        (labels[non_final_indices], labels[non_final_indices + 1]),
        1,
    )

    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    for _ in range(epochs):
        marginals, expected_transitions = model.infer(chains)
        type_errors = [
            np.bincount(chains.kinds, errors, chains.owners.max() + 1)
            for errors in one_hot_labels - marginals
        ]
        grads = np.stack(
            [
                np.bincount(chains.features, errors[chains.owners], feature_count)
                for errors in type_errors
            ]
        )
        _adagrad_step(
            model.weights,
            grads - _REGULARIZATION * model.weights,
            weight_sq_grads,
            _LEARNING_RATE,
        )
        grads = (
            observed_transitions
            - expected_transitions
            - _REGULARIZATION * model.transitions
        )
        _adagrad_step(
            model.transitions, grads, transition_sq_grads, _TRANSITION_LEARNING_RATE
        )
    return model


def _adagrad_step(
    params: np.ndarray,
    grads: np.ndarray,
    sum_sq_grads: np.ndarray,
    learning_rate: float,
) -> None:
    sum_sq_grads += grads**2
    params += learning_rate * grads / np.sqrt(sum_sq_grads)

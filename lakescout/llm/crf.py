"""A linear-chain conditional random field (CRF), vectorised across sequences with NumPy.

The tokens of all sequences are concatenated into one array. Each token has one feature id per
feature template, and sequences are delimited by their lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class SequenceBatch:
    """Feature ids of shape (templates, tokens), with the length of each sequence."""

    features: np.ndarray
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token indices at each time step, ordered by descending sequence length."""
        order = np.argsort(-self.lengths, kind="stable")
        starts = (np.cumsum(self.lengths) - self.lengths)[order]
        batch_sizes = np.searchsorted(
            -self.lengths[order], -np.arange(self.lengths.max(initial=0))
        )
        return [starts[:count] + position for position, count in enumerate(batch_sizes)]


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per feature and state, and transition weights per state pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        scores = self.weights.take(batch.features[0], axis=0)
        for feature_ids in batch.features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the states on each sequence's Viterbi path. Ties resolve to the lower state."""
        emissions = self._emissions(batch)
        steps = batch.steps()
        trellis = []
        for tokens in steps:
            scores = np.ascontiguousarray(emissions.take(tokens, axis=0).T)
            if trellis:
                scores += (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                ).max(0)
            trellis.append(scores)

        states = np.zeros(len(emissions), np.int64)
        next_states = np.empty(0, np.int64)
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_states)] += self.transitions[:, next_states]
            states[tokens] = next_states = scores.argmax(axis=0)
        return states

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts (forward-backward)."""
        emissions = self._emissions(batch).astype(np.float64)
        steps = batch.steps()
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        forward = np.empty_like(exp_emissions)
        scale = np.empty((len(exp_emissions), 1))
        for position, tokens in enumerate(steps):
            unscaled = exp_emissions[tokens] * (
                forward[tokens - 1] @ exp_transitions if position else 1
            )
            scale[tokens] = unscaled.sum(axis=1, keepdims=True)
            forward[tokens] = unscaled / scale[tokens]

        backward = np.ones_like(exp_emissions)
        pair_sums = np.zeros_like(exp_transitions)
        for tokens in reversed(steps[1:]):
            message = exp_emissions[tokens] * backward[tokens] / scale[tokens]
            backward[tokens - 1] = message @ exp_transitions.T
            pair_sums += forward[tokens - 1].T @ message
        return forward * backward, pair_sums * exp_transitions

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights and the transitions."""
        emission_grad, transition_grad = self.expectations(batch)
        emission_grad[np.arange(len(labels)), labels] -= 1
        non_initial = np.delete(
            np.arange(len(labels)), np.cumsum(batch.lengths) - batch.lengths
        )
        np.subtract.at(
            transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
        )
        feature_ids = batch.features.ravel()
        tiled_grads = np.tile(emission_grad.T, len(batch.features))
        state_grads = [
            np.bincount(feature_ids, grad, len(self.weights)) for grad in tiled_grads
        ]
        return np.stack(state_grads, axis=1), transition_grad


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_features: int,
    n_states: int,
    epochs: int,
) -> Crf:
    """Train a CRF with AdaGrad, maximising the L2-regularised log-likelihood of the labels."""
    model = Crf(
        np.zeros((n_features, n_states), np.float32),
        np.zeros((n_states, n_states), np.float32),
    )
    parameters = (model.weights, model.transitions)
    accumulators = [np.full(param.shape, 0.1) for param in parameters]
    for _ in range(epochs):
        for batch in batches:
            for param, accumulator, grad in zip(
                parameters, accumulators, model.gradients(*batch)
            ):
                grad = grad + _WEIGHT_DECAY * param
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
    return model

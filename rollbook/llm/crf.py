"""A linear-chain conditional random field (CRF) over batches of concatenated sequences.

Label 0 means "outside". Every sequence is implicitly padded with this label at both ends.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges

OUTSIDE_LABEL = 0

_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_DROPOUT_RATE = 0.2


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights`` has shape (features, labels); ``transitions[a, b]`` scores label b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-label emission scores, given one row of feature IDs per token."""
        return sum(self.weights[column] for column in features.T)

    def surely_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens labelled outside on the best path, regardless of their neighbours' labels.

        Splitting a sequence at these tokens and decoding the segments independently gives exactly the same result.
        """
        gain_in = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
        gain_out = (self.transitions - self.transitions[OUTSIDE_LABEL]).max(axis=1)
        return (emissions + gain_in + gain_out).argmax(axis=1) == OUTSIDE_LABEL

    def viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring labels for a batch of sequences. All sequences must be non-empty."""
        scores = np.empty_like(emissions)
        backpointers = np.empty(emissions.shape, np.uint8)
        timesteps = _timestep_indices(lengths)
        for step, indices in enumerate(timesteps):
            if step == 0:
                scores[indices] = self.transitions[OUTSIDE_LABEL] + emissions[indices]
            else:
                paths = scores[indices - 1, :, None] + self.transitions
                backpointers[indices], scores[indices] = (
                    paths.argmax(axis=1),
                    paths.max(axis=1) + emissions[indices],
                )
        labels = np.empty(len(emissions), np.uint8)
        last_indices = np.cumsum(lengths) - 1
        labels[last_indices] = (
            scores[last_indices] + self.transitions[:, OUTSIDE_LABEL]
        ).argmax(axis=1)
        for indices in reversed(timesteps[1:]):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        timesteps = _timestep_indices(lengths)
        last_indices = np.cumsum(lengths) - 1
        forward = np.zeros_like(potentials)
        backward = np.empty_like(potentials)
        forward[timesteps[0], OUTSIDE_LABEL], backward[last_indices] = (
            1,
            exp_transitions[:, OUTSIDE_LABEL],
        )
        for indices in timesteps[1:]:
            forward[indices] = _shares(
                forward[indices - 1] @ exp_transitions * potentials[indices - 1]
            )
        for indices in reversed(timesteps[1:]):
            backward[indices - 1] = _shares(
                (backward[indices] * potentials[indices]) @ exp_transitions.T
            )
        prefix_weights = forward @ exp_transitions
        suffix_weights = potentials * backward
        suffix_weights /= (prefix_weights * suffix_weights).sum(axis=1, keepdims=True)
        label_probs = prefix_weights * suffix_weights
        transition_counts = forward.T @ suffix_weights * exp_transitions
        transition_counts[:, OUTSIDE_LABEL] += label_probs[last_indices].sum(axis=0)
        return label_probs, transition_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_labels: int,
    epochs: int = 3,
) -> LinearChainCRF:
    """Train a CRF by maximum likelihood with AdaGrad. Training is deterministic.

    Each step applies dropout, replacing random features with a padding feature to avoid overfitting small datasets.
    """
    padding_id = n_features
    model = LinearChainCRF(
        np.zeros((n_features + 1, n_labels)), np.zeros((n_labels, n_labels))
    )
    squared_grads = LinearChainCRF(
        np.ones_like(model.weights), np.ones_like(model.transitions)
    )
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for batch_start in range(0, len(order), _BATCH_SIZE):
            batch = order[batch_start : batch_start + _BATCH_SIZE]
            indices = concat_ranges(offsets[batch], lengths[batch])
            inputs = np.where(
                rng.random(features[indices].shape) < _DROPOUT_RATE,
                padding_id,
                features[indices],
            )
            errors, transition_grad = model.marginals(
                model.emissions(inputs), lengths[batch]
            )
            errors[np.arange(len(indices)), labels[indices]] -= 1
            path = np.insert(
                labels[indices], lengths_to_offsets(lengths[batch]), OUTSIDE_LABEL
            )
            np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)

            active_ids, inverse = np.unique(inputs.ravel(), return_inverse=True)
            grad = np.stack(
                [
                    np.bincount(inverse, np.repeat(error, features.shape[1]))
                    for error in errors.T
                ],
                axis=1,
            )
            grad[active_ids == padding_id] = 0
            squared_grads.weights[active_ids] += grad**2
            squared_grads.transitions[:] += transition_grad**2
            model.weights[active_ids] -= (
                _LEARNING_RATE * grad / np.sqrt(squared_grads.weights[active_ids])
            )
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / np.sqrt(squared_grads.transitions)
            )
    return model


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Group flat token indices by timestep: every sequence's first token, then every second token, and so on."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _shares(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

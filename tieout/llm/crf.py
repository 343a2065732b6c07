"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001), vectorised across sequences.

Sequences are concatenated and delimited by offsets. Score matrices have one row per position and one column per label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import sizes_to_offsets, concat_ranges

_BATCH_SIZE = 32
_LEARNING_RATE = 0.3


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each time step, its flat index in every sequence long enough to include it."""
    sizes = np.diff(offsets)
    longest_first = np.argsort(-sizes, kind="stable")
    starts = offsets[:-1][longest_first]
    active_counts = np.searchsorted(
        -sizes[longest_first], -np.arange(sizes.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts with the forward-backward algorithm."""
    emissions = _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    step_indices = _steps(offsets)[1:]
    for idx in step_indices:
        forward[idx] = _normalize_rows(
            forward[idx - 1] @ transition_potentials * emissions[idx]
        )
    for idx in reversed(step_indices):
        backward[idx - 1] = _normalize_rows(
            (emissions[idx] * backward[idx]) @ transition_potentials.T
        )

    idx = concat_ranges(offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0))
    prev_forward = forward[idx - 1]
    weighted_backward = emissions[idx] * backward[idx]
    totals = (prev_forward @ transition_potentials * weighted_backward).sum(
        axis=1, keepdims=True
    )
    return _normalize_rows(forward * backward), transition_potentials * (
        (prev_forward / totals).T @ weighted_backward
    )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path for each sequence. Ties go to the lower label."""
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    step_indices = _steps(offsets)[1:]
    for idx in step_indices:
        path_scores = best_scores[idx - 1][:, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for idx in reversed(step_indices):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def decode(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the same paths as ``viterbi``, running it only on ambiguous positions.

    A label is on every optimal path if its margin exceeds what any other label could gain from the incoming and outgoing
    transitions. These fixed positions split even very long sequences into short, independent segments.
    """
    incoming_gain = (transitions[:, None, :] - transitions[:, :, None]).max(axis=0)
    outgoing_gain = (transitions[None, :, :] - transitions[:, None, :]).max(axis=2)
    labels = scores.argmax(axis=1)
    top_scores = scores[np.arange(len(labels)), labels]
    is_ambiguous = np.zeros(len(labels) + 1, bool)
    for alt_label, gains in enumerate((incoming_gain + outgoing_gain).T):
        is_ambiguous[:-1] |= scores[:, alt_label] + gains[labels] > top_scores

    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[offsets] = True
    idx = np.flatnonzero(is_ambiguous)
    prev_is_fixed = ~is_boundary[idx] & ~is_ambiguous[idx - 1]
    next_is_fixed = ~is_boundary[idx + 1] & ~is_ambiguous[idx + 1]
    emissions = scores[idx].astype(float)
    emissions[prev_is_fixed] += transitions[labels[idx[prev_is_fixed] - 1]]
    emissions[next_is_fixed] += transitions.T[labels[idx[next_is_fixed] + 1]]
    labels[idx] = viterbi(
        emissions,
        transitions,
        np.append(np.flatnonzero(is_boundary[idx] | prev_is_fixed), len(idx)),
    )
    return labels


class LabelledSequences(NamedTuple):
    """Labelled sequences stored as flat arrays: feature IDs, per-position feature offsets, labels and sequence offsets."""

    features: np.ndarray
    feature_offsets: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray

    def take(self, sequence_ids: np.ndarray) -> LabelledSequences:
        sizes = self.offsets[sequence_ids + 1] - self.offsets[sequence_ids]
        idx = concat_ranges(self.offsets[sequence_ids], sizes)
        counts = self.feature_offsets[idx + 1] - self.feature_offsets[idx]
        features = self.features[concat_ranges(self.feature_offsets[idx], counts)]
        return LabelledSequences(
            features,
            sizes_to_offsets(counts),
            self.labels[idx],
            sizes_to_offsets(sizes),
        )


class CRFModel(NamedTuple):
    """CRF parameters, indexed as ``weights[feature, label]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, feature_offsets: np.ndarray) -> np.ndarray:
        """Compute per-position label scores. Every position must have at least one feature."""
        return np.add.reduceat(
            self.weights.take(features, axis=0), feature_offsets[:-1]
        )


def fit_crf(
    examples: LabelledSequences,
    n_features: int,
    n_labels: int,
    epochs: int,
    penalty: float = 0.1,
) -> CRFModel:
    """Maximise the conditional log-likelihood with an L2 ``penalty``, using mini-batch AdaGrad and a fixed shuffle seed."""
    model = CRFModel(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    squared_grad_sums = [np.ones_like(parameters) for parameters in model]
    sequence_ids = np.flatnonzero(np.diff(examples.offsets))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        rng.shuffle(sequence_ids)
        for start in range(0, len(sequence_ids), _BATCH_SIZE):
            batch = examples.take(sequence_ids[start : start + _BATCH_SIZE])
            for parameters, gradient, squared_grad_sum in zip(
                model, _compute_gradients(model, batch), squared_grad_sums
            ):
                gradient -= (
                    penalty * (len(batch.offsets) - 1) / len(sequence_ids) * parameters
                )
                squared_grad_sum += gradient**2
                parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _compute_gradients(
    model: CRFModel, batch: LabelledSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the feature and transition weights."""
    n_features, n_labels = model.weights.shape
    marginals, expected_transitions = forward_backward(
        model.scores(batch.features, batch.feature_offsets),
        model.transitions,
        batch.offsets,
    )
    observed = np.eye(n_labels)[batch.labels]
    residuals = np.repeat(
        (observed - marginals).T, np.diff(batch.feature_offsets), axis=1
    )
    idx = concat_ranges(batch.offsets[:-1] + 1, np.diff(batch.offsets) - 1)
    weight_gradient = np.column_stack(
        [np.bincount(batch.features, row, n_features) for row in residuals]
    )
    return weight_gradient, observed[idx - 1].T @ observed[idx] - expected_transitions

"""A linear-chain conditional random field, vectorized over batches of sequences.

See Lafferty et al., "Conditional Random Fields: Probabilistic Models for Segmenting and Labeling
Sequence Data" (ICML 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wakeledger.llm.arrays import lengths_to_offsets
from wakeledger.operators.in_task import runs_in_task


@runs_in_task
@dataclass(frozen=True)
class SequenceBatch:
    """Flattened sequences of the given ``lengths``. Item i's ``features`` start at ``offsets[i]``.

    Every item has at least one feature. A sequence may be empty.
    """

    lengths: np.ndarray
    offsets: np.ndarray
    features: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Item indices grouped by time step, starting from the second item of each sequence."""
        indices = np.arange(len(self.offsets) - 1)
        positions = indices - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )
        return np.split(
            np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()
        )[1:-1]


class Crf(NamedTuple):
    """CRF parameters: ``weights[feature, label]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 60,
        learning_rate: float = 0.5,
        l2: float = 0.1,
    ) -> Crf:
        """Maximise the L2-regularised likelihood with AdaGrad. ``shape`` is (features, labels)."""
        weights = np.zeros(shape)
        active_features, feature_indices = np.unique(
            batch.features, return_inverse=True
        )
        batch = SequenceBatch(batch.lengths, batch.offsets, feature_indices)
        model = cls(weights[active_features], np.zeros((shape[1], shape[1])))
        accumulators = [np.ones_like(params) for params in model]
        for _ in range(epochs if len(labels) else 0):
            for params, grad, sum_sq_grad in zip(
                model, model.gradient(batch, labels), accumulators
            ):
                grad -= l2 * params
                sum_sq_grad += grad**2
                params += learning_rate * grad / np.sqrt(sum_sq_grad)
        weights[active_features] = model.weights
        return cls(weights, model.transitions)

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties go to the lower label."""
        best_scores = self._emissions(batch)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for indices in batch.steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(batch.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> Crf:
        """Compute the log-likelihood gradient: observed counts minus expected counts."""
        emissions = self._emissions(batch)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in batch.steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, 1
            )
        transition_grad = np.zeros_like(self.transitions)
        for indices in reversed(batch.steps):
            suffix_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            transition_grad -= _softmax(
                forward[indices - 1, :, None] + suffix_scores, (1, 2)
            ).sum(axis=0)
            np.add.at(transition_grad, (labels[indices - 1], labels[indices]), 1)

        residuals = np.eye(len(transition_grad))[labels] - _softmax(
            forward + backward, 1
        )
        feature_residuals = np.repeat(residuals.T, np.diff(batch.offsets), axis=1)
        weight_grads = [
            np.bincount(batch.features, row, len(self.weights))
            for row in feature_residuals
        ]
        return Crf(np.column_stack(weight_grads), transition_grad)

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        starts = batch.offsets[:-1]
        scores = [
            np.add.reduceat(label_weights.take(batch.features), starts)
            for label_weights in self.weights.T
        ]
        return np.column_stack(scores)


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)

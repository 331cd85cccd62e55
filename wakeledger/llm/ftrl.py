"""Sparse multinomial logistic regression with probability calibration.

The optimizer is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(KDD 2013). Temperature scaling follows Guo et al., "On Calibration of Modern Neural Networks"
(ICML 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wakeledger.llm.arrays import lengths_to_offsets, concat_ranges
from wakeledger.operators.in_task import runs_in_task

_TEMPERATURES = np.geomspace(0.05, 20, 241)


class Example(NamedTuple):
    """A training example: a sparse vector with distinct feature indices, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


class SparseWeights(NamedTuple):
    """A sparse feature-by-class weight matrix in coordinate (COO) format. Missing entries are 0."""

    features: np.ndarray
    classes: np.ndarray
    values: np.ndarray

    def tables(
        self, classes: int, step: int = 8
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block of ``step`` classes as its active features and their weight rows."""
        for start in range(0, classes, step):
            in_block = (self.classes >= start) & (self.classes < start + step)
            features, row_indices = np.unique(
                self.features[in_block], return_inverse=True
            )
            table = np.zeros((len(features), min(step, classes - start)), np.float32)
            table[row_indices, self.classes[in_block] - start] = self.values[in_block]
            yield features, table


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties.

    A weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. The weight
    stays exactly zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def fit(self, examples: Sequence[Example], classes: int) -> SparseWeights:
        """Train for ``epochs`` passes over the examples, in order, and return the nonzero weights.

        A class has weights only for features that occur in its own examples, so the optimizer
        state is bounded by the size of the training data regardless of the number of classes.
        """
        pair_ids = [
            indices.astype(np.int64) * classes + label for indices, _, label in examples
        ]
        features, class_ids = np.divmod(np.unique(np.concatenate(pair_ids)), classes)
        offsets = lengths_to_offsets(np.bincount(features))
        linear, squared = np.zeros((2, len(class_ids)), np.float32)
        for indices, values, label in list(examples) * self.epochs:
            counts = offsets[indices + 1] - offsets[indices]
            slots = concat_ranges(offsets[indices], counts)
            inputs = np.repeat(values, counts)
            slot_classes = class_ids[slots]
            old_linear = linear[slots]
            old_squared = squared[slots]
            weights = self._leader(old_linear, old_squared)
            errors = softmax(np.bincount(slot_classes, weights * inputs, classes))
            errors[label] -= 1
            gradient = inputs * errors.astype(np.float32)[slot_classes]
            squared[slots] = new_squared = old_squared + gradient**2
            sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha
            linear[slots] = old_linear + gradient - sigma * weights
        weights = self._leader(linear, squared)
        nonzero = weights != 0
        return SparseWeights(
            *(ids[nonzero].astype(np.int32) for ids in (features, class_ids)),
            weights[nonzero]
        )

    def _leader(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / ((self.beta + np.sqrt(squared)) / self.alpha + self.l2)


@runs_in_task
def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy, or 1 if there is no data.

    Labels are smoothed using Laplace's rule of succession. Otherwise a model with no held-out
    errors would become overconfident, with every prediction pushed towards probability 1.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    smoothing = 1 / (num_examples + 2)
    shifted_logits = logits.astype(float) - logits.max(axis=1, keepdims=True)
    label_logits = shifted_logits[np.arange(num_examples), labels]
    target_logit_sum = (
        1 - smoothing
    ) * label_logits.sum() + smoothing * shifted_logits.sum() / num_classes

    def loss(temperature: float) -> float:
        return (
            np.log(np.exp(shifted_logits / temperature).sum(axis=1)).sum()
            - target_logit_sum / temperature
        )

    return float(min(_TEMPERATURES, key=loss))

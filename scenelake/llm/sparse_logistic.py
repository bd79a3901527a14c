"""Multinomial logistic regression on sparse rows: online training and temperature calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The unique feature indices of one example and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader (FTRL) optimizer with an elastic net penalty and per-coordinate learning rates.

    See McMahan et al., 2013, "Ad click prediction: a view from the trenches". ``l1`` drives weights to
    exactly zero. Training runs over shuffled epochs until at least ``updates`` steps have been taken.
    """

    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    updates: int = 12_000
    seed: int = 0

    def fit(
        self, rows: Sequence[SparseRow], labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Train the model and return a weight matrix of the given ``shape``: (n_features, n_classes)."""
        linear_terms = np.zeros(shape, np.float32)
        sq_grad_sums = np.zeros(shape, np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(-(-self.updates // len(rows))):
            for row_idx in rng.permutation(len(rows)):
                indices, values = rows[row_idx]
                linear_term = linear_terms[indices]
                sq_grad_sum = sq_grad_sums[indices]
                weights = self._weights(linear_term, sq_grad_sum)
                errors = softmax(values @ weights)
                errors[labels[row_idx]] -= 1
                gradient = np.outer(values, errors)
                sq_grad_sums[indices] = new_sq_grad_sum = sq_grad_sum + gradient**2
                linear_terms[indices] = (
                    linear_term
                    + gradient
                    - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum))
                    / self.rate
                    * weights
                )
        return self._weights(linear_terms, sq_grad_sums)

    def _weights(
        self, linear_terms: np.ndarray, sq_grad_sums: np.ndarray
    ) -> np.ndarray:
        quadratic_terms = (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        return (
            np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        ) / quadratic_terms


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Label smoothing allows for one additional misclassification, so a validation set with no errors does
    not make the model overconfident.
    """
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 1)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            (
                np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
            ).mean()
        )

    return float(min(np.geomspace(0.02, 50, 201), key=log_loss))

"""A small fully convolutional network: a 3x3 convolution, a ReLU and a 1x1 logistic output.

Its weights are one flat vector, which makes them easy to average and to store.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scenelake.functions.spectral import BANDS

N_FILTERS = 12
N_INPUTS = 9 * len(BANDS)

# Approximate centre and scale of land reflectance, used to standardise inputs for stable training.
_CENTRE, _SPREAD = 0.25, 0.1


def init_weights(seed: int) -> np.ndarray:
    n_weights = (N_INPUTS + 2) * N_FILTERS + 1
    return (
        np.random.default_rng(seed)
        .normal(0, N_INPUTS**-0.5, n_weights)
        .astype(np.float32)
    )


def extract_neighbourhoods(bands: Sequence[np.ndarray], mask: np.ndarray) -> np.ndarray:
    """Return the standardised 3x3 neighbourhood of each pixel in ``mask``, imputing NaN as average reflectance."""
    scaled = np.nan_to_num(
        (np.clip(np.stack(bands, axis=-1), 0, 1) - _CENTRE) / _SPREAD
    )
    padded = np.pad(scaled, ((0, 0), (1, 1), (1, 1), (0, 0)), mode="edge")
    windows = sliding_window_view(padded, (3, 3, len(bands)), axis=(1, 2, 3))
    return windows[mask].reshape(-1, N_INPUTS)


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the probability of the positive class for each row of ``inputs``."""
    return _forward(weights, inputs)[1]


def compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
    hidden, probabilities = _forward(weights, inputs)
    logit_grads = (probabilities - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, _unpack_weights(weights)[2]) * (hidden > 0)
    weight_grads = (
        inputs.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(),
    )
    return np.concatenate(weight_grads, axis=None)


def _unpack_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Split the weight vector into filters, filter biases, output weights and output bias."""
    return np.split(weights, N_FILTERS * (N_INPUTS + np.arange(3)))


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filters, biases, output_weights, output_bias = _unpack_weights(weights)
    hidden = np.maximum(inputs @ filters.reshape(N_INPUTS, N_FILTERS) + biases, 0)
    return hidden, (1 + np.tanh((hidden @ output_weights + output_bias) / 2)) / 2

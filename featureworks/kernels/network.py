"""Batched forward and backward passes for a dense network with ReLU hidden layers and one linear output."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def init_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Initialize all layer weights as one flat vector so Spark can sum gradients element-wise."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, fan_in**-0.5, (fan_in + 1) * fan_out)
        for fan_in, fan_out in pairwise(sizes)
    ]
    return np.concatenate(layers)


def _unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split the flat weight vector into one matrix view per layer, with the bias in the last row."""
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)]
    )
    return [
        chunk.reshape(-1, fan_out)
        for chunk, fan_out in zip(np.split(weights, end_offsets), sizes[1:])
    ]


def _forward_pass(layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    activations = [x]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def predict(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray) -> np.ndarray:
    return _forward_pass(_unpack_layers(weights, sizes), x)[-1][:, 0]


def compute_gradient(
    weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the sum of squared errors."""
    return compute_errors_and_gradient(weights, sizes, x, y, np.ones(len(y), bool))[1]


def compute_errors_and_gradient(
    weights: np.ndarray,
    sizes: Sequence[int],
    x: np.ndarray,
    y: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the errors for all rows and the gradient over the ``train_mask`` rows using one forward pass."""
    layers = _unpack_layers(weights, sizes)
    *layer_inputs, output = _forward_pass(layers, x)
    errors = output[:, 0] - y
    delta = (errors * train_mask)[:, None]
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(layer_inputs)):
        gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
        if layer_input is not x:
            delta = (delta @ layer[:-1].T) * (layer_input > 0)
    return errors, np.concatenate(gradients[::-1])

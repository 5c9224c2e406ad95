"""Executor-side NumPy code: a ReLU network with a single sigmoid output, and the Adam optimizer.

All weights and biases are stored in one flat vector so that Spark can sum them across tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Adam's decay rates for the first and second moments, and an epsilon to avoid division by zero.
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, skipping null arrays."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    exp_neg_abs = np.exp(-np.abs(logits))
    return np.where(logits >= 0, 1.0, exp_neg_abs) / (1.0 + exp_neg_abs)


def compute_metric_sums(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the row count, total cross-entropy, correct prediction count and probability sum."""
    loss = np.logaddexp(0.0, np.where(targets == 1, -logits, logits)).sum()
    n_correct = np.count_nonzero((logits >= 0) == (targets == 1))
    return np.array([len(targets), loss, n_correct, sigmoid(logits).sum()])


def adam_step(
    params: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
) -> None:
    """Apply the bias-corrected Adam update for ``step`` to ``params`` and ``moments`` in place."""
    first_moment, second_moment = moments
    first_moment *= ADAM_BETA1
    first_moment += (1 - ADAM_BETA1) * gradient
    second_moment *= ADAM_BETA2
    second_moment += (1 - ADAM_BETA2) * np.square(gradient)
    # Apply the bias corrections to the scalars to save two passes over the vectors.
    correction = (1 - ADAM_BETA2**step) ** 0.5
    step_size = learning_rate * correction / (1 - ADAM_BETA1**step)
    params -= (
        step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON * correction)
    )


@dataclass(frozen=True, eq=False)
class Network:
    """A feedforward neural network.

    ``widths`` holds the input size and each layer's size. ``values`` is the flat parameter vector,
    with each layer's weights followed by its biases.
    """

    widths: tuple[int, ...]
    values: np.ndarray

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> Self:
        """Initialize a network with Glorot-uniform weights and zero biases."""
        n_params = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths))
        network = cls(tuple(widths), np.zeros(n_params))
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers():
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return network

    @classmethod
    def from_layers(cls, layers: Sequence[Mapping]) -> Self:
        """Build a network from serialized layers; ``weights[i][j]`` connects input i to unit j."""
        widths = (len(layers[0]["weights"]), *(len(layer["bias"]) for layer in layers))
        flat_params = [
            np.ravel(layer[key]) for layer in layers for key in ("weights", "bias")
        ]
        return cls(widths, np.concatenate(flat_params).astype(np.float64))

    def to_layers(self) -> list[dict]:
        """Serialize the layers for storage."""
        return [
            {"weights": w.tolist(), "bias": bias.tolist()} for w, bias in self.layers()
        ]

    def layers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield views of each layer's weight matrix and bias."""
        start = 0
        for fan_in, fan_out in pairwise(self.widths):
            block = self.values[start : start + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            start += block.size
            yield block[:-1], block[-1]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the pre-sigmoid output for each input row."""
        return self._activations(inputs, None)[-1][:, 0]

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        dropout_mask: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed cross-entropy loss, and the forward-pass logits.

        ``dropout_mask`` multiplies the activations of the first layer.
        """
        *layer_inputs, logits = self._activations(inputs, dropout_mask)
        delta = sigmoid(logits) - targets[:, None]
        gradients = []
        for depth, (weights, _) in reversed(list(enumerate(self.layers()))):
            gradients += [delta.sum(axis=0), (layer_inputs[depth].T @ delta).ravel()]
            if depth > 0:
                delta = (delta @ weights.T) * (layer_inputs[depth] > 0)
            if depth == 1 and dropout_mask is not None:
                delta *= dropout_mask
        return np.concatenate(gradients[::-1]), logits[:, 0]

    def _activations(
        self, inputs: np.ndarray, dropout_mask: np.ndarray | None
    ) -> list[np.ndarray]:
        *hidden_layers, (weights, bias) = self.layers()
        outputs = [inputs]
        for depth, (hidden_weights, hidden_bias) in enumerate(hidden_layers):
            activation = np.maximum(outputs[-1] @ hidden_weights + hidden_bias, 0.0)
            if depth == 0 and dropout_mask is not None:
                activation *= dropout_mask
            outputs.append(activation)
        return [*outputs, outputs[-1] @ weights + bias]

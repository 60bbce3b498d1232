"""A two-layer binary classifier with ReLU hidden units and a softmax output, trained with Adam."""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.linear import shuffled_batches, softmax

HIDDEN_UNITS = 48
BATCH_SIZE = 128
EPOCHS = 20
MIN_STEPS = 1000
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 1e-3
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
GRADIENT_MEMORY, SQUARE_MEMORY = 0.9, 0.999


@dataclass(frozen=True)
class Network:
    """Inputs are clipped to the training range and standardised. The last row of each layer is its bias."""

    lowest: np.ndarray
    highest: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden_layer: np.ndarray
    output_layer: np.ndarray

    def standardised(self, inputs: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            (inputs.clip(self.lowest, self.highest) - self.centre) / self.scale
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return both class logits per row. Unlike matmul, einsum gives results independent of the other rows."""
        hidden = np.einsum("ri,ih->rh", self.standardised(inputs), self.hidden_layer)
        return np.einsum(
            "rh,hc->rc", _add_bias_column(np.maximum(hidden, 0)), self.output_layer
        )


def fit_network(
    inputs: np.ndarray,
    classes: np.ndarray,
    sample_weights: np.ndarray,
    feature_scales: np.ndarray,
) -> Network:
    """Fit the network deterministically on weighted log loss. With no examples, both classes are equally likely.

    `feature_scales` is the target standard deviation of each input feature.
    """
    x_train = (
        inputs.astype(np.float64) if len(inputs) else np.zeros((1, inputs.shape[1]))
    )
    fan_in = inputs.shape[1] + 1
    layers = [
        np.random.default_rng(0).normal(0, fan_in**-0.5, (fan_in, HIDDEN_UNITS)),
        np.zeros((HIDDEN_UNITS + 1, 2)),
    ]
    scale = (x_train.std(axis=0) + 1e-6) / feature_scales
    network = Network(
        x_train.min(axis=0), x_train.max(axis=0), x_train.mean(axis=0), scale, *layers
    )

    inputs = network.standardised(inputs)
    targets = np.eye(2)[classes]
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    batches = shuffled_batches(len(inputs), BATCH_SIZE, EPOCHS, MIN_STEPS)
    for step, rows in enumerate(batches, 1):
        learning_rate = LEARNING_RATE * (1 - step / len(batches))
        learning_rate *= np.sqrt(1 - SQUARE_MEMORY**step) / (1 - GRADIENT_MEMORY**step)
        gradients = _compute_gradients(
            *layers, inputs[rows], targets[rows], sample_weights[rows]
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments, strict=True
        ):
            gradient += WEIGHT_PENALTY * layer
            first_moment += (1 - GRADIENT_MEMORY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_MEMORY) * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _compute_gradients(
    hidden_layer: np.ndarray,
    output_layer: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> list[np.ndarray]:
    hidden = _add_bias_column(np.maximum(inputs @ hidden_layer, 0))
    errors = (
        (softmax(hidden @ output_layer) - targets)
        * sample_weights[:, None]
        / len(inputs)
    )
    hidden_errors = (errors @ output_layer.T * (hidden > 0))[:, :-1]
    return [inputs.T @ hidden_errors, hidden.T @ errors]


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])

"""Sparse multinomial logistic regression, and temperature calibration for any classifier's logits."""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.features import SparseRows

BATCH_SIZE = 32
MIN_STEPS = 200
# Hold out every fifth example for temperature calibration, provided that yields at least twenty.
CALIBRATION_STRIDE = 5
MIN_CALIBRATION_ROWS = 20
TEMPERATURES = np.geomspace(1 / 16, 16, 129)


@dataclass(frozen=True)
class LinearModel:
    """`weights` has one row per class, aligned with the sorted `columns`. All other columns have zero weight."""

    columns: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the class logits for each feature row."""
        features = features.within(self.columns)
        indices = np.searchsorted(self.columns, features.columns)
        return (
            np.column_stack(
                [features.sums(row[indices] * features.values) for row in self.weights]
            )
            + self.bias
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates and elastic-net penalties (McMahan et al., 2013)."""

    rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int

    def fit(
        self, features: SparseRows, targets: np.ndarray, sample_weights: np.ndarray
    ) -> LinearModel:
        """Fit a model to per-example class probabilities and sample weights. Training is deterministic."""
        columns, indices = np.unique(features.columns, return_inverse=True)
        features = SparseRows(features.offsets, indices, features.values)
        # The last coordinate is the bias.
        linear_acc, squared_acc = np.zeros((2, len(columns) + 1, targets.shape[1]))
        for rows in shuffled_batches(len(features), BATCH_SIZE, self.epochs, MIN_STEPS):
            batch = features.take(rows)
            active, indices = np.unique(
                np.append(batch.columns, len(columns)), return_inverse=True
            )
            inputs = np.zeros((len(rows), len(active)))
            inputs[batch.spread(np.arange(len(rows))), indices[:-1]] = batch.values
            inputs[:, -1] = 1
            weights = self._weights(linear_acc[active], squared_acc[active])
            gradient = inputs.T @ (
                (softmax(inputs @ weights) - targets[rows]) * sample_weights[rows, None]
            )
            new_squared = squared_acc[active] + gradient**2
            linear_acc[active] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(squared_acc[active]))
                / self.rate
                * weights
            )
            squared_acc[active] = new_squared
        weights = self._weights(linear_acc, squared_acc)
        is_nonzero = weights[:-1].any(axis=1)
        return LinearModel(
            columns[is_nonzero],
            weights[:-1][is_nonzero].T.astype(np.float32, "C"),
            weights[-1],
        )

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Solve for the weights in closed form. Each is exactly 0 until `abs(linear_acc)` exceeds the L1 penalty."""
        thresholded = linear_acc.clip(-self.l1, self.l1) - linear_acc
        return thresholded / (
            (self.smoothing + np.sqrt(squared_acc)) / self.rate + self.l2
        )


def shuffled_batches(
    num_rows: int, batch_size: int, epochs: int, min_steps: int
) -> list[np.ndarray]:
    """Return the row indices of each mini-batch. Small datasets get extra epochs to avoid underfitting."""
    rng, batches = np.random.default_rng(0), []
    while num_rows and (epochs > 0 or len(batches) < min_steps):
        batches += np.array_split(rng.permutation(num_rows), -(-num_rows // batch_size))
        epochs -= 1
    return batches


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def calibration_split(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration indices. The first examples of each class always go to training."""
    order = np.argsort(classes, kind="stable")
    rank_in_class = np.arange(len(order)) - np.searchsorted(
        classes[order], classes[order]
    )
    is_calibration = rank_in_class % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    is_calibration &= is_calibration.sum() >= MIN_CALIBRATION_ROWS
    return order[~is_calibration], order[is_calibration]


def fit_temperature(
    logits: np.ndarray, classes: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, targets use add-one smoothing so a perfectly classified sample doesn't imply certainty.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (
        (np.eye(num_classes)[classes] * num_rows + 1)
        / (num_rows + num_classes)
        * sample_weights[:, None]
    )
    return float(
        max(
            TEMPERATURES,
            key=lambda t: (targets * np.log(softmax(logits / t) + 1e-300)).sum(),
        )
    )

"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from brokerloom.llm.training import fit_logistic, sigmoid

HIDDEN_UNITS = 32
BATCH_SIZE = 128
STEPS_PER_EVAL = 50
EARLY_STOPPING_PATIENCE = 8
MIN_IMPROVEMENT = 1e-4
LEARNING_RATE = 0.003
WEIGHT_DECAY = 1e-3
CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # hidden weights, hidden bias, output weights, output bias
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, seed: int = 0
) -> Network:
    """Train with Adam, holding out every fifth row for early stopping and temperature calibration."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    layers = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(features):
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-4, layers)
    inputs = (features - network.centre) / network.scale
    indices = np.arange(len(features))
    holdout_indices = indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    train_indices = np.delete(indices, holdout_indices)
    val_indices = holdout_indices if len(holdout_indices) else indices

    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    best_loss, best_step = np.inf, 0
    for step in count(1):
        batch_indices = rng.choice(train_indices, BATCH_SIZE)
        gradients = _gradients(
            layers,
            inputs[batch_indices],
            labels[batch_indices],
            sample_weights[batch_indices],
        )
        first_moments = [
            0.9 * m + 0.1 * gradient for m, gradient in zip(first_moments, gradients)
        ]
        second_moments = [
            0.999 * v + 0.001 * gradient**2
            for v, gradient in zip(second_moments, gradients)
        ]
        step_size = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        layers = [
            layer - step_size * m / (np.sqrt(v) + 1e-8)
            for layer, m, v in zip(layers, first_moments, second_moments)
        ]
        if step % STEPS_PER_EVAL == 0:
            logits = _forward(layers, inputs[val_indices])[1]
            loss = np.average(
                np.logaddexp(0, logits) - labels[val_indices] * logits,
                weights=sample_weights[val_indices],
            )
            if loss < best_loss - MIN_IMPROVEMENT:
                best_loss = loss
                best_step = step
                network = network._replace(layers=layers)
            elif step - best_step >= EARLY_STOPPING_PATIENCE * STEPS_PER_EVAL:
                break

    logits = network.logits(features[holdout_indices])[:, None]
    (inverse_temperature,) = fit_logistic(
        logits,
        labels[holdout_indices],
        sample_weights[holdout_indices],
        prior=np.ones(1),
    )
    return network._replace(temperature=1 / max(inverse_temperature, 1e-3))


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _gradients(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> list:
    hidden, logits = _forward(layers, inputs)
    grad_logits = sample_weights * (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, layers[2]) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + WEIGHT_DECAY * layers[0],
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + WEIGHT_DECAY * layers[2],
        grad_logits.sum(keepdims=True),
    ]

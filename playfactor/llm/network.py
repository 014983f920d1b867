"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1_500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_L2_PENALTY = 1e-4
_CALIBRATION_FOLDS = 3


class Network(NamedTuple):
    """A ReLU hidden layer followed by a linear layer that outputs one logit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(0, inputs @ self.hidden_weights + self.hidden_bias)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all examples and fit the temperature on out-of-fold logits.

    With no examples, every predicted probability is 0.5.
    """
    fold_ids = np.arange(len(labels)) % _CALIBRATION_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(fold_ids):
        oof_logits[fold_ids == fold] = _train(
            inputs[fold_ids != fold], labels[fold_ids != fold], seed
        ).logits(inputs[fold_ids == fold])
    return _train(inputs, labels, seed)._replace(
        temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss.

    Labels use add-one smoothing; otherwise perfectly classified examples would drive the temperature to zero.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimize L2-regularized log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    hidden_weights = rng.normal(
        0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS)
    )
    network = Network(
        hidden_weights, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)
    )
    parameters = network[:4]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = inputs[indices].astype(np.float64)
        hidden = network.hidden(batch)
        logit_grad = (
            _sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[indices]
        ) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, network.output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(keepdims=True),
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            gradient += _L2_PENALTY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= _LEARNING_RATE * (1 - step / _STEPS) * update
    return network

"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3

# Every fifth example is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """Model parameters: feature standardization, two dense layers and a calibration temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        inputs = (features - self.centre) / self.scale
        # Unlike matmul, einsum rounds each row the same way regardless of batch size.
        hidden = np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, targets: np.ndarray, n_hidden: int, seed: int
) -> Network:
    """Train with Adam on cross-entropy loss, then fit the temperature on a holdout set.

    Rows should be shuffled beforehand. If there are fewer than two classes, training is skipped and
    the network predicts the smoothed target mean for every row (0.5 for empty input).
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    untrained = Network(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_bias=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
    )
    if len(np.unique(targets)) < 2:
        return untrained

    is_holdout = (
        np.arange(len(targets)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train_features = features[~is_holdout].astype(float)
    std = train_features.std(axis=0)
    network = replace(
        untrained,
        centre=train_features.mean(axis=0),
        scale=np.where(std > 1e-6, std, 1.0),
    )
    _train_with_adam(
        network,
        (train_features - network.centre) / network.scale,
        targets[~is_holdout],
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), targets[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes negative log-likelihood, or 1 for empty input.

    Targets are smoothed as in Platt scaling; otherwise a perfect fit would drive the temperature
    to zero.
    """
    if not len(targets):
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    soft_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - soft_targets * logits / temperature
        ).sum()

    return float(min(_TEMPERATURES, key=loss))


def _train_with_adam(
    network: Network, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> None:
    """Update the network's weights and biases in place using mini-batch Adam."""
    hidden_weights = network.hidden_weights
    output_weights = network.output_weights
    params = (hidden_weights, network.hidden_bias, output_weights, network.output_bias)
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        hidden = np.maximum(
            inputs[batch_indices] @ hidden_weights + network.hidden_bias, 0
        )
        errors = (
            _sigmoid(hidden @ output_weights + network.output_bias)
            - targets[batch_indices]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

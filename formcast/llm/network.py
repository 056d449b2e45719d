"""A two-layer neural network calibrated with temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from formcast.llm.learning import sigmoid

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-3
# One in this many rows is held out from training to calibrate the temperature.
_CALIBRATION_ONE_IN = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 61)
_FEATURE_CLIP = 10.0


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the standardised inputs, hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = np.clip(
            (features - self.centre) / self.spread, -_FEATURE_CLIP, _FEATURE_CLIP
        )
        # Unlike BLAS, einsum gives bit-identical results for a row regardless of batching.
        hidden = np.maximum(
            np.einsum("ri,ih->rh", inputs, hidden_weights) + hidden_bias, 0
        )
        return inputs, hidden, (hidden * output_weights).sum(axis=1) + output_bias


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network with Adam, then calibrate the temperature on held-out rows."""
    rng = np.random.default_rng(0)
    n_inputs = features.shape[1]
    hidden_weights = rng.normal(0, n_inputs**-0.5, (n_inputs, _HIDDEN_UNITS))
    weights = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_inputs), np.ones(n_inputs), weights)
    network = Network(
        features.mean(axis=0), np.maximum(features.std(axis=0), 1e-6), weights
    )
    n_held_out = len(labels) // _CALIBRATION_ONE_IN
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_rows = rng.integers(n_held_out, len(labels), _BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            weights,
            _compute_gradients(network, features[batch_rows], labels[batch_rows]),
            moments,
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    if not n_held_out:
        return network
    return replace(
        network,
        temperature=_fit_temperature(
            network.layers(features[:n_held_out])[-1], labels[:n_held_out]
        ),
    )


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean log loss with weight decay, in the order of `network.weights`."""
    hidden_weights, _, output_weights, _ = network.weights
    inputs, hidden, logits = network.layers(features)
    logit_grad = (sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
        hidden_grad.sum(axis=0),
        logit_grad @ hidden + _WEIGHT_DECAY * output_weights,
        logit_grad.sum(keepdims=True),
    ]


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Label smoothing limits overconfidence on small samples."""
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )

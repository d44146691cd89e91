"""Fitted model parameters and batch scoring of feature rows."""

from typing import NamedTuple

import numpy as np

from swaymeter.learning.trees import Trees


def sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -700, 700)))


def softplus(score: np.ndarray) -> np.ndarray:
    """Compute ln(1 + e^score) without overflow."""
    return np.maximum(score, 0) + np.log1p(np.exp(-np.minimum(np.abs(score), 700)))


def log_loss(score: np.ndarray, label: np.ndarray) -> np.ndarray:
    return softplus(np.where(label == 1, -score, score))


class Scaler(NamedTuple):
    means: np.ndarray
    scales: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features - self.means) / self.scales


class Kernel(NamedTuple):
    """Evaluates a "gaussian" or "cubic" kernel between each window and a set of landmark windows."""

    name: str
    gamma: float
    landmarks: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        dot_products = features @ np.transpose(self.landmarks)
        if self.name == "cubic":
            return self.gamma**3 * dot_products * dot_products * dot_products
        squared_norms = np.square(features).sum(axis=1)[:, None] + np.square(
            self.landmarks
        ).sum(axis=1)
        # The upper bound avoids subnormal results, which make floating-point arithmetic very slow.
        return np.exp(-np.clip(self.gamma * (squared_norms - 2 * dot_products), 0, 100))


class Layer(NamedTuple):
    """A dense layer with one row of ``weights`` and one entry of ``biases`` per unit."""

    weights: np.ndarray
    biases: np.ndarray


class Scorer(NamedTuple):
    """A fitted model. The "linear" and "network" kinds use ``layers``; "forest" and "boosted" use ``trees``."""

    kind: str
    scaler: Scaler | None = None
    kernel: Kernel | None = None
    layers: tuple[Layer, ...] = ()
    trees: Trees | None = None

    @property
    def cutoff(self) -> float:
        """The decision threshold: a score above it predicts 1."""
        return 0.5 if self.kind == "forest" else 0.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        for transform in filter(None, (self.scaler, self.kernel)):
            features = transform(features)
        return features

    def __call__(self, features: np.ndarray) -> np.ndarray:
        values = self.inputs(features)
        if self.trees is not None:
            total = sum(
                (self.trees.value[leaves] for leaves in self.trees.reached(values)),
                np.zeros(len(values)),
            )
            return (
                total / max(1, len(self.trees.roots()))
                if self.kind == "forest"
                else total
            )
        *hidden_layers, output_layer = self.layers
        for layer in hidden_layers:
            values = np.tanh(values @ np.transpose(layer.weights) + layer.biases)
        return (values * output_layer.weights).sum(axis=1) + output_layer.biases

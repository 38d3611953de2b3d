"""Small logistic models, fitted on bounded samples and applied inside Spark tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LogisticModel:
    """Weights for standardised features; without rows it answers 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 250) -> LogisticModel:
        """Accelerated gradient descent on the mean logistic loss."""
        n, width = x.shape
        if not n:
            return cls(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.ones((n, width + 1), np.float32)
        np.subtract(x, mean, out=z[:, :width], casting="same_kind")
        z[:, :width] /= scale
        w = ahead = np.zeros(width + 1, np.float32)
        direction = np.ones(width + 1, np.float32)
        for _ in range(15):  # the largest curvature bounds the step
            direction = z.T @ (z @ direction)
            largest = float(np.linalg.norm(direction))
            direction /= largest
        rate = 1 / (largest / (4 * n) + ridge)
        for step in range(steps):
            slope = z.T @ (sigmoid(z @ ahead) - y) / n + ridge * np.append(ahead[:-1], 0)
            last, w = w, (ahead - rate * slope).astype(np.float32)
            ahead = w + step / (step + 3) * (w - last)
        return cls(mean, scale, w[:-1].astype(float), float(w[-1]))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights + self.bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x))

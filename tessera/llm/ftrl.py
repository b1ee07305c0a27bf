"""Follow-the-regularised-leader (proximal) training of sparse logistic models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Ftrl:
    """Weights of ``features`` x ``classes`` with a learning rate of their own each.

    ``l1`` keeps weights without clear evidence at exactly zero, ``l2`` shrinks the rest.
    With one class the model is a binary logistic regression, else a multinomial one.
    The last feature is the bias, which isn't penalised.
    """

    features: int
    classes: int = 1
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z = np.zeros((self.features + 1, self.classes))
        self.n = np.zeros((self.features + 1, self.classes))

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def bias(self) -> np.ndarray:
        return -self.z[-1] * self.alpha / (self.beta + np.sqrt(self.n[-1]))

    def learn(self, rows: np.ndarray, values: np.ndarray | float, label: int) -> None:
        """One example: its distinct features, their values, and its class (0 or 1 if binary)."""
        w, b = self.weights(rows), self.bias()
        values = np.broadcast_to(values, len(rows))
        error = probabilities(values @ w + b)
        if self.classes == 1:
            error = error - label
        else:
            error[label] -= 1.0
        self._update(rows, w, np.outer(values, error))
        self._update(-1, b, error)

    def _update(self, rows: np.ndarray | int, w: np.ndarray, gradient: np.ndarray) -> None:
        n = self.n[rows]
        grown = n + gradient**2
        self.z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[rows] = grown


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Logistic function of a single column, softmax over several."""
    if logits.shape[-1] == 1:
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -60, 60)))
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(model: Ftrl, examples: Sequence[tuple], epochs: int) -> Ftrl:
    """Several passes over the examples (arguments of ``Ftrl.learn``), each in another order."""
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            model.learn(*examples[i])
    return model

"""A linear-chain conditional random field over the lines of documents, with labels bad (0) and good (1).

Lines of all documents lie one after another; ``begins`` holds each document's first line and,
at the end, their number. Documents advance together, one line a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineModel:
    """Weights of the line features for label good, and log-weights of label pairs on neighbouring lines."""

    weights: np.ndarray
    pairs: np.ndarray


def marginals(model: LineModel, features: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each label pair."""
    logits = np.clip(features @ model.weights, -30, 30)
    local = np.stack([1 / (1 + np.exp(logits)), 1 / (1 + np.exp(-logits))], axis=1)
    pair = np.exp(model.pairs)
    sizes = np.diff(begins)
    order = np.argsort(-sizes, kind="stable")
    first, longest = begins[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")  # documents with more lines than t
    forward, backward = local.copy(), np.ones_like(local)
    for t in range(longest):
        at = first[: active[t]] + t
        if t:
            forward[at] *= forward[at - 1] @ pair
        forward[at] /= forward[at].sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * pair * ahead[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back = ahead @ pair.T
        backward[at - 1] = back / back.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def fit(features: np.ndarray, begins: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1, penalty: float = 1.0) -> LineModel:
    """Maximum likelihood with an L2 penalty, by Adam steps; ``labels`` holds each line's label."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inside = np.ones(max(len(labels) - 1, 0), bool)
    inside[begins[1:-1] - 1] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1][inside], labels[1:][inside]), 1)
    mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for i in range(1, rounds + 1):
        good, expected = marginals(model, features, begins)
        values = np.append(model.weights, model.pairs)
        slope = (np.append(features.T @ (labels - good), seen - expected) - penalty * values) / max(len(labels), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        model = LineModel(values[:-4], values[-4:].reshape(2, 2))
    return model

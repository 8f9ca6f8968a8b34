"""Logistic regression on a bounded sample that fits in memory."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NEWTON_STEPS = 30
# Keeps a feature that hardly varies in the sample from being scaled up without limit.
MIN_FEATURE_SCALE = 0.02


@dataclass(frozen=True)
class Linear:
    """Log-odds that are linear in the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """For each row of a matrix."""
        return features @ self.weights + self.bias

    def column(self, features: Column | str) -> Column:
        """For an array column."""
        products = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(
            products, F.lit(self.bias), lambda total, product: total + product
        )

    def then(self, outer: "Linear") -> "Linear":
        """This model, followed by one that takes its log-odds as the only feature."""
        return Linear(
            self.weights * outer.weights[0],
            float(self.bias * outer.weights[0] + outer.bias),
        )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
) -> Linear:
    """Newton's method on standardised features with an L2 penalty. Targets lie from 0 to 1; no rows give even odds."""
    if not len(targets):
        return Linear(np.zeros(features.shape[1]), 0.0)
    centre = features.mean(axis=0)
    spread = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
    design = np.column_stack([(features - centre) / spread, np.ones(len(targets))])
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(at: np.ndarray) -> float:
        margins = design @ at
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins) + penalties @ at**2 / 2
        )

    found = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -(design @ found)))
        gradient = design.T @ (predicted - targets) + penalties * found
        weighted = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(weighted.T @ weighted + np.diag(penalties), gradient)
        if step @ gradient < 1e-4:
            break
        while loss(found - step) > loss(found):
            step /= 2
        found -= step
    weights = found[:-1] / spread
    return Linear(weights, float(found[-1] - weights @ centre))


def calibrate(log_odds: np.ndarray, labels: np.ndarray) -> Linear:
    """Platt scaling of one or more columns of out-of-sample log-odds. Few labels give cautious probabilities."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    return fit_logistic(
        log_odds,
        np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
        0.1,
    )


def probability(log_odds: Column) -> Column:
    """The logistic function."""
    return 1 / (1 + F.exp(-log_odds))

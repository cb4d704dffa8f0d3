"""Logistic regression on a sample that fits in memory, and calibration of its scores."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

_MAX_STEPS = 50
_GRADIENT_STEPS = 12
_MIN_SCALE = 0.01


class Features(NamedTuple):
    """Dense features (`figures`) and sparse feature indices (`buckets`), concatenated by row.

    A row's active buckets all have the same value, scaled to give unit L2 norm.
    """

    figures: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray | pa.StructArray) -> Self:
        """Build features from a dense matrix, or from structs with `figures` and `buckets` lists."""
        if isinstance(rows, np.ndarray):
            return cls(rows, np.zeros(0, np.int64), np.zeros(len(rows), np.int64))
        dense = rows.field("figures")
        buckets = rows.field("buckets")
        n_dense = len(dense[0]) if len(rows) else 0
        return cls(
            dense.flatten().to_numpy().reshape(len(rows), n_dense),
            buckets.flatten().to_numpy().astype(np.int64),
            buckets.value_lengths().to_numpy(),
        )

    def by_row(self, per_bucket: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(self.sizes)
        sums = np.zeros(len(self.sizes))
        offsets = (np.cumsum(self.sizes) - self.sizes)[nonempty_rows]
        sums[nonempty_rows] = np.add.reduceat(
            per_bucket.take(self.buckets, mode="clip"), offsets
        )
        return sums * self.values()

    def by_bucket(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.buckets, np.repeat(per_row * self.values(), self.sizes))

    def values(self) -> np.ndarray:
        return np.maximum(self.sizes, 1) ** -0.5


class LinearModel(NamedTuple):
    """A linear model of the log odds. Out-of-range buckets use the last bucket's weight."""

    weights: np.ndarray
    intercept: float
    bucket_weights: np.ndarray = np.zeros(1, np.float32)

    def log_odds(self, rows: np.ndarray | pa.StructArray) -> np.ndarray:
        if not len(rows):
            return np.zeros(0)
        features = Features.of(rows)
        dense_scores = (features.figures * self.weights).sum(axis=1)
        return dense_scores + features.by_row(self.bucket_weights) + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - targets * log_odds


def fit_logistic(
    rows: np.ndarray | pa.StructArray,
    targets: np.ndarray,
    sample_weight: np.ndarray,
    ridge: float,
    bucket_ridge: float = 1.0,
) -> LinearModel:
    """Fit a weighted model to standardised dense features and sparse buckets by Newton's method.

    The ridge penalties keep the fit finite for separable classes. Empty input gives even odds.
    """
    features = Features.of(rows)
    if not len(rows):
        return LinearModel(np.zeros(features.figures.shape[1]), 0.0)
    mean = features.figures.mean(axis=0, dtype=float)
    std = np.maximum(features.figures.std(axis=0, dtype=float), _MIN_SCALE)
    design = np.c_[(features.figures - mean) / std, np.ones(len(rows))]
    n_dense = design.shape[1]
    n_buckets = features.buckets.max(initial=-1) + 1
    penalty = np.r_[np.full(len(mean), ridge), 1e-3, np.full(n_buckets, bucket_ridge)]

    def forward(coef: np.ndarray) -> np.ndarray:
        return design @ coef[:n_dense] + features.by_row(coef[n_dense:])

    def backward(per_row: np.ndarray) -> np.ndarray:
        return np.r_[design.T @ per_row, features.by_bucket(per_row)]

    def loss(coef: np.ndarray) -> float:
        return sample_weight @ log_loss(forward(coef), targets) + penalty @ coef**2 / 2

    def newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        # Preconditioner: the Hessian's dense block is small enough to invert, while the sparse
        # block is approximated by its diagonal.
        dense_inverse = np.linalg.inv(
            design.T * curvature @ design + np.diag(penalty[:n_dense])
        )
        diagonal = features.by_bucket(curvature * features.values()) + bucket_ridge
        return _conjugate_gradients(
            lambda step: backward(curvature * forward(step)) + penalty * step,
            lambda residual: np.r_[
                dense_inverse @ residual[:n_dense], residual[n_dense:] / diagonal
            ],
            gradient,
        )

    coef = np.zeros(len(penalty))
    for _ in range(_MAX_STEPS):
        prob = sigmoid(forward(coef))
        gradient = backward(sample_weight * (prob - targets)) + penalty * coef
        step, current_loss = newton_step(
            gradient, sample_weight * prob * (1 - prob)
        ), loss(coef)
        if gradient @ step < 1e-4 * current_loss:
            break
        while loss(coef - step) > current_loss:
            step /= 2
        coef -= step
    weights = coef[: n_dense - 1] / std
    bucket_weights = np.r_[coef[n_dense:], 0].astype(np.float32)
    return LinearModel(
        weights, float(coef[n_dense - 1] - weights @ mean), bucket_weights
    )


def platt_calibrate(
    model: LinearModel, rows: np.ndarray | pa.StructArray, labels: np.ndarray
) -> LinearModel:
    """Calibrate a model on held-out rows with Platt scaling (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    calibrator = fit_logistic(
        model.log_odds(rows)[:, None], targets, np.ones(len(labels)), 0.1
    )
    slope = float(calibrator.weights[0])
    intercept = slope * model.intercept + calibrator.intercept
    return LinearModel(slope * model.weights, intercept, slope * model.bucket_weights)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` by preconditioned conjugate gradients."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    initial_error = error = residual @ direction
    for _ in range(_GRADIENT_STEPS):
        if error <= 1e-3 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution

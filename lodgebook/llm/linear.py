"""Linear classifier training on an in-memory sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lodgebook.llm.ngrams import NUM_FEATURES, SparseRows

# Maps each example's margin (positive when classified correctly) to its loss and the derivative of that loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_FOLDS = 3
# The bias is the weight of a constant feature, scaled to roughly match the spread of the other features.
_BIAS_SCALE = 0.2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivative."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model whose decision function is the calibrated log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    def probability(self, vectors: SparseRows) -> np.ndarray:
        return sigmoid(vectors.times(self.weights) + self.bias)


def fit_calibrated(
    vectors: SparseRows, is_positive: np.ndarray, loss: Loss, penalty: float
) -> LinearClassifier:
    """Fit an L2-regularized linear classifier and calibrate it with Platt scaling (Platt, 1999).

    Minimizes the summed `loss` plus `penalty` times half the squared weight norm, using 3-fold cross-validation. The
    sigmoid is fitted to the out-of-fold margins and applied to the average of the fold models. Predicts a constant
    probability unless both classes are present.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    margins = np.zeros(len(vectors))
    minority_count = min(is_positive.sum(), (~is_positive).sum())
    if minority_count >= _FOLDS:
        folds = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
            % _FOLDS
        )
        for holdout in (folds == fold for fold in range(_FOLDS)):
            fold_weights, fold_bias = _fit(
                vectors.take(~holdout), is_positive[~holdout], loss, penalty
            )
            margins[holdout] = vectors.take(holdout).times(fold_weights) + fold_bias
            weights = weights + fold_weights / _FOLDS
            bias = bias + fold_bias / _FOLDS
    elif minority_count:
        weights, bias = _fit(vectors, is_positive, loss, penalty)
        margins = vectors.times(weights) + bias
    slope, intercept = _platt_scaling(margins, is_positive)
    return LinearClassifier(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def fit_lasso(
    features: np.ndarray, targets: np.ndarray, penalty: float, max_iter: int = 100
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with L1 regularization strength `penalty` and return its weights and bias.

    Each iteration runs one pass of coordinate descent on a quadratic approximation of the summed loss (Friedman,
    Hastie and Tibshirani, 2010).
    """
    columns = np.vstack([np.ones(len(features)), features.T])
    penalties = np.append(0, np.full(features.shape[1], penalty))
    weights = np.zeros(len(columns))
    margins = np.zeros(len(features))
    for _ in range(max_iter):
        predicted = sigmoid(margins)
        curvature = np.maximum(predicted * (1 - predicted), 0.005)
        residuals = targets - predicted
        for feature in np.flatnonzero(
            (weights != 0) | (np.abs(columns @ residuals) > penalties)
        ):
            column = columns[feature]
            scale = column**2 @ curvature
            correlation = column @ residuals + scale * weights[feature]
            delta = (
                np.sign(correlation)
                * max(abs(correlation) - penalties[feature], 0)
                / scale
                - weights[feature]
            )
            weights[feature] += delta
            margins += delta * column
            residuals -= delta * column * curvature
    return weights[1:], float(weights[0])


def _fit(
    vectors: SparseRows, is_positive: np.ndarray, loss: Loss, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with L-BFGS, skipping all-zero features and centring the rest for faster convergence."""
    signs = np.where(is_positive, 1.0, -1.0)
    counts = np.diff(vectors.offsets)
    means = np.bincount(vectors.columns, vectors.values, NUM_FEATURES) / len(vectors)
    is_active, means = means > 0, means[means > 0]
    compact = SparseRows(
        (np.cumsum(is_active) - 1)[vectors.columns],
        vectors.values.astype(float),
        vectors.offsets,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        losses, derivatives = loss(
            signs
            * (compact.times(weights) - means @ weights + _BIAS_SCALE * params[-1])
        )
        row_grads = signs * derivatives
        gradient = (
            np.bincount(compact.columns, compact.values * np.repeat(row_grads, counts))
            - row_grads.sum() * means
        )
        value = losses.sum() + penalty / 2 * weights @ weights
        return value, np.append(
            gradient + penalty * weights, _BIAS_SCALE * row_grads.sum()
        )

    solution = _minimize_lbfgs(objective, np.zeros(len(means) + 1))
    weights = np.zeros(NUM_FEATURES)
    weights[is_active] = solution[:-1]
    return weights, _BIAS_SCALE * solution[-1] - means @ solution[:-1]


def _platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds. Label smoothing keeps them finite."""
    positives = is_positive.sum()
    targets = np.where(
        is_positive,
        (positives + 1) / (positives + 2),
        1 / (len(margins) - positives + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * margins + params[1]
        errors = sigmoid(logits) - targets
        return (np.logaddexp(0, logits) - targets * logits).sum(), np.array(
            [errors @ margins, errors.sum()]
        )

    return _minimize_lbfgs(objective, np.zeros(2), tolerance=1e-7)


def _minimize_lbfgs(
    objective: Callable,
    params: np.ndarray,
    tolerance: float = 1e-3,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` must return its value and gradient."""
    value, gradient = objective(params)
    grad_tolerance = tolerance * np.linalg.norm(gradient)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= grad_tolerance:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= (
            np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
            if history
            else 1 / np.linalg.norm(gradient)
        )
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step

        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params

"""Cumulative-link ordinal regression on sparse binary features.

P(grade <= k) = sigmoid(threshold[k] - score), where the score is the sum of the weights of a row's features. All
thresholds share a single weight vector, so the cumulative probabilities can never cross (McCullagh, "Regression
models for ordinal data", 1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

RIDGE_PENALTY = 0.05
MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 8
CONVERGENCE_TOLERANCE = 1e-7
MAX_DROPOUT_COPIES = 16
# Dropout copies also replicate spurious correlations of rare features, so stronger regularisation is needed.
DROPOUT_RIDGE_PENALTY = 0.2

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, one row per score."""
    return np.diff(sigmoid(thresholds - scores[:, None]), axis=1, prepend=0, append=1)


def fit(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    sparsity: float,
    dropout: float = 0.0,
) -> tuple[np.ndarray, ...]:
    """Fit the model and return the selected features, their weights and the ordered thresholds.

    Row ``rows[i]`` has feature ``features[i]``. ``grades`` has one entry per row and must cover every integer from 0 to
    its maximum, which must be at least 1. Features are selected with an L1 penalty of ``sparsity`` times the square
    root of their row count, which label noise rarely overcomes. The selected features are then refitted without it.

    Correlated features split their weight, so none is sufficient alone. With ``dropout``, the refit uses copies of
    the rows with that fraction of features removed, which forces each feature to be predictive on its own.
    """
    frequency = np.bincount(features)
    # A feature that occurs in a single row could only overfit that row's label.
    selected = frequency > 1
    weights, _ = _fit_weights(
        *_select_features(selected, rows, features),
        grades,
        sparsity * np.sqrt(frequency[selected]),
    )
    selected[selected] = weights != 0

    examples = (*_select_features(selected, rows, features), grades)
    l2_penalty = DROPOUT_RIDGE_PENALTY if dropout else RIDGE_PENALTY
    if dropout and selected.any():
        # Limit the copies so that the augmented data never has more entries than the input.
        examples = _augment_with_dropout(
            *examples,
            dropout,
            min(MAX_DROPOUT_COPIES, len(features) // frequency[selected].sum()),
        )
    return np.flatnonzero(selected), *_fit_weights(
        *examples, np.zeros(selected.sum()), l2_penalty
    )


def _select_features(
    selected: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the entries of the ``selected`` features, and reindex those features from 0."""
    keep = selected[features]
    return rows[keep], (np.cumsum(selected) - 1)[features[keep]]


def _augment_with_dropout(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    dropout: float,
    num_copies: int,
) -> tuple[np.ndarray, ...]:
    """Replicate all rows and apply dropout with a fixed seed. Rows that would lose every feature are left intact."""
    rows = (rows + len(grades) * np.arange(num_copies)[:, None]).ravel()
    keep = np.random.default_rng(0).random(len(rows)) >= dropout
    keep |= np.bincount(rows, keep)[rows] == 0
    return rows[keep], np.tile(features, num_copies)[keep], np.tile(grades, num_copies)


def _fit_weights(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    l1_penalty: np.ndarray,
    l2_penalty: float = RIDGE_PENALTY,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the penalised log loss. Thresholds are parameterised by the logs of their gaps to keep them ordered."""
    num_features = len(l1_penalty)
    num_grades = grades.max() + 1
    # Precondition the parameters so that common and rare features have a similar scale for the optimiser.
    scale = 1 / np.sqrt(
        np.concatenate(
            [
                np.bincount(features, minlength=num_features),
                np.full(num_grades - 1, len(grades)),
            ]
        )
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params * scale, [num_features, num_features + 1]
        )
        return weights, np.cumsum(
            np.concatenate([first_threshold, np.exp(np.clip(log_gaps, -20, 20))])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.bincount(rows, weights[features], len(grades))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        gap = np.diff(cutpoints)[grades]
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(-np.expm1(-gap))
        )
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_lower = sigmoid(lower) + gap_term
        grad_upper = -sigmoid(-upper) - gap_term
        grad_weights = (
            np.bincount(features, -(grad_lower + grad_upper)[rows], num_features)
            + l2_penalty * weights
        )
        grad_thresholds = (
            np.bincount(grades, grad_lower, num_grades)[1:]
            + np.bincount(grades, grad_upper, num_grades)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        return (
            loss.sum() + l2_penalty / 2 * weights @ weights,
            np.concatenate([grad_weights, grad_gaps]) * scale,
        )

    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = (
        np.concatenate(
            [
                np.zeros(num_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        )
        / scale
    )
    return unpack(
        _minimise(
            objective,
            params,
            np.concatenate([l1_penalty, np.zeros(num_grades - 1)]) * scale,
        )
    )


def _minimise(
    objective: Objective, params: np.ndarray, l1_penalty: np.ndarray
) -> np.ndarray:
    """Minimise ``objective + l1_penalty @ abs(params)`` by orthant-wise L-BFGS (Andrew and Gao, ICML 2007)."""
    penalised = l1_penalty > 0
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - l1_penalty, 0
        )
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + l1_penalty * np.sign(params)
        )
        direction = -_newton_step(
            pseudo_gradient, history, (params != 0) | (pseudo_gradient != 0)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step_size in 0.5 ** np.arange(30):
            trial_params = params + step_size * direction
            trial_params[penalised & (np.sign(trial_params) != orthant)] = 0
            trial_loss, trial_gradient = objective(trial_params)
            trial_loss += l1_penalty @ np.abs(trial_params)
            if trial_loss <= loss + 1e-4 * min(
                0, pseudo_gradient @ (trial_params - params)
            ):
                break
        if loss - trial_loss <= CONVERGENCE_TOLERANCE * loss:
            break
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
    return params


def _newton_step(gradient: np.ndarray, history: deque, free: np.ndarray) -> np.ndarray:
    """Multiply ``gradient`` by the L-BFGS inverse Hessian approximation, restricted to the ``free`` coordinates."""
    updates = [
        (param_delta[free], grad_delta[free]) for param_delta, grad_delta in history
    ]
    updates = [
        (param_delta, grad_delta, curvature)
        for param_delta, grad_delta in updates
        if (curvature := param_delta @ grad_delta) > 1e-12
    ]
    step, alphas = gradient[free], []
    for param_delta, grad_delta, curvature in reversed(updates):
        alphas.append(param_delta @ step / curvature)
        step -= alphas[-1] * grad_delta
    if updates:
        _, grad_delta, curvature = updates[-1]
        step *= curvature / (grad_delta @ grad_delta)
    for param_delta, grad_delta, curvature in updates:
        step += (alphas.pop() - grad_delta @ step / curvature) * param_delta
    result = np.zeros_like(gradient)
    result[free] = step
    return result

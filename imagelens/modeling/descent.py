"""L-BFGS solvers for logistic regression that need few passes over compact rows.

Binary models are fitted for several penalties at once. Each pass standardises every feature block once and computes
the loss and gradient of all models from it, so nothing is cached and no rows are shuffled. Quasi-Newton steps, with
the initial point and Hessian estimated from a pilot sample of bounded size, keep the number of passes low. The sample
only speeds up convergence: the result is the optimum over the full dataset.
"""

import functools
import warnings
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_PASSES = 500
# Stop when the predicted decrease of the next step is below this fraction of the objective.
_TOLERANCE = 1e-11
# Multinomial models only predict the most likely class, which converges long before the probabilities do.
_MULTINOMIAL_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-9
_LBFGS_HISTORY_SIZE = 20
_PILOT_BLOCK_ROWS = 2048
# Minimum curvature each row adds to its class, so that steps stay finite when the pilot sample is fitted perfectly.
_MIN_CLASS_CURVATURE = 1e-3

# Yields points (parameter vectors) as [intercept, *coefficients] and receives their evaluations as [loss, *gradient].
# A multinomial point concatenates one parameter vector per class.
_Optimizer = Generator[np.ndarray, np.ndarray, np.ndarray]
# Takes a point and a gradient, and applies the objective's approximate inverse Hessian at that point to the gradient.
_Preconditioner = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PilotSample:
    """Standardised sample rows, weighted to represent the full dataset. `coverage` is the fraction of rows sampled."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    coverage: float

    def curvature(self, point: np.ndarray, damping: float) -> np.ndarray:
        """Compute the Hessian of the loss at `point`.

        Each row adds `damping` times the mean curvature, to cover directions that the sample missed.
        """
        margins = self.features @ point[1:] + point[0]
        curvatures = np.exp(-np.logaddexp(0, margins) - np.logaddexp(0, -margins))
        row_scales = np.sqrt(
            self.weights * (curvatures + damping * curvatures.mean() + 1e-14)
        )
        hessian = np.zeros((len(point), len(point)))
        for start in range(0, len(row_scales), _PILOT_BLOCK_ROWS):
            rows = slice(start, start + _PILOT_BLOCK_ROWS)
            scaled = np.column_stack(
                [row_scales[rows], self.features[rows] * row_scales[rows, None]]
            )
            hessian += scaled.T @ scaled
        return hessian

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (features, labels, weights) in row blocks, to bound the size of the per-class margin matrix."""
        for start in range(0, len(self.labels), _PILOT_BLOCK_ROWS):
            rows = slice(start, start + _PILOT_BLOCK_ROWS)
            yield self.features[rows], self.labels[rows], self.weights[rows]


def loss_and_gradient(
    points: np.ndarray, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per point: the weighted logistic loss summed over a block of rows, followed by its gradient."""
    signs = 1.0 - 2 * labels[:, None]
    error_logits = signs * (features @ points[:, 1:].T + points[:, 0])
    residuals = weights[:, None] * signs * np.exp(-np.logaddexp(0, -error_logits))
    return np.column_stack(
        [
            weights @ np.logaddexp(0, error_logits),
            residuals.sum(axis=0),
            residuals.T @ features,
        ]
    )


def multinomial_loss_and_gradient(
    point: np.ndarray, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per class: the weighted cross-entropy summed over its rows in a block, then its gradient."""
    log_probs = _log_probabilities(point, features)
    row_indices = np.arange(len(labels))
    residuals = np.exp(log_probs)
    residuals[row_indices, labels] -= 1
    residuals *= weights[:, None]
    losses = np.bincount(
        labels, -weights * log_probs[row_indices, labels], log_probs.shape[1]
    )
    return np.column_stack([losses, residuals.sum(axis=0), residuals.T @ features])


def minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    pilot: PilotSample,
    penalties: Sequence[float],
) -> list[np.ndarray]:
    """For each penalty, return the point that minimises `loss + penalty / 2 * sum(coefficients ** 2)`.

    Each call to `loss_fn` is one pass over the data: it sums `loss_and_gradient` over all rows for a matrix of points.
    """

    def evaluate_pilot(points: np.ndarray) -> np.ndarray:
        return loss_and_gradient(points, pilot.features, pilot.labels, pilot.weights)

    def create_optimizer(
        start: np.ndarray, penalty: float, damping: float, history_size: int
    ) -> _Optimizer:
        ridge = np.r_[0, np.full(len(start) - 1, penalty)]

        def precondition(current_point: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            return np.linalg.solve(
                pilot.curvature(current_point, damping) + np.diag(ridge), gradient
            )

        return _minimise_lbfgs(start, ridge, precondition, history_size, _TOLERANCE)

    # Regularise the pilot sample like a training set of its own size. Each optimum warm-starts the next fit.
    starts = {}
    point = np.zeros(pilot.features.shape[1] + 1)
    for penalty in sorted(penalties, reverse=True):
        (point,) = _run_optimizers(
            [create_optimizer(point, penalty / pilot.coverage, 0, 0)], evaluate_pilot
        )
        starts[penalty] = point
    damping = 0.1 * (1 - pilot.coverage)
    return _run_optimizers(
        [
            create_optimizer(starts[p], p, damping, _LBFGS_HISTORY_SIZE)
            for p in penalties
        ],
        loss_fn,
    )


def minimise_multinomial(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    pilot: PilotSample,
    correlation: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the penalised cross-entropy, with one row per class.

    Each call to `loss_fn` is one pass over the data: it sums `multinomial_loss_and_gradient` over all rows. The pilot
    sample must contain every class.

    The full Hessian is too large to build, so each class's block is approximated by the feature `correlation` matrix
    times the class's total curvature. This corrects for the near collinearity of neighbouring pixels, which would
    otherwise stall convergence.
    """
    eigvals, eigvecs = np.linalg.eigh(correlation)
    eigvals, counts = np.maximum(eigvals, 0), np.bincount(pilot.labels, pilot.weights)
    penalty_mask = np.tile(np.r_[0, np.ones(len(eigvecs))], len(counts))

    def evaluate_pilot(point: np.ndarray) -> np.ndarray:
        return sum(
            multinomial_loss_and_gradient(point, *block) for block in pilot.blocks()
        )

    def solve(
        start: np.ndarray,
        penalty: float,
        class_loss_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        def precondition(current_point: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            curvatures = _MIN_CLASS_CURVATURE * counts
            for features, _, weights in pilot.blocks():
                probs = np.exp(_log_probabilities(current_point, features))
                curvatures += weights @ (probs * (1 - probs))
            gradient = gradient.reshape(len(counts), -1)
            eigenbasis_step = (
                gradient[:, 1:] @ eigvecs / (np.outer(curvatures, eigvals) + penalty)
            )
            return np.column_stack(
                [gradient[:, 0] / curvatures, eigenbasis_step @ eigvecs.T]
            ).ravel()

        def evaluate_flat(points: np.ndarray) -> np.ndarray:
            sums = class_loss_fn(points[0])
            return np.r_[sums[:, 0].sum(), sums[:, 1:].ravel()][None]

        optimizer = _minimise_lbfgs(
            start,
            penalty * penalty_mask,
            precondition,
            _LBFGS_HISTORY_SIZE,
            _MULTINOMIAL_TOLERANCE,
        )
        return _run_optimizers([optimizer], evaluate_flat)[0]

    priors = np.column_stack(
        [np.log(counts / counts.sum()), np.zeros((len(counts), len(eigvecs)))]
    ).ravel()
    return solve(
        solve(priors, penalty / pilot.coverage, evaluate_pilot), penalty, loss_fn
    ).reshape(len(counts), -1)


def _log_probabilities(point: np.ndarray, features: np.ndarray) -> np.ndarray:
    class_params = point.reshape(-1, features.shape[1] + 1)
    margins = features @ class_params[:, 1:].T + class_params[:, 0]
    margins -= margins.max(axis=1, keepdims=True)
    return margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))


def _run_optimizers(
    optimizers: Sequence[_Optimizer], loss_fn: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Run the optimizers in lockstep, sharing each pass over the data, and return their final points."""
    points = [next(optimizer) for optimizer in optimizers]
    active = list(range(len(optimizers)))
    for _ in range(_MAX_PASSES):
        for index, evaluation in zip(
            list(active), loss_fn(np.stack([points[i] for i in active])), strict=True
        ):
            try:
                points[index] = optimizers[index].send(evaluation)
            except StopIteration as stop:
                points[index] = stop.value
                active.remove(index)
        if not active:
            return points
    warnings.warn(f"A fit has not converged in {_MAX_PASSES} passes", stacklevel=1)
    return points


def _minimise_lbfgs(
    point: np.ndarray,
    ridge: np.ndarray,
    precondition: _Preconditioner,
    history_size: int,
    tolerance: float,
) -> _Optimizer:
    """Run preconditioned L-BFGS with backtracking line search, yielding points and receiving their evaluations."""

    def add_penalty(
        current_point: np.ndarray, evaluation: np.ndarray
    ) -> tuple[float, np.ndarray]:
        return (
            evaluation[0] + ridge @ (current_point * current_point) / 2,
            evaluation[1:] + ridge * current_point,
        )

    history = deque(maxlen=history_size)
    objective, gradient = add_penalty(point, (yield point))
    while True:
        direction = -_apply_inverse_hessian(
            functools.partial(precondition, point), history, gradient
        )
        predicted_decrease = -gradient @ direction
        step_size = 1.0
        if predicted_decrease <= tolerance * objective:
            return point + direction
        while True:
            trial_point = point + step_size * direction
            new_objective, new_gradient = add_penalty(trial_point, (yield trial_point))
            if (
                new_objective
                <= objective - _SUFFICIENT_DECREASE * step_size * predicted_decrease
            ):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return point
        history.append((trial_point - point, new_gradient - gradient))
        point = trial_point
        objective = new_objective
        gradient = new_gradient


def _apply_inverse_hessian(
    precondition: Callable,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    gradient: np.ndarray,
) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient using the L-BFGS two-loop recursion."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    result = precondition(gradient)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result

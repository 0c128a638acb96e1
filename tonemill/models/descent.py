"""Quasi-Newton optimization written as generators, so many fits can share one pass over the data.

Uses L-BFGS, or OWL-QN (Andrew and Gao, 2007) with an L1 penalty. Step sizes and stopping criteria
match Spark ML's logistic regression, so an iteration limit means the same in both.
"""

from collections import deque
from collections.abc import Collection, Generator, Sequence
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-6
NUM_CORRECTIONS = 10
# The optimizer has converged once this many consecutive objective values are within the tolerance.
CONVERGENCE_WINDOW = 20

_DECREASE = 1e-4
_CURVATURE = 0.9
_SMALLEST_STEP = 1e-10


class _Point(NamedTuple):
    """The objective function evaluated at the coefficients ``at``.

    ``loss`` and ``gradient`` exclude the L1 penalty; ``value`` and the pseudo-gradient ``slope``
    include it.
    """

    at: np.ndarray
    loss: float
    gradient: np.ndarray
    value: float
    slope: np.ndarray


def descend(
    x0: np.ndarray, l1: np.ndarray, iteration_limits: Collection[int]
) -> Generator:
    """Minimize the objective, yielding coefficients and receiving (loss, gradient) via ``send``.

    Returns a dict mapping each iteration limit to (coefficients, iterations run).
    """
    point = yield from _evaluate_point(x0, l1)
    abs_tolerance = TOLERANCE * abs(point.value)
    history = deque(maxlen=NUM_CORRECTIONS)
    recent_values = deque([np.inf], CONVERGENCE_WINDOW)
    line_search = _orthant_line_search if l1.any() else _wolfe_line_search
    snapshots, iterations, has_failed = {}, 0, False
    while (
        iterations < max(iteration_limits)
        and abs(point.value - max(recent_values)) > abs_tolerance
        and _norm(point.slope) > max(TOLERANCE * abs(point.value), 1e-8)
    ):
        if iterations in iteration_limits:
            snapshots[iterations] = point.at, iterations
        next_point = None
        if not history or history[-1][2] > 0:
            next_point = yield from line_search(
                point, _lbfgs_direction(point.slope, history), l1, iterations == 0
            )
        if next_point is not None:
            step = next_point.at - point.at
            grad_delta = next_point.gradient - point.gradient
            history.append((step, grad_delta, _dot(step, grad_delta)))
            recent_values.append(next_point.value)
            point = next_point
            iterations = iterations + 1
            has_failed = False
        elif has_failed:
            break
        else:
            history.clear()
            has_failed = True
    return dict.fromkeys(iteration_limits, (point.at, iterations)) | snapshots


def _evaluate_point(x: np.ndarray, l1: np.ndarray) -> Generator:
    loss, gradient = yield x
    if not l1.any():
        return _Point(x, loss, gradient, loss, gradient)
    pseudo_gradient = gradient + np.where(
        x == 0, -gradient.clip(-l1, l1), np.copysign(l1, x)
    )
    return _Point(x, loss, gradient, loss + _dot(l1, np.abs(x)), pseudo_gradient)


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / _dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _orthant_line_search(
    origin: _Point, direction: np.ndarray, l1: np.ndarray, is_first: bool
) -> Generator:
    """Run a backtracking line search within the current orthant; return the point or None."""
    direction = np.where(direction * origin.slope < 0, direction, 0)
    orthant = np.sign(np.where(origin.at == 0, -origin.slope, origin.at))
    init_deriv = _dot(origin.slope, direction)
    step, shrink_factor = (
        (0.5 / _norm(origin.gradient), 0.1) if is_first else (1.0, 0.5)
    )
    for attempt in range(20):
        x = origin.at + step * direction
        point = yield from _evaluate_point(np.where(x * orthant > 0, x, 0), l1)
        value = point.value if attempt else origin.loss
        deriv = _dot(point.slope, direction)
        if (
            value > origin.value + step * init_deriv * _DECREASE
            or deriv > -_CURVATURE * init_deriv
        ):
            step *= shrink_factor
        elif deriv < _CURVATURE * init_deriv:
            step *= 2.1
        else:
            break
        if not _SMALLEST_STEP <= step <= 1 / _SMALLEST_STEP:
            return None
    return point


def _wolfe_line_search(
    origin: _Point, direction: np.ndarray, l1: np.ndarray, is_first: bool
) -> Generator:
    """Return a point along ``direction`` that satisfies the strong Wolfe conditions, or None."""
    init_deriv = _dot(origin.slope, direction)
    if init_deriv > 0:
        return None
    # The endpoints bracket an acceptable step. Each is (step size, value, directional derivative).
    low, high = (0.0, origin.value, init_deriv), None
    step = 1 / _norm(direction) if is_first else 1.0
    attempts = 0
    while attempts < 10 and step * _norm(origin.slope) >= _SMALLEST_STEP:
        point = yield from _evaluate_point(origin.at + step * direction, l1)
        deriv = _dot(point.slope, direction)
        was_unbracketed = high is None
        endpoint = step, point.value, deriv
        if (
            point.value > origin.value + step * init_deriv * _DECREASE
            or point.value >= low[1]
        ):
            high = endpoint
        elif abs(deriv) <= _CURVATURE * abs(init_deriv):
            return point
        elif deriv * (1 if was_unbracketed else high[0] - low[0]) >= 0:
            low, high = endpoint, low
        else:
            low = endpoint
        attempts = 0 if was_unbracketed and high else attempts + 1
        step = _cubic_minimum(*sorted([low, high])) if high else 1.5 * step
    return None


def _cubic_minimum(left: tuple, right: tuple) -> float:
    """Return the minimizer of the cubic interpolant, clipped to the middle 80% of the bracket."""
    (start, start_value, start_deriv), (end, end_value, end_deriv) = left, right
    d1 = start_deriv + end_deriv - 3 * (start_value - end_value) / (start - end)
    d2 = np.sqrt(d1**2 - start_deriv * end_deriv)
    fraction = (end_deriv + d2 - d1) / (end_deriv - start_deriv + 2 * d2)
    return end - (end - start) * np.clip(fraction, 0.1, 0.9)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike ``@``, einsum starts no BLAS threads that would compete with tasks on the same machine.
    return np.einsum("i,i", left, right)


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(_dot(vector, vector))

"""L-BFGS minimization of a convex loss where each evaluation requires a full table scan."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 10
MAX_BACKTRACKING_STEPS = 20
# Armijo condition: a step must achieve this fraction of the loss decrease predicted by the gradient.
MIN_LOSS_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run up to `max_iter` L-BFGS iterations from `x` and return the final iterate.

    Stops early if the line search cannot reduce the loss sufficiently. `objective` returns the loss and its gradient.
    """
    (loss, gradient), history = objective(x), deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        step = _quasi_newton_step(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = objective(x + step)
            if new_loss < loss + MIN_LOSS_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient differences (Nocedal, 1980)."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction

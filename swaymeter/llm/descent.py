"""L-BFGS minimisation of a smooth convex function where each evaluation is a full pass over distributed data."""

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 8


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, starting from the origin.

    ``objective`` returns a loss and a gradient, and must be 1-strongly convex (at least as curved as ``x @ x / 2``).
    Half the squared gradient norm then bounds the optimality gap. The fit converges when that bound is at most
    ``tolerance`` times the loss, and ``ArithmeticError`` is raised if ``max_passes`` is reached first.
    ``hessian_diag`` is an estimate of the Hessian's diagonal, used as a preconditioner.
    """
    x = np.zeros(len(hessian_diag))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    step = (
        -gradient
        / hessian_diag
        * min(1.0, loss / (1 + gradient @ (gradient / hessian_diag)))
    )
    for _ in range(max_passes):
        if gradient @ gradient / 2 <= tolerance * loss:
            return x
        new_loss, new_gradient = objective(x + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step /= 3
            continue
        history.append(
            (step, new_gradient - gradient, 1 / (step @ (new_gradient - gradient)))
        )
        x = x + step
        loss = new_loss
        gradient = new_gradient
        step = _newton_step(gradient, hessian_diag, history)
    raise ArithmeticError(f"the fit had not converged after {max_passes} passes")


def _newton_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the quasi-Newton step with the two-loop recursion over recent steps and their gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff, rho in reversed(history):
        alphas.append(rho * (step @ direction))
        direction -= alphas[-1] * grad_diff
    _, grad_diff, rho = history[-1]
    direction /= hessian_diag * rho * (grad_diff @ (grad_diff / hessian_diag))
    for (step, grad_diff, rho), alpha in zip(history, reversed(alphas)):
        direction += (alpha - rho * (grad_diff @ direction)) * step
    return direction

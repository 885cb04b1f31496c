"""Convergence warnings for iterative solvers."""

import warnings


class ConvergenceWarning(UserWarning):
    """Issued when a solver reaches its iteration limit before converging."""


def check_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Warn if the solver reached its iteration limit."""
    if iterations >= max_iterations:
        message = f"{model_name} did not converge in {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)

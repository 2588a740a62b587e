"""Apply a DataFrame transformation repeatedly until it converges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tripmart.runtime import checkpoint


class NotConvergedError(RuntimeError):
    """Raised when an iteration reaches its step limit, to avoid returning an unconverged result."""


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unsettled: Column,
    steps_per_check: int = 1,
    max_steps: int = 10_000,
) -> DataFrame:
    """Apply ``step`` until no row matches the ``unsettled`` condition.

    The state is checkpointed at every convergence check to truncate its lineage, so losing an executor
    recomputes at most ``steps_per_check`` steps.
    """
    for _ in range(0, max_steps, steps_per_check):
        for _ in range(steps_per_check):
            state = step(state)
        state = checkpoint(state)
        if state.filter(unsettled).isEmpty():
            return state
    raise NotConvergedError(f"Rows with {unsettled} remain after {max_steps} steps.")

"""Iterative proportional fitting (IPF): alternately scale a matrix's rows and columns to match target margins.

With one dominant cell, standard IPF can take a thousand iterations. Over-relaxation, with a factor between
1 and 2 tuned to the observed convergence rate, needs about a tenth as many.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.iteration import NotConvergedError
from tripmart.runtime import checkpoint

_AXES = ("source", "target")
_STEPS_PER_CHECK = 4
# Within these bounds, an over-relaxed step still reduces the distance to the solution.
_MAX_RELAXATION = 1.8
_MAX_RELAXED_CORRECTION = 1.25


def balance_matrix(
    cells: DataFrame, tolerance: float = 1e-8, max_steps: int = 10_000
) -> DataFrame:
    """Scale a matrix of positive ``seed`` values to the margins of ``observed``, and add the result as ``fitted``.

    ``cells`` must contain every ``source`` and ``target`` pair, and all margins must be nonzero.
    """
    margins = {
        f"{axis}_margin": F.sum("observed").over(Window.partitionBy(axis))
        for axis in reversed(_AXES)
    }
    matrix = cells.withColumns({**margins, "fitted": F.col("seed").cast("double")})
    max_error_expr = F.max(
        F.greatest(*(F.abs(F.col(f"{axis}_correction") - 1) for axis in _AXES))
    )

    relaxation, prev_error = 1.0, math.inf
    for _ in range(0, max_steps, _STEPS_PER_CHECK):
        for axis in _AXES * _STEPS_PER_CHECK:
            matrix = _rescale(matrix, axis, relaxation)
        matrix = checkpoint(matrix)
        error = matrix.agg(max_error_expr).first()[0] or 0
        if error <= tolerance:
            return matrix.select(*cells.columns, "fitted")
        relaxation = _tune_relaxation(
            relaxation, (error / prev_error) ** (1 / _STEPS_PER_CHECK)
        )
        prev_error = error
    raise NotConvergedError(
        f"The margins are still off by {prev_error:.1e} after {max_steps} steps."
    )


def _rescale(matrix: DataFrame, axis: str, relaxation: float) -> DataFrame:
    correction = F.col(f"{axis}_margin") / F.sum("fitted").over(
        Window.partitionBy(axis)
    )
    correction_col = f"{axis}_correction"
    clamped = F.least(
        F.greatest(correction_col, F.lit(1 / _MAX_RELAXED_CORRECTION)),
        F.lit(_MAX_RELAXED_CORRECTION),
    )
    fitted = F.col("fitted") * F.col(correction_col) * clamped ** (relaxation - 1)
    return matrix.withColumn(correction_col, correction).withColumn("fitted", fitted)


def _tune_relaxation(relaxation: float, rate: float) -> float:
    """Estimate Young's optimal relaxation factor from the current factor and its per-step error ratio, ``rate``."""
    if not relaxation - 1 < rate < 1:
        return relaxation
    unrelaxed_rate = (rate + relaxation - 1) ** 2 / (rate * relaxation**2)
    return min(2 / (1 + math.sqrt(max(1 - unrelaxed_rate, 0))), _MAX_RELAXATION)

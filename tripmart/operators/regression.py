"""Ordinary least squares with two predictors, for many groups in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictors whose squared correlation is within this tolerance of 1 are effectively collinear in double precision.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_linear_regression(
    df: DataFrame,
    keys: Sequence[str],
    y_col: str,
    x1_col: str,
    x2_col: str,
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fit ``y_col`` = ``intercept`` + ``first_slope`` * ``x1_col`` + ``second_slope`` * ``x2_col`` per group.

    Also returns ``observations``, ``rmse`` and any ``extra_aggregates``. The fit is null when there is
    no unique solution. It is solved from centred moments, which unlike raw sums of squares remain
    numerically stable over billions of rows.
    """
    var_x1 = F.var_pop(x1_col)
    var_x2 = F.var_pop(x2_col)
    cov_x1_x2 = F.covar_pop(x1_col, x2_col)
    cov_x1_y = F.covar_pop(x1_col, y_col)
    cov_x2_y = F.covar_pop(x2_col, y_col)

    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    predictors_vary = (F.min(x1_col) < F.max(x1_col)) & (F.min(x2_col) < F.max(x2_col))
    safe_determinant = F.when(
        predictors_vary & (determinant > _COLLINEARITY_TOLERANCE * var_x1 * var_x2),
        determinant,
    )

    first_slope = (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / safe_determinant
    second_slope = (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / safe_determinant
    residual_variance = (
        F.var_pop(y_col) - first_slope * cov_x1_y - second_slope * cov_x2_y
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        (
            F.avg(y_col) - first_slope * F.avg(x1_col) - second_slope * F.avg(x2_col)
        ).alias("intercept"),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        F.sqrt(F.when(residual_variance < 0, 0).otherwise(residual_variance)).alias(
            "rmse"
        ),
        *(
            aggregate.alias(name)
            for name, aggregate in (extra_aggregates or {}).items()
        ),
    )

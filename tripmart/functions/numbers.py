"""Arithmetic and aggregate expressions that safely handle nulls, NaNs and zeros."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column

# Monetary amounts within this tolerance are considered equal.
HALF_A_CENT = 0.005


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def added(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def array_sum(array_col: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the change from ``baseline`` as a fraction (-0.9 is a 90% decrease), or null if ``baseline`` is 0."""
    return F.try_divide(value, baseline) - 1


def integer_divide(dividend: ColumnOrName, divisor: Column) -> Column:
    """Divide integers or intervals and discard the remainder, without floating-point error."""
    return F.call_function("div", dividend, divisor)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down (towards negative infinity) to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def ceil_fraction(count: ColumnOrName, fraction: Fraction) -> Column:
    """Compute ceil(fraction * count) with integer arithmetic, so that it stays exact for large counts."""
    return integer_divide(
        as_column(count) * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def log_bucket(value: ColumnOrName, buckets_per_unit: int) -> Column:
    """Return an approximately logarithmic bucket index, non-decreasing across negative and positive values.

    A bucket's relative width is about 1 / ``buckets_per_unit``. The result is null unless the value is finite.
    """
    return F.when(
        is_finite(value),
        F.rint(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_unit).cast("int"),
    )


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Return the sum over the rows that match a condition, or null if none match."""
    return F.sum(F.when(condition, as_column(value)))


def finite_sum(value: ColumnOrName) -> Column:
    """Sum only the finite values, so that NaN does not propagate. Return 0 if there are none."""
    return or_zero(sum_where(value, is_finite(value)))


def avg_where(value: ColumnOrName, condition: Column) -> Column:
    """Return the mean over the rows that match a condition, or null if none match."""
    return F.avg(F.when(condition, as_column(value)))

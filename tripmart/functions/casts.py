"""Safe casts that never raise or wrap around on overflow: invalid values become null.

Values are validated before casting. ``try_cast`` alone would raise and catch an
exception for each invalid value, and would accept strings such as ``nan`` or ``1e3``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from tripmart.functions.times import from_micros

# The only number and timestamp formats accepted when parsing strings.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_MIN_INT, _MAX_INT = -(2**31), 2**31 - 1


def to_int(value: Column, source: DataType) -> Column:
    """Cast to a 32-bit integer, truncating towards zero. NaN, unparseable and out-of-range values become null."""
    if isinstance(source, StringType):
        text = F.trim(value)
        return F.when(
            text.rlike(_NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
        )
    if isinstance(source, NumericType):
        number = value.cast("double")
        return F.when(
            (number > _MIN_INT - 1) & (number < _MAX_INT + 1), value.cast("int")
        )
    return value.try_cast("int")


def to_float(value: Column, source: DataType) -> Column:
    """Cast to the nearest 32-bit float. Unparseable strings become null."""
    if isinstance(source, StringType):
        text = F.trim(value)
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("float"))
    return value.cast("float")


def to_wall_clock(value: Column, source: DataType) -> Column:
    """Cast to ``timestamp_ntz``. Strings that are not a valid date and time become null."""
    if isinstance(source, StringType):
        text = F.trim(value)
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if isinstance(source, TimestampType):
        # Writers without a timezone-naive type store wall-clock time as if it were UTC.
        return from_micros(F.unix_micros(value))
    if isinstance(source, NumericType):
        # Some writers infer a numeric type for an all-null column.
        return F.lit(None).cast("timestamp_ntz")
    return value.cast("timestamp_ntz")


def cast_value(value: Column, source: DataType, target_type: str) -> Column:
    """Cast a value of type ``source`` to ``int``, ``float``, ``timestamp_ntz`` or ``string``."""
    if target_type == "string":
        return value.cast("string")
    return {"int": to_int, "float": to_float, "timestamp_ntz": to_wall_clock}[
        target_type
    ](value, source)


def has_fraction(value: Column, source: DataType) -> Column:
    """Return whether a parseable number has a non-zero fractional part."""
    if isinstance(source, StringType):
        return value.rlike(r"\.0*[1-9]")
    return value % 1 != 0 if isinstance(source, NumericType) else F.lit(False)


def label(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map an integer code to its label, using ``default`` for undefined and null codes."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))

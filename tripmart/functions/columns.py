"""Helpers for column references, multi-column filters and structs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_any_of(
    columns: Sequence[str], combinations: Iterable[Sequence[int | str]]
) -> Column:
    """Return whether ``columns`` match one of the given combinations of integers or simple strings.

    Uses a single set lookup regardless of the number of combinations, and supports partition pruning.
    """
    return F.concat_ws("/", *columns).isin(
        ["/".join(map(str, values)) for values in combinations]
    )


def as_struct(fields: Mapping[str, ColumnOrName]) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(part for name, value in fields.items() for part in (F.lit(name), value))
    )


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Explode each input row into the given rows, which must all have the same column names."""
    return F.inline(F.array(*map(as_struct, rows)))

"""Helpers for comparing Spark results against reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.specs import build_standalone_sql


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(build_standalone_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles get a tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{field.name} is null in other rows"
        if pa.types.is_floating(field.type):
            tol_scale = 1 if field.type == pa.float64() else 0
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9 * tol_scale,
                atol=1e-7 * tol_scale,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

"""Test helpers for inspecting job output on disk and injecting mid-job failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame


class SimulatedJobError(Exception):
    """Raised to simulate a job failing before it completes."""


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject a failure at the first ``owner.name`` call whose arguments satisfy ``when``; assert the block raises it."""
    original = getattr(owner, name)

    def fail_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedJobError
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_match), pytest.raises(
        SimulatedJobError
    ):
        yield


def list_data_files(root: str | Path) -> set[Path]:
    """List Parquet files under ``root``. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return {path.relative_to(root) for path in Path(root).rglob("*.parquet")}


def get_rewritten_partitions(before: set[Path], after: set[Path]) -> set[str]:
    """Return the ``year=.../month=...`` partitions whose files differ between two listings."""
    return {"/".join(path.parts[-3:-1]) for path in before ^ after}


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the query's Parquet scans."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return "\n".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )

"""Declarative data tests: ``not_null``, ``unique`` and ``relationships``, each with a severity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import as_struct
from tripmart.functions.numbers import or_zero, sum_where
from tripmart.operators.combine import union_all
from tripmart.runtime import materialize


class DataTestError(RuntimeError):
    """Raised when a data test with severity ``error`` fails."""


@dataclass(frozen=True)
class Check:
    """A data test on a single column. A ``relationships`` test specifies its ``parent`` as (model, column)."""

    model: str
    test: Literal["not_null", "unique", "relationships"]
    column: str
    severity: Literal["warn", "error"]
    parent: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if (self.test == "relationships") != (self.parent is not None):
            raise ValueError(
                "A relationships test needs a parent, and no other test takes one."
            )

    @property
    def name(self) -> str:
        """The check's identifier, such as ``unique_staging_green_trips_id``."""
        return f"{self.test}_{self.model}_{self.column}"

    @property
    def description(self) -> dict[str, Column]:
        """The literal columns that describe the check in a report."""
        values = {
            "model": self.model,
            "test": self.test,
            "column_name": self.column,
            "severity": self.severity,
        }
        return {name: F.lit(value) for name, value in values.items()}


def run_checks(checks: Sequence[Check], models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status`` (``pass`` or the check's severity)."""
    return build_check_report(checks, count_failures(checks, models))


def count_failures(
    checks: Sequence[Check], models: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``failures`` per check ``name``, grouped by the ``by`` columns.

    ``unique`` counts duplicated values; the other tests count rows. All tests except ``not_null`` ignore nulls.
    Row-level tests share one scan per model, and ``unique`` shuffles little more than a hash of its column.
    """
    row_checks = [check for check in checks if check.test != "unique"]
    batches = [
        [check for check in row_checks if check.model == model] for model in models
    ]
    duplicate_counts = (
        failing_rows(check, models, by)
        .groupBy(*by)
        .agg(F.lit(check.name), F.count("*"))
        .toDF(*by, "name", "failures")
        for check in checks
        if check.test == "unique"
    )
    return union_all(
        [
            *(_count_batch_failures(batch, models, by) for batch in batches if batch),
            *duplicate_counts,
        ]
    )


def build_check_report(checks: Sequence[Check], failure_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_failures` into the report returned by :func:`run_checks`."""
    outcomes = (
        as_struct(
            check.description
            | {"failures": or_zero(sum_where("failures", F.col("name") == check.name))}
        )
        for check in checks
    )
    report = failure_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    )


def failing_rows(
    check: Check, models: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that fail a check or, for ``unique``, the duplicated values with their count in ``copies``."""
    df = models[check.model]
    column = F.col(check.column)
    if check.test == "not_null":
        return df.filter(column.isNull())
    df = df.filter(column.isNotNull())
    if check.test == "unique":
        candidates = _find_duplicate_candidates(df, [*by, check.column])
        return (
            candidates.groupBy(*by, column)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )
    return df.join(
        _parent_values(check, models, "parent"), column == F.col("parent"), "left_anti"
    )


def label_failing_rows(
    checks: Sequence[Check], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the :func:`failing_rows` for several checks on one model, each labelled with its check's description."""
    unique_checks = [check for check in checks if check.test == "unique"]
    failure_dfs = [
        failing_rows(check, models).withColumns(check.description)
        for check in unique_checks
    ]
    if row_checks := [check for check in checks if check not in unique_checks]:
        df, conditions = _build_failure_conditions(row_checks, models)
        labels = F.array_compact(
            F.array(
                *(
                    F.when(conditions[check], as_struct(check.description))
                    for check in row_checks
                )
            )
        )
        failing_df = df.filter(reduce(or_, conditions.values()))
        failure_dfs.insert(
            0, failing_df.select(*models[checks[0].model].columns, F.inline(labels))
        )
    return union_all(failure_dfs, fill_missing=True)


def worst_status(report: DataFrame) -> str:
    """Return the most severe status in a report: ``error``, then ``warn``, then ``pass``."""
    statuses = {row.status for row in report.select("status").collect()}
    return next((status for status in ("error", "warn") if status in statuses), "pass")


def raise_on_error(report: DataFrame) -> None:
    """Raise :class:`DataTestError` if any check has status ``error``. Warnings are ignored."""
    errors = report.filter("status = 'error'").collect()
    if errors:
        messages = (
            f"{row.test} on {row.model}.{row.column_name}: {row.failures} failures"
            for row in errors
        )
        raise DataTestError("; ".join(messages))


def _find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicates on ``columns``, plus rare hash collisions. A hash is far cheaper to shuffle than a long id."""
    key_hash = F.xxhash64(*columns)
    duplicate_hashes = materialize(
        df.groupBy(key_hash.alias("shared_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return (
        df.limit(0)
        if duplicate_hashes.isEmpty()
        else df.join(duplicate_hashes, key_hash == F.col("shared_hash"), "left_semi")
    )


def _count_batch_failures(
    batch: Sequence[Check], models: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    df, conditions = _build_failure_conditions(batch, models)
    counts = (
        as_struct(
            {"name": F.lit(check.name), "failures": F.count_if(conditions[check])}
        )
        for check in batch
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*counts).alias("counts"))
        .select(*by, F.inline("counts"))
    )


def _build_failure_conditions(
    batch: Sequence[Check], models: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[Check, Column]]:
    """Return the model left-joined to its parent keys, and the failure condition for each row-level check."""
    df, conditions = models[batch[0].model], {}
    for index, check in enumerate(batch):
        conditions[check] = F.isnull(check.column)
        if check.test == "relationships":
            parent_col = f"parent_{index}"
            df = df.join(
                _parent_values(check, models, parent_col),
                F.col(check.column) == F.col(parent_col),
                "left",
            )
            conditions[check] = ~conditions[check] & F.isnull(parent_col)
    return df, conditions


def _parent_values(
    check: Check, models: Mapping[str, DataFrame], alias: str
) -> DataFrame:
    model, column = check.parent
    return models[model].select(column).toDF(alias).distinct()

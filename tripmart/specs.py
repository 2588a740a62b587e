"""Reference SQL that defines the expected query results, in the DuckDB dialect.

Each package keeps its statements in its ``sql`` directory. They favour clarity over performance,
and the tests validate the Spark code against them. A statement may reference the source tables
and, by file name, any other statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the raw SQL of every statement, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_sql(name: str) -> str:
    """Build a statement with its dependencies inlined as CTEs, so that it needs only the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(statements()[name])
        if table in statements()
    ]
    return [
        *(
            dep
            for table in dict.fromkeys(direct_deps)
            for dep in _resolve_dependencies(table)
        ),
        name,
    ]

"""Finding the named queries, each a function of a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "models", "audits", "reports", "streaming", "network", "learning")


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"tripmart.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

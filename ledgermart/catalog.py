"""Discover the built-in queries by name and look up their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = ("plans", "quality", "reports", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module by name. Each takes a session and a source."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of the query with default parameters, or None if there is none.

    The statements favor simplicity over scalability. They document the expected result and give
    the tests an independent reference implementation.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )

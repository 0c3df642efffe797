"""Look up named queries and their reference SQL.

A named query is a public function that takes (spark, data_dir) in a package's `queries` module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "affinity",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (import_module(f"cinetally.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none.

    The SQL is stored next to the query in `sql/<name>.sql`, and the tests compare their results.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    views = (resources.files("cinetally.plans") / "sql" / "shared_views.sql").read_text(
        "utf-8"
    )
    return f"{views}SELECT * FROM (\n{statement})"

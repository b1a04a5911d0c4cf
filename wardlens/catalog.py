"""Registry of the built-in queries and their reference SQL.

A query is a function that takes a Spark session and an export folder. Its reference SQL, if any, is in
`sql/NAME.sql` in the same package. The SQL is written for DuckDB, favors simplicity over scalability, and
serves as documentation and as an independent correctness check.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("cleaning", "duplicates", "reports", "plans", "streaming", "learning")


def queries() -> dict[str, Query]:
    """Return all public functions defined in the `queries` modules, keyed by name."""
    modules = [import_module(f"wardlens.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def statement(query: Query) -> str | None:
    """Return the reference SQL for `query` with default arguments, or None if it has none.

    The SQL reads from views named after the raw tables.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return (
        with_clean_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_clean_views(select_sql: str) -> str:
    """Prepend the clean view definitions to a SELECT statement."""
    views_sql = (
        resources.files("wardlens.cleaning") / "sql" / "clean_views.sql"
    ).read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{select_sql.strip()}\n)"

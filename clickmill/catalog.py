"""Registry of queries and their reference SQL.

A query is a function taking `(spark, data_dir)` in the `queries` module of a package listed in `AREAS`. If it has a
DuckDB SQL equivalent, that is stored as `sql/<name>.sql` in the same package, and the tests compare their results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "plans",
    "incremental",
    "quality",
    "monitoring",
    "analytics",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"clickmill.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_query(name, member) and member.__module__ == module.__name__
    }


def equivalent_sql(name: str) -> str | None:
    """Return the reference SQL for `name`, if any. It reads from views named after the data directory's tables."""
    for area in AREAS:
        sql_file = resources.files(f"clickmill.{area}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_includes(sql_file.read_text("utf-8"))
    return None


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the contents of the SQL file of that name."""
    return re.sub(r"\{\{(\w+)}}", lambda match: equivalent_sql(match[1]), sql)


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]

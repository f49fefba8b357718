"""Ready-made queries: each is a function of a session and the place of the input tables.

Queries that write work on a new schema inside the shared folder and never touch their inputs, so
they double as rehearsals of the jobs. Where SQL can state what a query returns, a DuckDB statement
of the same name lies beside it, and the tests hold the two to each other.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """The functions that `module` itself defines for others to use, by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Every query of this package by name."""
    topics = [f"{__name__}.{found.name}" for found in pkgutil.iter_modules(__path__)]
    return {
        name: query
        for topic in topics
        for name, query in get_public_functions(importlib.import_module(topic)).items()
    }


def load_query_sql(query: Query) -> str | None:
    """The DuckDB statement for `query`, if it has one, over views named like the input tables.

    `$name` in a statement stands for the common table expressions in `shared_sql/name.sql`.
    """
    statement = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not statement.is_file():
        return None
    shared = {
        part.name.removesuffix(".sql"): part.read_text(encoding="utf-8").strip()
        for part in (resources.files(__name__) / "shared_sql").iterdir()
    }
    text = statement.read_text(encoding="utf-8")
    while (expanded := Template(text).safe_substitute(shared)) != text:
        text = expanded
    return text

"""Registry for looking up queries and their reference SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from citeweave.functions.text import STOP_WORDS
from citeweave.plans import (
    analysis,
    features,
    ingest,
    network,
    papers,
    unsupervised,
)

QUERY_MODULES = (
    ingest,
    papers,
    features,
    analysis,
    network,
    unsupervised,
)
SQL_DIR = resources.files(__package__) / "sql"


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB SQL for each query that has a SQL definition.

    The SQL reads from views named after the tables. It is a straightforward reference
    implementation and is not optimised for scale.
    """
    return {
        name: sql(name) for name in get_queries() if (SQL_DIR / f"{name}.sql").is_file()
    }


def sql(name: str) -> str:
    """Read a SQL file, recursively expanding each ``${other}`` placeholder to that file's query."""
    if name == "stop_words":
        return (
            "["
            + ", ".join("'" + word.replace("'", "''") + "'" for word in STOP_WORDS)
            + "]"
        )
    template = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql(match[1])})", template)

"""Registry of named queries and their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tickerloom.plans import (
    anomalies,
    comparisons,
    correlations,
    dashboard,
    drawdowns,
    histories,
    learning,
    stablecoins,
    streams,
)

_QUERY_MODULES = (
    dashboard,
    histories,
    drawdowns,
    comparisons,
    correlations,
    stablecoins,
    anomalies,
    learning,
    streams,
)
_SQL_DIR = resources.files(__package__) / "sql"

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def has_sql(name: str) -> bool:
    """Return whether the query has an equivalent SQL file. Only queries with sufficiently exact results have one."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Load a single DuckDB statement that computes the query's result from the input tables.

    Each ``{other}`` placeholder is replaced recursively with the contents of ``other.sql`` as a subquery.
    """
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z][a-z_/]*)\}",
        lambda match: f"(\n{load_equivalent_sql(match[1])})",
        template,
    )

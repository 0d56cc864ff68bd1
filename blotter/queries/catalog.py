"""Discovery of the predefined queries and their equivalent SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules([str(_QUERIES_DIR)]):
        if module_info.ispkg and module_info.name != "shared":
            module = importlib.import_module(f"{__package__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def load_equivalent_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL from the query's directory, or return None if there is none.

    Each ``$name`` placeholder expands to the common table expressions in ``shared/name.sql``.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_ctes = {
        path.stem: path.read_text("utf-8").strip()
        for path in _QUERIES_DIR.glob("shared/*.sql")
    }
    return Template(sql_path.read_text("utf-8")).safe_substitute(shared_ctes)

"""Discover built-in queries by naming convention and load their reference SQL definitions."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lodgebook import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PREFIX = "run_"
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the library's `run_<name>(spark, data_dir)` functions, keyed by query name."""
    queries = {}
    for package in (plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                if name.startswith(_QUERY_PREFIX) and function.__module__ == info.name:
                    queries[name.removeprefix(_QUERY_PREFIX)] = function
    return dict(sorted(queries.items()))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_files()


def get_sql_definition(name: str) -> str:
    """Return a query's reference SQL as a single DuckDB statement over the input tables.

    The SQL is read from `<name>.sql` next to the query's module. Dependencies listed on its `-- uses:` line
    are included as common table expressions.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = _load_sql_files()[cte_name]
        for line in _USES_DIRECTIVE.findall(sql):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

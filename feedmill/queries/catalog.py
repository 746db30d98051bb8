"""Query lookup by name, and the DuckDB reference statements that the tests compare the queries against."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from feedmill.queries import (
    commerce,
    dimensions,
    erasures,
    intake,
    operations,
    predictions,
    stores,
    validation,
)

SQL_FOLDER = Path(__file__).parent / "sql"

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_BINDING_PATTERN = re.compile(r"^-- let (\w+) = (\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            validation,
            dimensions,
            stores,
            erasures,
            operations,
            commerce,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_duckdb_statement(name: str, *extra_dirs: Path) -> str:
    """Build a single statement from ``sql/<name>.sql`` that runs against views of the tables.

    Each SQL file it references, directly or transitively, becomes a common table expression. A comment
    ``-- let a = b`` binds the table name ``a`` to the file ``b``.
    """
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8").strip()
        for directory in (SQL_FOLDER, *extra_dirs)
        for file in directory.rglob("*.sql")
    }
    bindings = dict(_BINDING_PATTERN.findall(sql_by_name[name]))
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for table in _TABLE_NAME_PATTERN.findall(sql):
            definition = sql_by_name.get(bindings.get(table, table))
            if definition and table not in ctes:
                collect_ctes(definition)
                ctes[table] = definition

    collect_ctes(sql_by_name[name])
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{sql_by_name[name]}\n)"
        if ctes
        else sql_by_name[name]
    )

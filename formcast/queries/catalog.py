"""Registry of queries by name, with reference SQL that defines the expected output for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from formcast.queries import (
    cleaning,
    extraction,
    features,
    ingestion,
    live,
    modelling,
    reporting,
    selection,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        extraction,
        ingestion,
        cleaning,
        features,
        selection,
        reporting,
        live,
        modelling,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = resources.files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement over the input tables for validating a query's result.

    Files in `sql/` can reference other files by name; dependencies become common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency not in ctes and has_reference_sql(dependency):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

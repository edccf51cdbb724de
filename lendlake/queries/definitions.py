"""Reference SQL definitions of the queries, in DuckDB's dialect.

The files in `sql/` define each result as simply as possible, ignoring performance and skew.
They document the business rules, and the tests validate the Spark jobs against them. A file can
select from another by name.
"""

import re
from functools import cache
from importlib.resources import files

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Queries that are implemented differently but produce the same result as another definition.
_DEFINITION_ALIASES = {
    "fill_missing_by_type": "cleaned_rows",
    "incremental_transform": "transform_statements_merge",
    "overwrite_table": "dedupe_transactions",
    "run_analysis": "credit_metrics",
    "stage_transactions": "cleaned_rows",
    "stream_credit_metrics": "credit_metrics",
}


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by `name`."""
    dependencies = [
        ref
        for ref in _RELATION_PATTERN.findall(_load_sql_statements()[name])
        if ref in _load_sql_statements()
    ]
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _resolve_dependencies(dep)), name]
        )
    )


def has_definition(name: str) -> bool:
    return name in _DEFINITION_ALIASES or name in _load_sql_statements()


def definition(name: str) -> str:
    """Build a self-contained SQL query over the input tables, with dependencies as CTEs."""
    name = _DEFINITION_ALIASES.get(name, name)
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

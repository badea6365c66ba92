"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the ``sql`` directory of its query's package, and the tests validate the
Spark job against it. A ``{{name}}`` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` over the input tables, with all placeholders expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{get_sql_definition(match[1])})", sql
    )

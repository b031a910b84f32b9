"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each statement is stored in the ``sql`` directory next to its query's code, and the tests compare their results.
A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )

"""DuckDB SQL reference implementations of the queries, which the tests use to compute expected results.

They favour readability over performance. A ``{name}`` placeholder inlines ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``{name}`` placeholder in a statement with its subquery."""
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)


def load_sql(name: str) -> str:
    """Load a SQL file and expand its subqueries. The statement expects views named after the dataset's tables."""
    return expand_subqueries((files(__name__) / f"{name}.sql").read_text())

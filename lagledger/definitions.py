"""Reference SQL definitions of job results.

A ``<job>.sql`` file next to a job's code defines the expected result for the job's default arguments in
straightforward DuckDB SQL. The tests compare each job against its definition. A ``${name}`` placeholder
expands to the query in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``. Estimates and trained models have none."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a SQL definition and expand its placeholders into a single query over the source tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )

"""Load the reference SQL stored alongside the jobs, which independently defines each job's output.

The statements run in DuckDB against the input tables. ``${name}`` is a placeholder for the statement of that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the SQL for ``name``, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)

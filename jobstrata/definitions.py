"""Reference SQL definitions of the job results.

Each ``<name>.sql`` file next to a job defines its expected output in DuckDB SQL, and the tests
compare the two. A file can include another as a subquery with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load a definition and expand its includes into a self-contained SELECT over the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match.group(1))}\n)", sql
    )

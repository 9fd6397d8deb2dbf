"""Reference SQL: what each report returns, stated for DuckDB over the landed tables.

A file of ``sql/`` may begin with the common table expressions of a file of ``sql/shared/``; it
names that file in a comment.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
STARTS_WITH = re.compile(r"^-- starts with: (\w+)\n", re.MULTILINE)


def reference_sql() -> dict[str, str]:
    """The whole statement of every report that has one, by report name."""

    def shared(match: re.Match) -> str:
        return (SQL_DIR / "shared" / f"{match[1]}.sql").read_text()

    return {path.stem: STARTS_WITH.sub(shared, path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}

"""Expected results for each job, written as plain DuckDB SQL over the input tables.

The queries are in the `sql` folder next to each job's module. They are deliberately naive, using range joins,
self-joins and global windows, so that they share no optimizations with the Spark code under test.
`{{name argument}}` expands to `warehouse/sql/shared/<name>.sql` with `$1` replaced by the argument.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "warehouse" / "sql" / "shared"


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each placeholder with its shared SQL fragment."""

    def render_fragment(match: re.Match) -> str:
        fragment = (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"({expand_sql_fragments(fragment.replace('$1', match[2]))})"

    return re.sub(r"\{\{(\w+) ?([^}]*)\}\}", render_fragment, sql)


def load_reference_query(name: str) -> str:
    """Load a `sql/yardsticks` query, which computes exact values for validating an estimate or auxiliary table."""
    [path] = _PACKAGE_DIR.glob(f"*/sql/yardsticks/{name}.sql")
    return expand_sql_fragments(path.read_text(encoding="utf-8"))


def load_expected_queries() -> dict[str, str]:
    """Load a self-contained query for each job whose result can be expressed in SQL."""
    return {
        path.stem: expand_sql_fragments(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }

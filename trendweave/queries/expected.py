"""Expected query results, defined independently as DuckDB reference SQL.

``sql/<query>.sql`` contains a single statement over the input tables. A ``-- uses: a, b`` line makes
the statements in ``sql/a.sql`` and ``sql/b.sql`` available to it as CTEs with those names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def expected_sql(query_name: str) -> str | None:
    """Return self-contained reference SQL for a query, or None if its result is approximate or model-based."""
    if not (_SQL_FOLDER / f"{query_name}.sql").is_file():
        return None
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _load_sql_with_dependencies(query_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _load_sql_with_dependencies(dependency)
    return ctes | {name: sql}

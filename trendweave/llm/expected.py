"""Independent DuckDB reference queries defining the expected results of corpus queries expressible in SQL."""

from __future__ import annotations

from importlib.resources import files


def expected_sql(query_name: str) -> str:
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )

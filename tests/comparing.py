"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import pytest

FREE_TEXT_COLUMNS = {"location", "message", "report"}


def run_sql(sql: str, folder: Path) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df, *columns) -> list[dict]:
    """Collect rows as dictionaries, with timezone-aware timestamps."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df, *columns)), key=_sort_key
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    """Assert that rows and column order match, comparing doubles with a floating-point tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: _sort_key(row.values()))
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                name: _with_tolerance(value) for name, value in expected_row.items()
            }


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(values) -> list:
    floats_last = sorted(values, key=lambda value: isinstance(value, float))
    return [
        (value is not None, type(value).__name__, _orderable(value))
        for value in floats_last
    ]


def _orderable(value):
    return repr(value) if value is None or isinstance(value, list | dict) else value

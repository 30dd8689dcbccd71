"""Helpers for dates, durations and lookback windows, all in UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def get_utc_day(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_array(days: Iterable[date]) -> Column:
    """Build an array of date literals with a single SQL expression, regardless of the number of dates."""
    return F.expr("array(" + ", ".join(f"DATE '{day}'" for day in days) + ")").cast(
        "array<date>"
    )


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def start_of_week(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def floor_hours(timestamp_col: Column | str, hours: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of length ``hours``."""
    window_seconds = hours * 3600
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp_col) / window_seconds) * window_seconds
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def in_date_range(
    timestamp_col: str, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a timestamp falls on a date or in an inclusive date range. Supports Parquet predicate pushdown."""
    end_exclusive = start_of_day((end_date or start_date) + timedelta(days=1))
    return (F.col(timestamp_col) >= start_of_day(start_date)) & (
        F.col(timestamp_col) < end_exclusive
    )


def in_trailing_days(date_col: str, today: date, days: int) -> Column:
    """Check whether a date is ``today`` or within the preceding ``days`` days."""
    return F.col(date_col).between(today - timedelta(days=days), today)


def since_midnight(timestamp_col: str, now: datetime, days_ago: int = 0) -> Column:
    """Check whether a timestamp is between midnight ``days_ago`` days ago and ``now``, inclusive."""
    return F.col(timestamp_col).between(
        start_of_day(get_utc_day(now) - timedelta(days=days_ago)), now
    )


def in_trailing_hours(timestamp_col: str, now: datetime, hours: float) -> Column:
    """Check whether a timestamp is in the window of length ``hours`` ending at ``now``, both ends inclusive."""
    return F.col(timestamp_col).between(
        now.astimezone(UTC) - timedelta(hours=hours), now
    )

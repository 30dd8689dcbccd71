"""Default dates for the predefined queries, fixed so that runs are reproducible."""

from datetime import UTC, date, datetime

NOW = datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC)
FIRST_DAY = date(2023, 12, 1)

"""Quarantine tables that store rejected input and the rejection reason for later review."""

from __future__ import annotations

from trendweave.feeds import Feed
from trendweave.functions.dates import utc_date
from trendweave.tables import Table


def response_quarantine_table(feed: Feed) -> Table:
    return Table(
        f"rejected_{feed.responses.name}",
        {
            "request_seq": "bigint",
            "fetched_at": "timestamp",
            "reason": "string",
            "body": "string",
        },
        key=("request_seq",),
        partition_value=lambda: utc_date("fetched_at"),
    )


def line_quarantine_table(feed: Feed) -> Table:
    return Table(
        f"rejected_{feed.table.name}_lines",
        {"line_id": "bigint", "run_date": "date", "reason": "string", "line": "string"},
        key=("line_id",),
    )


def row_quarantine_table(feed: Feed) -> Table:
    """Return the table for rows removed from snapshots. The digest distinguishes successive rows with the same key."""
    columns = {
        **feed.table.columns,
        "broken_rules": "array<string>",
        "row_digest": "bigint",
    }
    return Table(
        f"rejected_{feed.table.name}_rows", columns, key=(*feed.table.key, "row_digest")
    )


def is_quarantine_table(name: str) -> bool:
    return name.startswith("rejected_")

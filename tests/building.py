"""Builders for small test tables and API responses. All data is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trendweave.feeds import COINS, FEEDS, POSTS, REPOS
from trendweave.tables import (
    LEXICON,
    POST_LABELS,
    PREVIOUS_REPO_SNAPSHOTS,
    QUALITY_LOG,
    STAGED_COIN_LINES,
    TOPIC_KEYWORDS,
)

INPUT_TABLES = (
    *(feed.table for feed in FEEDS),
    *(feed.responses for feed in FEEDS),
    PREVIOUS_REPO_SNAPSHOTS,
    QUALITY_LOG,
    STAGED_COIN_LINES,
    LEXICON,
    TOPIC_KEYWORDS,
    POST_LABELS,
)

WORDS = [
    {"word": "good", "kind": "polarity", "weight": 0.5},
    {"word": "great", "kind": "polarity", "weight": 0.75},
    {"word": "bad", "kind": "polarity", "weight": -0.5},
    {"word": "ok", "kind": "polarity", "weight": 0.0},
    {"word": "very", "kind": "intensifier", "weight": 1.5},
    {"word": "not", "kind": "negation", "weight": -0.5},
    {"word": "isn't", "kind": "negation", "weight": -0.5},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,8)": pa.decimal128(20, 8),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<string>": pa.list_(pa.string()),
}


def jan(day: int) -> date:
    """Return the given day of January 2024, rolling over into other months; day 0 is 2023-12-31."""
    return date(2023, 12, 31) + timedelta(days=day)


def at(day: int, hours: float = 0) -> datetime:
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day, hours=hours)


def create_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    """Create an Arrow table. Omitted values are null, and decimals may be given as plain numbers."""

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if columns[name].startswith("decimal") and value is not None
            else value
        )

    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def create_table_df(spark, table, rows: list[dict]):
    """Create a DataFrame with the schema of a declared table."""
    return spark.createDataFrame(create_arrow_table(table.columns, rows))


def create_df(spark, rows: list[tuple], **columns: str):
    """Create a DataFrame from tuples; keyword arguments map column names to types."""
    return spark.createDataFrame(
        create_arrow_table(
            columns, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    )


def append_input_file(folder: Path, table, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in table.derived
    }
    pq.write_table(
        create_arrow_table(columns, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(folder: Path, **rows_by_table: list[dict]) -> Path:
    """Write every input table. The lexicon defaults to ``WORDS``; all other tables default to empty."""
    pending_rows = {LEXICON.name: WORDS} | rows_by_table
    for table in INPUT_TABLES:
        append_input_file(folder, table, pending_rows.pop(table.name, []))
    assert not pending_rows
    return folder


def post_record(id, **fields) -> dict:
    defaults = {
        "title": "hello",
        "subreddit": "forum",
        "score": 1,
        "num_comments": 0,
        "created_utc": 1_700_000_000,
    }
    return {"id": id, **defaults, **fields}


def repo_record(id, **fields) -> dict:
    counters = dict.fromkeys(
        (
            "stargazers_count",
            "forks_count",
            "watchers_count",
            "size",
            "open_issues_count",
        ),
        1,
    )
    timestamps = dict.fromkeys(("created_at", "updated_at"), "2023-01-01T00:00:00Z")
    return {
        "id": id,
        "name": "tool",
        "full_name": "someone/tool",
        **counters,
        **timestamps,
        **fields,
    }


def coin_record(id, **fields) -> dict:
    metrics = dict.fromkeys(
        ("current_price", "market_cap", "market_cap_rank", "total_volume"), 1
    )
    return {
        "id": id,
        "symbol": "sym",
        "name": "Coin",
        **metrics,
        "last_updated": "2024-01-01T00:00:00Z",
        **fields,
    }


def body(feed, *records) -> str:
    payloads = {
        POSTS: {"data": {"children": [{"data": record} for record in records]}},
        REPOS: {"items": records},
        COINS: records,
    }
    return json.dumps(payloads[feed])


def make_response(
    request_seq: int, fetched_at: datetime, body_text: str | None
) -> dict:
    return {"request_seq": request_seq, "fetched_at": fetched_at, "body": body_text}

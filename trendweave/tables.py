"""Table definitions: schemas, keys, partitioning and upsert behaviour."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.dates import utc_date


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage settings.

    Attributes:
        columns: Ordered mapping of column names to Spark SQL types.
        key: Primary key columns.
        refreshed: Columns overwritten on upsert. All others keep their first value.
        derived: Columns computed by this library, and therefore absent from exported history.
        unparsed: Whether the rows are raw text, which is far more expensive to parse than to read.
        snapshots: Whether the table has one row per ``SNAPSHOT_KEY``, which is never null. Snapshot rows
            track their source records and can be bucketed.
        partition: Name of the date column that the warehouse partitions the table by.
        partition_value: Builds the partition date expression when that date is not one of the columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    refreshed: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    unparsed: bool = False
    snapshots: bool = False
    partition: str = "run_date"
    partition_value: Callable[[], Column] | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def stored_schema(self) -> str:
        """The DDL schema including the partition column."""
        return to_ddl({**self.columns, self.partition: "date"})

    @property
    def exported_schema(self) -> str:
        """The DDL schema excluding the derived columns."""
        return to_ddl(
            {
                name: dtype
                for name, dtype in self.columns.items()
                if name not in self.derived
            }
        )

    def partition_column(self) -> Column:
        return self.partition_value() if self.partition_value else F.col(self.partition)

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def typed_columns(self) -> list[Column]:
        return [F.col(name).cast(dtype) for name, dtype in self.columns.items()]


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the ``keep`` columns from ``df``, followed by the columns of ``table`` cast to their declared types.

    Missing columns get defaults: ``now`` for load timestamps, its UTC date for ``run_date``, false for
    ``ai_related`` and null for everything else.
    """
    now_col = F.lit(now)
    defaults = {
        "run_date": utc_date(now_col),
        "extracted_at": now_col,
        "analysis_timestamp": now_col,
        "check_timestamp": now_col,
        "ai_related": F.lit(False),
    }
    missing_cols = {
        name: defaults.get(name, F.lit(None))
        for name in table.columns
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*keep, *table.typed_columns())


SNAPSHOT_KEY = ("id", "run_date")

POST_SNAPSHOTS = Table(
    "reddit_posts",
    {
        "id": "string",
        "run_date": "date",
        "title": "string",
        "selftext": "string",
        "score": "int",
        "num_comments": "int",
        "created_utc": "timestamp",
        "subreddit": "string",
        "author": "string",
        "url": "string",
        "extracted_at": "timestamp",
        "sentiment_score": "double",
        "ai_related": "boolean",
    },
    key=SNAPSHOT_KEY,
    snapshots=True,
    refreshed=("score", "num_comments", "sentiment_score", "ai_related"),
    derived=("sentiment_score", "ai_related"),
)

REPO_SNAPSHOTS = Table(
    "github_repos",
    {
        "id": "bigint",
        "run_date": "date",
        "name": "string",
        "full_name": "string",
        "description": "string",
        "stars": "int",
        "forks": "int",
        "watchers": "int",
        "language": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "size_kb": "int",
        "open_issues": "int",
        "extracted_at": "timestamp",
        "ai_related": "boolean",
        "topics": "array<string>",
    },
    key=SNAPSHOT_KEY,
    snapshots=True,
    refreshed=(
        "stars",
        "forks",
        "watchers",
        "updated_at",
        "size_kb",
        "open_issues",
        "ai_related",
        "topics",
    ),
    derived=("ai_related",),
)

COIN_SNAPSHOTS = Table(
    "crypto_data",
    {
        "id": "string",
        "run_date": "date",
        "symbol": "string",
        "name": "string",
        "current_price": "decimal(20,8)",
        "market_cap": "bigint",
        "market_cap_rank": "int",
        "volume_24h": "bigint",
        "price_change_24h": "decimal(10,4)",
        "price_change_7d": "decimal(10,4)",
        "last_updated": "timestamp",
        "extracted_at": "timestamp",
        "ai_related": "boolean",
    },
    key=SNAPSHOT_KEY,
    snapshots=True,
    refreshed=(
        "current_price",
        "market_cap",
        "market_cap_rank",
        "volume_24h",
        "price_change_24h",
        "price_change_7d",
        "last_updated",
        "ai_related",
    ),
    derived=("ai_related",),
)

DAILY = Table(
    "correlation_analysis",
    {
        "analysis_date": "date",
        "reddit_ai_posts_count": "bigint",
        "github_ai_repos_count": "bigint",
        "crypto_ai_projects_count": "bigint",
        "reddit_github_correlation": "decimal(5,4)",
        "reddit_crypto_correlation": "decimal(5,4)",
        "github_crypto_correlation": "decimal(5,4)",
        "analysis_timestamp": "timestamp",
        "avg_reddit_sentiment": "double",
        "avg_github_stars": "double",
        "avg_crypto_price_change": "double",
    },
    key=("analysis_date",),
    refreshed=(
        "reddit_ai_posts_count",
        "github_ai_repos_count",
        "crypto_ai_projects_count",
        "reddit_github_correlation",
        "reddit_crypto_correlation",
        "github_crypto_correlation",
        "avg_reddit_sentiment",
        "avg_github_stars",
        "avg_crypto_price_change",
    ),
    partition="analysis_month",
    partition_value=lambda: F.trunc("analysis_date", "month"),
)

QUALITY_LOG = Table(
    "data_quality_metrics",
    {
        "id": "bigint",
        "table_name": "string",
        "metric_name": "string",
        "metric_value": "double",
        "threshold_value": "double",
        "status": "string",
        "check_timestamp": "timestamp",
    },
    key=("id",),
    partition="check_date",
    partition_value=lambda: utc_date("check_timestamp"),
)

WAREHOUSE_TABLES = (POST_SNAPSHOTS, REPO_SNAPSHOTS, COIN_SNAPSHOTS, DAILY, QUALITY_LOG)

# Read-only input tables, loaded from a data directory.
PREVIOUS_REPO_SNAPSHOTS = Table(
    "github_repos_previous", REPO_SNAPSHOTS.columns, derived=("ai_related",)
)
STAGED_COIN_LINES = Table(
    "staged_coin_lines",
    {"line_id": "bigint", "staged_at": "timestamp", "line": "string"},
    unparsed=True,
)
LEXICON = Table(
    "sentiment_lexicon", {"word": "string", "kind": "string", "weight": "double"}
)
TOPIC_KEYWORDS = Table(
    "topic_keywords", {"topic": "string", "feed": "string", "keyword": "string"}
)
POST_LABELS = Table(
    "post_labels", {"id": "string", "relevant": "int", "favorable": "int"}
)

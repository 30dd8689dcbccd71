"""Definitions of the three feeds: response structure, field mappings and relevance keywords."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from trendweave.tables import COIN_SNAPSHOTS, POST_SNAPSHOTS, REPO_SNAPSHOTS, Table

# Schema of a landed response. ``request_seq`` orders a feed's requests; rows that share it are duplicates.
RESPONSE_COLUMNS = {
    "request_seq": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

# Records are ordered by request sequence, then by position within the response.
RECORD_ORDER_COLUMNS = ("request_seq", "pos")

# Substrings that mark a record of each feed as AI-related.
POST_KEYWORDS = (
    "ai",
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "neural network",
    "nlp",
    "computer vision",
    "tensorflow",
    "pytorch",
)
REPO_KEYWORDS = (
    "machine learning",
    "artificial intelligence",
    "deep learning",
    "neural",
    "tensorflow",
    "pytorch",
    "opencv",
    "nlp",
)
COIN_KEYWORDS = (
    "ai",
    "artificial",
    "machine",
    "neural",
    "deep",
    "learning",
    "intelligence",
    "bot",
    "automated",
    "algorithm",
    "compute",
)


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON key to a snapshot column.

    Attributes:
        sent_as: The source JSON key, if it differs from the column name.
        required: Whether a record missing the key invalidates its whole response. Null values are allowed.
        default: The value used when an optional key is missing. An explicit JSON null stays null.
        rounded: Whether fractional values in an integer column are rounded rather than set to null.
        epoch: Whether the source timestamp is in epoch seconds rather than ISO-8601 format.
        alias: A fallback key, used when a record lacks the declared one.
    """

    column: str
    sent_as: str | None = None
    required: bool = True
    default: str | list | None = None
    rounded: bool = False
    epoch: bool = False
    alias: str | None = None

    @property
    def key(self) -> str:
        return self.sent_as or self.column


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of daily snapshots.

    Attributes:
        table: The snapshot table.
        responses: The landing table for raw responses.
        list_path: The JSON path from the response root to the array of records.
        wrapper: The key that holds the record within each array element, if records are nested.
        text_columns: The columns that are searched for keywords and, if ``scored``, scored for sentiment.
        measure: The column whose daily mean over flagged rows is stored as ``mean_column``.
        count_column: The daily table's column for the number of flagged rows.
        last_sighting_only: Whether a load deduplicates to the latest record per entity and day.
    """

    name: str
    table: Table
    responses: Table
    list_path: tuple[str, ...]
    fields: tuple[Field, ...]
    text_columns: tuple[str, ...]
    keywords: tuple[str, ...]
    measure: str
    count_column: str
    mean_column: str
    wrapper: str | None = None
    scored: bool = False
    last_sighting_only: bool = False

    @property
    def json_keys(self) -> list[str]:
        """The distinct JSON keys to read from a record: declared keys first, then aliases."""
        aliases = (field.alias for field in self.fields if field.alias)
        return list(dict.fromkeys([*(field.key for field in self.fields), *aliases]))

    def with_aliases(self, aliases: Mapping[str, str]) -> Feed:
        """Return a copy of the feed with the given aliases for its declared keys."""
        if unknown_keys := aliases.keys() - {field.key for field in self.fields}:
            raise ValueError(
                f"The {self.name} have no key called {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            self,
            fields=tuple(
                replace(field, alias=aliases.get(field.key)) for field in self.fields
            ),
        )


POSTS = Feed(
    name="posts",
    table=POST_SNAPSHOTS,
    responses=Table("post_payloads", RESPONSE_COLUMNS, unparsed=True),
    list_path=("data", "children"),
    wrapper="data",
    fields=(
        Field("id"),
        Field("title"),
        Field("selftext", required=False, default=""),
        Field("score"),
        Field("num_comments"),
        Field("created_utc", epoch=True),
        Field("subreddit"),
        Field("author", required=False, default="[deleted]"),
        Field("url", required=False, default=""),
    ),
    text_columns=("title", "selftext"),
    keywords=POST_KEYWORDS,
    scored=True,
    measure="sentiment_score",
    count_column="reddit_ai_posts_count",
    mean_column="avg_reddit_sentiment",
)

REPOS = Feed(
    name="repos",
    table=REPO_SNAPSHOTS,
    responses=Table("repo_payloads", RESPONSE_COLUMNS, unparsed=True),
    list_path=("items",),
    fields=(
        Field("id"),
        Field("name"),
        Field("full_name"),
        Field("description", required=False, default=""),
        Field("stars", "stargazers_count"),
        Field("forks", "forks_count"),
        Field("watchers", "watchers_count"),
        Field("language", required=False, default=""),
        Field("created_at"),
        Field("updated_at"),
        Field("size_kb", "size"),
        Field("open_issues", "open_issues_count"),
        Field("topics", required=False, default=[]),
    ),
    text_columns=("name", "description"),
    keywords=REPO_KEYWORDS,
    last_sighting_only=True,
    measure="stars",
    count_column="github_ai_repos_count",
    mean_column="avg_github_stars",
)

COINS = Feed(
    name="coins",
    table=COIN_SNAPSHOTS,
    responses=Table("coin_payloads", RESPONSE_COLUMNS, unparsed=True),
    list_path=(),
    fields=(
        Field("id"),
        Field("symbol"),
        Field("name"),
        Field("current_price"),
        Field("market_cap", rounded=True),
        Field("market_cap_rank", rounded=True),
        Field("volume_24h", "total_volume", rounded=True),
        Field("price_change_24h", "price_change_percentage_24h", required=False),
        Field(
            "price_change_7d", "price_change_percentage_7d_in_currency", required=False
        ),
        Field("last_updated"),
    ),
    text_columns=("name", "id"),
    keywords=COIN_KEYWORDS,
    measure="price_change_24h",
    count_column="crypto_ai_projects_count",
    mean_column="avg_crypto_price_change",
)

FEEDS = (POSTS, REPOS, COINS)

# Snapshot DataFrames keyed by feed, used as input to the cross-feed operators.
Snapshots = Mapping[Feed, DataFrame]

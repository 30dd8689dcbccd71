"""Rankings and daily summary metrics.

Rankings cover all input snapshots, so an entity may appear once per day. Nulls sort as the
largest value, as in PostgreSQL, and ties are broken by the snapshot key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS, Snapshots
from trendweave.functions.dates import in_date_range
from trendweave.functions.statistics import mean, round_half_away
from trendweave.operators.relational import union_with_label, top_k_rows
from trendweave.operators.relevance import flagged
from trendweave.tables import SNAPSHOT_KEY

# Display name of each feed in the load check.
SOURCE_NAMES = {POSTS: "Reddit", REPOS: "GitHub", COINS: "Crypto"}

# Health summary metric for each feed: (label, column to average, decimal places).
HEALTH_METRICS = {
    POSTS: ("Reddit AI Activity", "sentiment_score", 3),
    REPOS: ("GitHub AI Repos", "stars", 0),
    COINS: ("Crypto AI Projects", "current_price", 2),
}


def filter_by_extraction_date(df: DataFrame, extraction_date: date) -> DataFrame:
    """Return the rows extracted on the given date, regardless of their snapshot."""
    return df.filter(in_date_range("extracted_at", extraction_date))


def most_engaging_posts(posts_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` AI-related posts by score plus comment count."""
    engagement = F.col("score").cast("bigint") + F.col("num_comments")
    return top_k_rows(
        flagged(posts_df), [engagement.desc_nulls_first(), *SNAPSHOT_KEY], k
    )


def highest_scoring_posts(posts_df: DataFrame, k: int = 10) -> DataFrame:
    return top_k_rows(
        flagged(posts_df), [F.desc_nulls_first("score"), *SNAPSHOT_KEY], k
    )


def most_starred_repos(
    repos_df: DataFrame, k: int = 5, preview_length: int = 60
) -> DataFrame:
    """Return the top ``k`` AI-related repositories by stars, with a ``description_preview``."""
    top_repos_df = top_k_rows(
        flagged(repos_df), [F.desc_nulls_first("stars"), *SNAPSHOT_KEY], k
    )
    return top_repos_df.withColumn(
        "description_preview", F.substring("description", 1, preview_length)
    )


def coins_by_rank(coins_df: DataFrame) -> DataFrame:
    """Sort AI-related coins by market cap rank. Also sorting by the snapshot key avoids skew on common ranks."""
    return flagged(coins_df).orderBy(F.asc_nulls_last("market_cap_rank"), *SNAPSHOT_KEY)


def language_popularity(repos_df: DataFrame) -> DataFrame:
    """Aggregate AI-related snapshot counts and stars by language, most common language first."""
    return (
        flagged(repos_df)
        .filter(F.col("language").isNotNull())
        .groupBy("language")
        .agg(
            F.count("*").alias("repo_count"),
            mean("stars").alias("avg_stars"),
            F.sum("stars").alias("total_stars"),
        )
        .orderBy(F.desc("repo_count"), "language")
    )


def ecosystem_health(snapshots: Snapshots, today: date) -> DataFrame:
    """Return the count and mean metric of today's AI-related rows for each feed, including empty feeds."""
    metrics = {}
    for feed, df in snapshots.items():
        label, column, places = HEALTH_METRICS[feed]
        metrics[label] = flagged(filter_by_extraction_date(df, today)).agg(
            F.count("*").alias("count"),
            round_half_away(F.avg(column), places).cast("double").alias("avg_value"),
        )
    return union_with_label(metrics, "metric")


def source_record_counts(snapshots: Snapshots, today: date) -> DataFrame:
    """Count the rows loaded today for each feed, including empty feeds."""
    counts = {
        SOURCE_NAMES[feed]: filter_by_extraction_date(df, today).agg(
            F.count("*").alias("records")
        )
        for feed, df in snapshots.items()
    }
    return union_with_label(counts, "source")

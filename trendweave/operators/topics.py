"""Daily counts, correlations and trends for topics defined by ``topic``, ``feed`` and ``keyword`` rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS, Snapshots
from trendweave.operators.daily import recent_snapshots
from trendweave.operators.relational import union_with_label, union_all
from trendweave.operators.relevance import match_text
from trendweave.operators.series import (
    DATE_COLUMN,
    LOOKBACK_DAYS,
    correlations_and_trends,
)
from trendweave.operators.substring_join import substring_join

_COUNT_COLUMNS = {POSTS: "post_count", REPOS: "repo_count", COINS: "coin_count"}
_PAIRS = {
    "post_repo_correlation": ("post_count", "repo_count"),
    "post_coin_correlation": ("post_count", "coin_count"),
    "repo_coin_correlation": ("repo_count", "coin_count"),
}
_TRENDS = {
    "post_trend": "post_count",
    "repo_trend": "repo_count",
    "coin_trend": "coin_count",
}


def topic_daily_counts(snapshots: Snapshots, keywords: DataFrame) -> DataFrame:
    """Count each feed's matching rows per topic and date, zero-filling every date present in any feed.

    A row counts once towards a topic if its text contains any keyword for that topic and feed.
    """
    topic_keywords = keywords.select(
        "topic", "feed", F.lower("keyword").alias("keyword")
    )
    texts = {
        feed.name: df.select(
            F.col("id").cast("string"), "run_date", match_text(feed).alias("text")
        )
        for feed, df in snapshots.items()
    }
    matches = substring_join(
        union_with_label(texts, "feed"), topic_keywords, ["feed"]
    ).distinct()
    days = union_all(df.select("run_date") for df in snapshots.values()).distinct()
    date_spine = days.agg(F.collect_list("run_date")).scalar()
    topic_dates = (
        topic_keywords.select("topic")
        .distinct()
        .withColumn("run_date", F.explode(date_spine))
    )
    return (
        union_all([matches, topic_dates])
        .groupBy("topic", F.col("run_date").alias(DATE_COLUMN))
        .agg(
            *(
                F.count_if(F.col("feed") == feed.name).alias(name)
                for feed, name in _COUNT_COLUMNS.items()
            )
        )
    )


def topic_correlations(
    snapshots: Snapshots,
    keywords: DataFrame,
    today: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute correlations and trends of each topic's three daily counts over the lookback window."""
    counts = topic_daily_counts(
        recent_snapshots(snapshots, today, lookback_days), keywords
    )
    return correlations_and_trends(counts, _PAIRS, _TRENDS, by=["topic"])

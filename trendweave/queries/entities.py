"""Entity-level queries for posts, communities, repositories, tags and coins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.functions.dates import get_utc_day
from trendweave.functions.statistics import round_half_away
from trendweave.operators import coins, communities, rankings, repos, tag_graph
from trendweave.operators.relevance import flag
from trendweave.queries.defaults import NOW
from trendweave.sources.dataset import Dataset
from trendweave.tables import SNAPSHOT_KEY

_RANKING_COLUMNS = ("position", *SNAPSHOT_KEY)


def top_posts_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 flagged post snapshots by votes plus comments."""
    dataset = Dataset(spark, data_dir)
    top_df = dataset.scored(rankings.most_engaging_posts(dataset.snapshot(POSTS)))
    return top_df.select(
        *_RANKING_COLUMNS,
        "title",
        "score",
        "num_comments",
        "sentiment_score",
        "subreddit",
        "created_utc",
    )


def trending_posts_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the ten highest-scoring flagged posts loaded today, with their sentiment."""
    dataset = Dataset(spark, data_dir)
    top_df = dataset.scored(
        rankings.highest_scoring_posts(
            dataset.loaded_on(get_utc_day(now)).snapshot(POSTS)
        )
    )
    sentiment = round_half_away("sentiment_score", 3).alias("sentiment")
    return top_df.select(*_RANKING_COLUMNS, "title", "score", sentiment, "subreddit")


def trending_terms(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the terms in the last week's flagged post titles, with their growth in frequency."""
    return communities.trending_terms(
        Dataset(spark, data_dir).snapshot(POSTS), get_utc_day(now)
    )


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors posting on the topic per day, week and month."""
    return communities.author_reach(Dataset(spark, data_dir).snapshot(POSTS))


def community_sentiment_trends(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each community's sentiment and its trend over the last week."""
    return communities.sentiment_trends(
        Dataset(spark, data_dir).snapshot(POSTS, scored=True), get_utc_day(now)
    )


def community_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's post volume, share of engagement and sentiment."""
    dataset = Dataset(spark, data_dir)
    return communities.engagement(
        dataset.scored(dataset.snapshot(POSTS), flagged_only=True)
    )


def community_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten flagged posts per community and week."""
    return communities.weekly_digest(Dataset(spark, data_dir).snapshot(POSTS))


def forecast_community_posts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Forecast each community's daily flagged post count for the next seven days."""
    return communities.forecast_posts(
        Dataset(spark, data_dir).snapshot(POSTS), get_utc_day(now)
    )


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five flagged repository snapshots by star count."""
    top_df = rankings.most_starred_repos(Dataset(spark, data_dir).snapshot(REPOS))
    return top_df.select(
        *_RANKING_COLUMNS, "name", "stars", "language", "description_preview"
    )


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged repository snapshots and stars by programming language."""
    return rankings.language_popularity(Dataset(spark, data_dir).snapshot(REPOS))


def repo_star_growth(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rank flagged repositories by stars gained per day over the last 30 days."""
    return repos.rank_by_star_growth(
        Dataset(spark, data_dir).snapshot(REPOS), get_utc_day(now)
    )


def repo_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of repository name, description and language, with a relevance flag per version."""
    snapshots_df = Dataset(spark, data_dir).read(REPOS.table)
    return flag(
        repos.build_scd2_history(snapshots_df, ("name", "description", "language")),
        REPOS,
    )


def repo_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly tag trends for flagged repositories."""
    return repos.tag_trends(Dataset(spark, data_dir).snapshot(REPOS))


def repo_link_impact(
    spark: SparkSession, data_dir: str, code_host: str = "https://code.example"
) -> DataFrame:
    """Return the stars that repositories gained in the week after posts linked to them."""
    dataset = Dataset(spark, data_dir)
    return repos.link_impact(
        dataset.read(POSTS.table), dataset.read(REPOS.table), code_host
    )


def spread_repo_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every repository by propagating relevance from flagged repositories through shared tags."""
    return tag_graph.propagate_relevance(Dataset(spark, data_dir).snapshot(REPOS))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring repository tags to identify candidates for new topics."""
    return tag_graph.cluster_tags(Dataset(spark, data_dir).read(REPOS.table))


def coins_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged coin snapshots, ordered by market cap rank."""
    ranked_df = rankings.coins_by_rank(Dataset(spark, data_dir).snapshot(COINS))
    return ranked_df.select(
        *SNAPSHOT_KEY,
        "name",
        "symbol",
        "current_price",
        "price_change_24h",
        "market_cap_rank",
    )


def coin_performance(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute each coin's return, volatility and maximum drawdown over the last 30 days."""
    return coins.compute_performance(
        Dataset(spark, data_dir).snapshot(COINS), get_utc_day(now)
    )


def coin_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap-weighted indices for AI-related coins and for all other coins."""
    return coins.compute_market_index(Dataset(spark, data_dir).snapshot(COINS))


def coin_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that mention each coin, with their sentiment and the same-day and next-day price changes."""
    dataset = Dataset(spark, data_dir)
    return coins.count_mentions(
        dataset.snapshot(POSTS, scored=True), dataset.read(COINS.table)
    )

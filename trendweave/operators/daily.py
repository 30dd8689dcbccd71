"""Daily metrics across feeds, with rollups by week and weekday."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS, Feed, Snapshots
from trendweave.functions.dates import (
    date_array,
    in_trailing_days,
    since_midnight,
    utc_date,
    start_of_week,
)
from trendweave.functions.statistics import MIN_POINTS, mean
from trendweave.operators.relational import one_row, union_with_label, union_all
from trendweave.operators.relevance import flagged, if_flagged
from trendweave.operators.series import (
    DATE_COLUMN,
    LOOKBACK_DAYS,
    fit_lagged_regressions,
    trend_slope,
    with_rolling_correlations,
    with_time_axis,
)
from trendweave.tables import DAILY, conform_to_schema

# Maps each correlation column in the daily table to its pair of count columns.
FEED_PAIRS = {
    "reddit_github_correlation": (POSTS.count_column, REPOS.count_column),
    "reddit_crypto_correlation": (POSTS.count_column, COINS.count_column),
    "github_crypto_correlation": (REPOS.count_column, COINS.count_column),
}

# Lookback for the sentiment analyses, in addition to the current day.
SENTIMENT_LOOKBACK_DAYS = 7


def daily_metrics(
    snapshots: Snapshots,
    means: bool = True,
    totals: bool = False,
    days: Collection[date] = (),
) -> DataFrame:
    """Return one row per date present in any feed, with each feed's flagged row count.

    Args:
        means: Include the mean of each feed's measure over its flagged rows, or null if there are no values.
        totals: Include each feed's total row count, flagged or not, as ``<feed>_extracted``.
        days: Dates to include even if no feed has data for them.
    """

    def project_feed(feed: Feed, df: DataFrame) -> DataFrame:
        measure_cols = (
            [if_flagged(feed.measure).alias(feed.mean_column)] if means else []
        )
        return df.select(
            F.col("run_date").alias(DATE_COLUMN),
            F.lit(True).alias(feed.name),
            F.col("ai_related").alias(feed.count_column),
            *measure_cols,
        )

    projections = [project_feed(feed, df) for feed, df in snapshots.items()]
    if days:
        projections.append(
            one_row(
                projections[0].sparkSession,
                F.explode(date_array(days)).alias(DATE_COLUMN),
            )
        )
    return (
        union_all(projections)
        .groupBy(DATE_COLUMN)
        .agg(
            *(
                F.count(feed.name).alias(f"{feed.name}_extracted")
                for feed in snapshots
                if totals
            ),
            *(
                F.count_if(feed.count_column).alias(feed.count_column)
                for feed in snapshots
            ),
            *(
                mean(feed.mean_column).alias(feed.mean_column)
                for feed in snapshots
                if means
            ),
        )
    )


def daily_counts(snapshots: Snapshots) -> DataFrame:
    """Return only the daily flagged counts, which do not require sentiment scores."""
    return daily_metrics(snapshots, means=False)


def with_feed_correlations(daily_df: DataFrame) -> DataFrame:
    """Add rolling 30-day correlations between the feeds' counts as of each date."""
    return with_rolling_correlations(daily_df, FEED_PAIRS)


def build_daily_table(snapshots: Snapshots, now: datetime) -> DataFrame:
    """Build the daily table rows, timestamped with ``now``. Means are null unless the posts are scored."""
    has_measures = all(feed.measure in df.columns for feed, df in snapshots.items())
    return conform_to_schema(
        with_feed_correlations(daily_metrics(snapshots, has_measures)), DAILY, now
    )


def recent_snapshots(
    snapshots: Snapshots, today: date, days: int = LOOKBACK_DAYS
) -> Snapshots:
    """Filter snapshots to the lookback window needed for today's correlations and trends."""
    return {
        feed: df.filter(in_trailing_days("run_date", today, days))
        for feed, df in snapshots.items()
    }


def weekly_trends(daily_df: DataFrame) -> DataFrame:
    """Average the daily counts and post-repository correlation by week, newest week first."""
    return (
        daily_df.groupBy(start_of_week(DATE_COLUMN).alias("week"))
        .agg(
            mean(POSTS.count_column).alias("avg_reddit_posts"),
            mean(REPOS.count_column).alias("avg_github_repos"),
            mean(COINS.count_column).alias("avg_crypto_projects"),
            mean("reddit_github_correlation").alias("avg_reddit_github_corr"),
        )
        .orderBy(F.desc("week"))
    )


def sentiment_by_day(posts: DataFrame) -> DataFrame:
    """Compute the mean sentiment and counts of scored posts per extraction ``date``."""
    # Exclude unscored posts with conditional counts. A filter would make Spark score every post twice.
    has_score = F.col("sentiment_score").isNotNull()
    return (
        posts.filter(F.col("extracted_at").isNotNull())
        .groupBy(utc_date("extracted_at").alias("date"))
        .agg(
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.count_if(has_score).alias("post_count"),
            F.count_if(has_score & F.col("ai_related")).alias("ai_post_count"),
        )
        .filter(F.col("post_count") > 0)
    )


def daily_sentiment(
    posts: DataFrame,
    now: datetime,
    days: int = SENTIMENT_LOOKBACK_DAYS,
    flagged_only: bool = False,
) -> DataFrame:
    """Return ``sentiment_by_day`` for today (up to ``now``) and the preceding ``days`` days, ordered by date."""
    recent_posts = (flagged(posts) if flagged_only else posts).filter(
        since_midnight("extracted_at", now, days)
    )
    return sentiment_by_day(recent_posts).orderBy("date")


def feed_trends(snapshots: Snapshots) -> DataFrame:
    """Compute the slope of each feed's flagged count per calendar day, using only the days it was loaded.

    In the daily table, a day missing from one feed is a 0 for that feed, and a day missing from all
    feeds shortens the time axis. Neither biases these slopes.
    """
    return (
        with_time_axis(_count_flagged_by_day(snapshots), day="run_date", calendar=True)
        .groupBy("feed")
        .agg(
            F.count("*").alias("days"),
            F.avg("flagged").alias("avg_flagged"),
            F.when(F.count("*") >= MIN_POINTS, trend_slope("flagged")).alias(
                "trend_per_day"
            ),
        )
    )


def lagged_correlations(daily_df: DataFrame, max_lag: int = 7) -> DataFrame:
    """Cross-correlate the feeds' counts at lags of up to ``max_lag`` days to identify which feed leads."""
    pairs = {
        f"{left.name}_{right.name}": (left.count_column, right.count_column)
        for left, right in ((POSTS, REPOS), (POSTS, COINS), (REPOS, COINS))
    }
    return fit_lagged_regressions(daily_df, pairs, range(-max_lag, max_lag + 1)).drop(
        "slope"
    )


def sentiment_impact(daily_df: DataFrame, max_lag: int = 1) -> DataFrame:
    """Regress same-day and later repository and coin measures on each day's post sentiment."""
    measures = [
        column
        for feed in (REPOS, COINS)
        for column in (feed.count_column, feed.mean_column)
    ]
    pairs = {measure: (POSTS.mean_column, measure) for measure in measures}
    return fit_lagged_regressions(
        daily_df, pairs, range(max_lag + 1)
    ).withColumnRenamed("pair", "measure")


def weekday_seasonality(snapshots: Snapshots) -> DataFrame:
    """Compute each feed's mean flagged count by weekday (Monday is 1) and its ratio to the feed's overall mean.

    Only days on which the feed was loaded are included.
    """
    feed_window = Window.partitionBy("feed")
    weekday_mean = F.col("flagged") / F.col("days")
    overall_mean = F.sum("flagged").over(feed_window) / F.sum("days").over(feed_window)
    return (
        _count_flagged_by_day(snapshots)
        .groupBy("feed", (F.weekday("run_date") + 1).alias("weekday"))
        .agg(F.count("*").alias("days"), F.sum("flagged").alias("flagged"))
        .select(
            "feed",
            "weekday",
            "days",
            weekday_mean.alias("avg_flagged"),
            F.try_divide(weekday_mean, overall_mean).alias("seasonal_index"),
        )
    )


def _count_flagged_by_day(snapshots: Snapshots) -> DataFrame:
    """Count ``flagged`` rows per ``feed`` and loaded ``run_date``."""
    combined = union_with_label(
        {
            feed.name: df.select("run_date", "ai_related")
            for feed, df in snapshots.items()
        },
        "feed",
    )
    return combined.groupBy("feed", "run_date").agg(
        F.count_if("ai_related").alias("flagged")
    )

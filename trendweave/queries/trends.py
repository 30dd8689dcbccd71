"""Queries over the daily time series: feed trends, cross-feed correlations and the reports built on them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trendweave.feeds import POSTS
from trendweave.functions.dates import get_utc_day
from trendweave.operators import daily, insights, rankings, topics
from trendweave.operators.series import DATE_COLUMN
from trendweave.plans import reporting
from trendweave.queries.defaults import FIRST_DAY, NOW
from trendweave.queries.overlay import build_overlay_warehouse, attach_daily_table
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import TOPIC_KEYWORDS


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily AI-related row counts, mean sentiment, mean stars and mean price change."""
    return daily.daily_metrics(Dataset(spark, data_dir).with_flagged_posts_scored())


def rolling_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between feed counts over a trailing 30-day window for each date."""
    return _daily_counts_with_correlations(spark, data_dir).select(
        DATE_COLUMN, "data_points", *daily.FEED_PAIRS
    )


def correlation_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date's correlations to show when the feeds moved together."""
    return insights.correlation_insights(
        _daily_counts_with_correlations(spark, data_dir)
    )


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily counts and the post-repository correlation by week."""
    return daily.weekly_trends(_daily_counts_with_correlations(spark, data_dir))


def lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between feed counts at leads and lags of up to a week."""
    return daily.lagged_correlations(
        daily.daily_counts(Dataset(spark, data_dir).snapshots())
    )


def sentiment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate post sentiment with same-day and next-day repository activity and coin prices."""
    return daily.sentiment_impact(daily_metrics(spark, data_dir))


def source_trends(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Compute each feed's 30-day growth per calendar day, so that missing days do not distort the trend."""
    return daily.feed_trends(
        daily.recent_snapshots(Dataset(spark, data_dir).snapshots(), get_utc_day(now))
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's day-of-week seasonality to distinguish weekend dips from trends."""
    return daily.weekday_seasonality(Dataset(spark, data_dir).snapshots())


def daily_sentiment(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute mean sentiment and post counts per extraction date for the past week."""
    return daily.daily_sentiment(
        Dataset(spark, data_dir).snapshot(POSTS, scored=True), now
    )


def sentiment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-week sentiment, with its trend and labels, for every date in the history."""
    return insights.sentiment_insights(
        daily.sentiment_by_day(Dataset(spark, data_dir).snapshot(POSTS, scored=True))
    )


def ecosystem_health(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize today's AI-related rows per feed, with their mean sentiment, stars or price."""
    today = get_utc_day(now)
    return rankings.ecosystem_health(
        Dataset(spark, data_dir).loaded_on(today).with_flagged_posts_scored(), today
    )


def source_record_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the rows loaded today for each feed."""
    return rankings.source_record_counts(
        Dataset(spark, data_dir).loaded_on(get_utc_day(now)).as_stored(),
        get_utc_day(now),
    )


def topic_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching posts, repositories and coins per day for each topic in the keyword table."""
    dataset = Dataset(spark, data_dir)
    return topics.topic_daily_counts(dataset.as_stored(), dataset.read(TOPIC_KEYWORDS))


def topic_correlations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute 30-day correlations and trends for each topic in the keyword table."""
    dataset = Dataset(spark, data_dir)
    return topics.topic_correlations(
        dataset.as_stored(), dataset.read(TOPIC_KEYWORDS), get_utc_day(now)
    )


def report_daily(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Publish today's report of counts and correlations and return it with its metrics."""
    return reporting.publish_daily_report(
        _with_recent_days(Dataset(spark, data_dir), now), get_utc_day(now)
    )


def report_correlation(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Publish the report on correlations between posts, repositories and coins and return it with its metrics."""
    return reporting.publish_correlation_report(
        _with_recent_days(Dataset(spark, data_dir), now), get_utc_day(now)
    )


def report_sentiment(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Publish the sentiment report for the past week and return it with its metrics."""
    return reporting.publish_sentiment_report(
        build_overlay_warehouse(Dataset(spark, data_dir), scored=True), get_utc_day(now)
    )


def nightly_analysis_run(
    spark: SparkSession, data_dir: str, now: datetime = NOW, first_day: date = FIRST_DAY
) -> DataFrame:
    """Run both nightly reports for each historical date; return their text and path, or an insufficient-data status."""
    dataset = Dataset(spark, data_dir)
    warehouse = attach_daily_table(
        build_overlay_warehouse(dataset, scored=True), dataset.snapshots, now
    )
    return reporting.run_nightly_analysis(warehouse, first_day, get_utc_day(now))


def _with_recent_days(dataset: Dataset, now: datetime) -> Warehouse:
    recent_snapshots = daily.recent_snapshots(dataset.snapshots(), get_utc_day(now))
    return attach_daily_table(
        Warehouse.scratch(dataset.spark), lambda: recent_snapshots, now
    )


def _daily_counts_with_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.with_feed_correlations(
        daily.daily_counts(Dataset(spark, data_dir).snapshots())
    )

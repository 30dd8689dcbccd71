"""Insight labels and report text for the daily series. These are descriptive and do not imply causation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import COINS, FEEDS, POSTS, REPOS
from trendweave.functions.dates import in_trailing_days
from trendweave.functions.statistics import MIN_POINTS, snap_to_thresholds
from trendweave.functions.text import format_fixed_point
from trendweave.operators.daily import FEED_PAIRS, SENTIMENT_LOOKBACK_DAYS
from trendweave.operators.relational import one_row, union_with_label
from trendweave.operators.series import (
    DATE_COLUMN,
    LOOKBACK_DAYS,
    correlations_and_trends,
    aggregate_trailing_windows,
    trend_slope,
    with_time_axis,
)

# Correlation thresholds for labelling each pair of feeds.
STRONG_POSTS_REPOS_THRESHOLD = 0.5
MODERATE_POSTS_COINS_THRESHOLD = 0.3
MODERATE_REPOS_COINS_THRESHOLD = 0.4

# Sentiment thresholds: the absolute mean for a non-neutral label, the absolute slope for a trend
# label, and the mean above which any positive slope counts as momentum.
SENTIMENT_THRESHOLD = 0.1
TREND_THRESHOLD = 0.01
MOMENTUM_THRESHOLD = 0.2

MIN_SENTIMENT_DAYS = 2

OK, INSUFFICIENT_DATA = "ok", "Insufficient data"

_TREND_PREFIXES = {POSTS: "reddit", REPOS: "github", COINS: "crypto"}
_PAIR_TITLES = dict(
    zip(
        FEED_PAIRS,
        ("posts and repos", "posts and coins", "repos and coins"),
        strict=True,
    )
)


def correlation_labels() -> Column:
    """Return the labels for a row's three correlations in a fixed order, or ``weak`` if none apply."""
    thresholds = (
        STRONG_POSTS_REPOS_THRESHOLD,
        -STRONG_POSTS_REPOS_THRESHOLD,
        MODERATE_POSTS_COINS_THRESHOLD,
        MODERATE_REPOS_COINS_THRESHOLD,
    )
    posts_repos, posts_coins, repos_coins = (
        snap_to_thresholds(F.col(pair), *thresholds) for pair in FEED_PAIRS
    )
    labels = F.array_compact(
        F.array(
            _label_by_threshold(
                posts_repos,
                STRONG_POSTS_REPOS_THRESHOLD,
                "strong_positive",
                "strong_negative",
            ),
            F.when(
                posts_coins > MODERATE_POSTS_COINS_THRESHOLD, "moderate_social_market"
            ),
            F.when(repos_coins > MODERATE_REPOS_COINS_THRESHOLD, "moderate_dev_market"),
        )
    )
    return F.when(F.size(labels) > 0, labels).otherwise(F.lit(["weak"]))


def sentiment_level_label(level: Column) -> Column:
    return _label_by_threshold(
        level, SENTIMENT_THRESHOLD, "positive", "negative"
    ).otherwise("neutral")


def sentiment_trend_label(slope: Column) -> Column:
    """Return ``improving`` or ``declining``, or null if the slope is within the threshold."""
    return _label_by_threshold(slope, TREND_THRESHOLD, "improving", "declining")


def sentiment_labels(level: Column, slope: Column) -> Column:
    """Return the level label, then the trend label if any, then ``momentum`` if sentiment is high and rising."""
    level = snap_to_thresholds(
        level, SENTIMENT_THRESHOLD, -SENTIMENT_THRESHOLD, MOMENTUM_THRESHOLD
    )
    slope = snap_to_thresholds(slope, TREND_THRESHOLD, -TREND_THRESHOLD)
    momentum = F.when((level > MOMENTUM_THRESHOLD) & (slope > 0), "momentum")
    return F.array_compact(
        F.array(sentiment_level_label(level), sentiment_trend_label(slope), momentum)
    )


def correlation_insights(daily_df: DataFrame) -> DataFrame:
    """Return one row per date and correlation label, with the label's 1-based ``position``."""
    labelled_df = daily_df.select(
        DATE_COLUMN, F.posexplode(correlation_labels()).alias("position", "label")
    )
    return labelled_df.withColumn("position", F.col("position") + 1)


def latest_daily_row(daily_df: DataFrame, today: date) -> DataFrame:
    """Return the daily table's latest row for ``today``, if any."""
    return (
        daily_df.filter(F.col(DATE_COLUMN) == today)
        .orderBy(F.desc_nulls_first("analysis_timestamp"))
        .limit(1)
    )


def daily_report(daily_df: DataFrame, today: date) -> DataFrame:
    """Return today's counts, correlations and ``report`` text. The result is empty if today was not loaded."""
    report_text = _lines(
        F.lit(f"AI activity on {today}"),
        *(
            F.format_string(f"AI-related {feed.name}: %d", feed.count_column)
            for feed in FEEDS
        ),
        *_format_correlation_lines(places=2),
        F.when(
            F.coalesce(*FEED_PAIRS).isNotNull(), _format_insights(correlation_labels())
        ),
    )
    count_columns = [feed.count_column for feed in FEEDS]
    return latest_daily_row(daily_df, today).select(
        DATE_COLUMN, *count_columns, *FEED_PAIRS, report_text.alias("report")
    )


def correlation_report(
    daily_df: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row with recent feed count correlations, trends and directions, plus ``insights`` and ``report``.

    With too few dates, ``status`` is "Insufficient data" and all of these columns are null.
    """
    return _correlation_reports(
        daily_df.filter(in_trailing_days(DATE_COLUMN, today, lookback_days)),
        F.lit(today),
    )


def nightly_reports(
    daily_df: DataFrame, sentiment_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build point-in-time correlation and sentiment reports for every ``report_date`` in a range.

    Returns one row per date and ``report_name``, with ``status``, ``data_points``, ``insights`` and
    ``report``. ``sentiment_df`` is the output of ``sentiment_by_day``.
    """
    report_date = F.col("report_date")

    def explode_report_dates(
        series_df: DataFrame, date_column: str, lookback_days: int
    ) -> DataFrame:
        report_dates = F.explode(
            F.sequence(F.col(date_column), F.date_add(date_column, lookback_days))
        )
        return series_df.withColumn("report_date", report_dates).filter(
            report_date.between(start_date, end_date)
        )

    reports = {
        "correlation": _correlation_reports(
            explode_report_dates(daily_df, DATE_COLUMN, LOOKBACK_DAYS),
            report_date,
            ["report_date"],
        ),
        "sentiment": _sentiment_reports(
            explode_report_dates(sentiment_df, "date", SENTIMENT_LOOKBACK_DAYS),
            report_date,
            ["report_date"],
        ),
    }
    report_dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "report_date"
    )
    calendar_df = one_row(daily_df.sparkSession, report_dates).withColumn(
        "report_name", F.explode(F.lit(list(reports)))
    )
    return calendar_df.join(
        union_with_label(reports, "report_name"), calendar_df.columns, "left"
    ).select(
        *calendar_df.columns,
        F.when(F.col("report").isNull(), INSUFFICIENT_DATA)
        .otherwise(OK)
        .alias("status"),
        F.coalesce("data_points", "days", F.lit(0)).alias("data_points"),
        "insights",
        "report",
    )


def _correlation_reports(
    periods_df: DataFrame, end_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    report_text = _lines(
        F.format_string(
            "Correlations and trends up to %s, from %d days",
            end_date.cast("string"),
            "data_points",
        ),
        *_format_correlation_lines(places=3),
        *(
            F.format_string(
                f"AI-related {feed.name}: %s (%s per loaded day)",
                f"{prefix}_direction",
                format_fixed_point(f"{prefix}_trend", 2, signed=True),
            )
            for feed, prefix in _TREND_PREFIXES.items()
        ),
        _format_insights(F.col("insights")),
        F.format_string("Status: %s", "status"),
    )
    has_enough_data = F.col("data_points") >= MIN_POINTS
    trends = {
        f"{prefix}_trend": feed.count_column for feed, prefix in _TREND_PREFIXES.items()
    }
    directions = [
        _direction(f"{prefix}_trend", "Increasing", "Decreasing").alias(
            f"{prefix}_direction"
        )
        for prefix in _TREND_PREFIXES.values()
    ]
    return (
        correlations_and_trends(periods_df, FEED_PAIRS, trends, by)
        .select(
            F.when(has_enough_data, OK).otherwise(INSUFFICIENT_DATA).alias("status"),
            "*",
            *directions,
        )
        .withColumn("insights", F.when(has_enough_data, correlation_labels()))
        .withColumn("report", F.when(has_enough_data, report_text))
    )


def sentiment_insights(
    sentiment_df: DataFrame, lookback_days: int = SENTIMENT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the sentiment report's level, trend and labels as of each date in a series."""
    aggregates = [
        F.count("*").alias("days"),
        F.avg("avg_sentiment").alias("avg_sentiment"),
        trend_slope("avg_sentiment").alias("sentiment_trend"),
    ]
    return (
        aggregate_trailing_windows(
            with_time_axis(sentiment_df, day="date"),
            lookback_days,
            aggregates,
            day="date",
        )
        .filter(F.col("days") >= MIN_SENTIMENT_DAYS)
        .withColumn(
            "insights",
            sentiment_labels(F.col("avg_sentiment"), F.col("sentiment_trend")),
        )
    )


def sentiment_report(sentiment_df: DataFrame, today: date) -> DataFrame:
    """Return the level and trend of a ``daily_sentiment`` series, with ``insights`` and ``report``.

    Days are weighted equally. The result has one row, or none if there are too few days for a trend.
    """
    return _sentiment_reports(sentiment_df, F.lit(today)).filter(
        F.col("days") >= MIN_SENTIMENT_DAYS
    )


def _sentiment_reports(
    periods_df: DataFrame, end_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    report_text = _lines(
        F.format_string(
            "Mood of posts up to %s, from %d days", end_date.cast("string"), "days"
        ),
        F.format_string(
            "Mean sentiment, from -1 to 1: %s", format_fixed_point("avg_sentiment", 3)
        ),
        F.format_string(
            "Trend: %s (%s per loaded day)",
            "direction",
            format_fixed_point("sentiment_trend", 4, signed=True),
        ),
        F.format_string("AI-related posts: %d", "total_ai_posts"),
        F.format_string(
            "Posts per day: %s", format_fixed_point("avg_posts_per_day", 1)
        ),
        _format_insights(F.col("insights")),
    )
    has_enough_data = F.col("days") >= MIN_SENTIMENT_DAYS
    return (
        with_time_axis(periods_df, by, day="date")
        .groupBy(*by)
        .agg(
            F.count("*").alias("days"),
            F.avg("avg_sentiment").alias("avg_sentiment"),
            trend_slope("avg_sentiment").alias("sentiment_trend"),
            _direction(trend_slope("avg_sentiment"), "Improving", "Declining").alias(
                "direction"
            ),
            F.sum("ai_post_count").alias("total_ai_posts"),
            F.avg("post_count").alias("avg_posts_per_day"),
        )
        .withColumn(
            "insights",
            F.when(
                has_enough_data,
                sentiment_labels(F.col("avg_sentiment"), F.col("sentiment_trend")),
            ),
        )
        .withColumn("report", F.when(has_enough_data, report_text))
    )


def _label_by_threshold(
    value: Column, threshold: float, positive_label: str, negative_label: str
) -> Column:
    return F.when(value > threshold, positive_label).when(
        value < -threshold, negative_label
    )


def _direction(
    slope: Column | str, positive_label: str, non_positive_label: str
) -> Column:
    sign = F.signum(slope)
    return F.when(sign > 0, positive_label).when(sign <= 0, non_positive_label)


def _lines(*lines: Column) -> Column:
    return F.concat_ws("\n", *lines)


def _format_correlation_lines(places: int) -> list[Column]:
    return [
        F.format_string(
            f"Correlation of {title}: %s", format_fixed_point(column, places)
        )
        for column, title in _PAIR_TITLES.items()
    ]


def _format_insights(labels: Column) -> Column:
    return F.format_string("Reading: %s", F.array_join(labels, ", "))

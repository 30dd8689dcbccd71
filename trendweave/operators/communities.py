"""Sentiment, engagement, trend and author metrics for forum communities.

Posts can be heavily skewed towards one community. Every operator therefore reduces a community's
rows map-side before grouping by community alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.functions.dates import in_trailing_days, start_of_week
from trendweave.functions.statistics import MIN_POINTS, snap_to_thresholds
from trendweave.functions.text import distinct_matches
from trendweave.operators.daily import SENTIMENT_LOOKBACK_DAYS
from trendweave.operators.insights import (
    MIN_SENTIMENT_DAYS,
    SENTIMENT_THRESHOLD,
    TREND_THRESHOLD,
    sentiment_level_label,
    sentiment_trend_label,
)
from trendweave.operators.relational import (
    earliest_snapshot,
    exact_median,
    last_per_group,
    latest_snapshot,
    top_per_group,
)
from trendweave.operators.relevance import flagged, if_flagged
from trendweave.operators.series import LOOKBACK_DAYS, aggregate_trailing_windows
from trendweave.runtime import checkpoint

DELETED_AUTHOR = "[deleted]"

# 2^14 registers give a standard error of about 0.8%.
_AUTHOR_SKETCH_BITS = 14


def filter_community_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("subreddit").isNotNull())


def sentiment_trends(
    posts: DataFrame, today: date, days: int = SENTIMENT_LOOKBACK_DAYS
) -> DataFrame:
    """Compute the mean daily sentiment of each community's recent flagged posts and its slope per calendar day."""
    daily_stats = (
        filter_community_posts(
            flagged(posts.filter(in_trailing_days("run_date", today, days)))
        )
        .groupBy("subreddit", "run_date")
        .agg(F.count("*").alias("posts"), F.avg("sentiment_score").alias("sentiment"))
    )
    return (
        daily_stats.groupBy("subreddit")
        .agg(
            F.count("*").alias("days"),
            F.sum("posts").alias("post_count"),
            F.avg("sentiment").alias("avg_sentiment"),
            F.regr_slope("sentiment", F.datediff("run_date", F.lit(today))).alias(
                "trend_per_day"
            ),
        )
        .filter(F.col("days") >= MIN_SENTIMENT_DAYS)
        .withColumn(
            "avg_sentiment",
            snap_to_thresholds(
                F.col("avg_sentiment"), SENTIMENT_THRESHOLD, -SENTIMENT_THRESHOLD
            ),
        )
        .withColumn(
            "trend_per_day",
            snap_to_thresholds(
                F.col("trend_per_day"), TREND_THRESHOLD, -TREND_THRESHOLD
            ),
        )
        .withColumn("mood", sentiment_level_label(F.col("avg_sentiment")))
        .withColumn(
            "movement",
            sentiment_trend_label(F.col("trend_per_day")).otherwise("steady"),
        )
    )


def engagement(posts: DataFrame) -> DataFrame:
    """Compute each community's post counts and the engagement, median score and sentiment of its flagged posts.

    Posts are deduplicated to their latest snapshot. All metrics come from one score histogram, which gives
    the exact median without sorting a community's posts.
    """
    votes_and_comments = F.zeroifnull("score").cast("bigint") + F.zeroifnull(
        "num_comments"
    )
    histogram = checkpoint(
        filter_community_posts(latest_snapshot(posts))
        .groupBy("subreddit", if_flagged("score").alias("flagged_score"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if("ai_related").alias("ai_posts"),
            F.sum(if_flagged(votes_and_comments).otherwise(0)).alias("engagement"),
            F.sum(if_flagged("sentiment_score")).alias("sentiment"),
        )
    )
    medians = exact_median(
        histogram.dropna(subset="flagged_score"),
        ["subreddit"],
        "flagged_score",
        "ai_posts",
    )
    total_engagement = histogram.agg(F.sum("engagement")).scalar()
    return (
        histogram.groupBy("subreddit")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("posts", "ai_posts", "engagement", "sentiment")
            )
        )
        .join(medians, "subreddit", "left")
        .select(
            "subreddit",
            F.col("posts").alias("post_count"),
            F.col("ai_posts").alias("ai_post_count"),
            "engagement",
            F.try_divide("engagement", total_engagement).alias("engagement_share"),
            F.col("median").alias("median_score"),
            snap_to_thresholds(F.try_divide("sentiment", "ai_posts")).alias(
                "avg_sentiment"
            ),
        )
    )


def weekly_digest(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` flagged posts per community and week, ranked by their highest score that week."""
    group_cols = ["subreddit", "week"]
    eligible = (
        filter_community_posts(flagged(posts))
        .dropna(subset="score")
        .withColumn("week", start_of_week("run_date"))
    )
    peak_snapshots = last_per_group(
        eligible, [*group_cols, "id"], ["score", "run_date"]
    )
    top_posts = top_per_group(peak_snapshots, group_cols, [F.desc("score"), "id"], k)
    return top_posts.select(*group_cols, "position", "id", "run_date", "title", "score")


def trending_terms(
    posts: DataFrame, today: date, days: int = 7, min_posts: int = 3
) -> DataFrame:
    """Return title terms from recent flagged posts, with their ``lift`` over all earlier flagged posts.

    Posts are deduplicated to their earliest snapshot. Lift compares the shares of posts containing the term,
    with add-one smoothing so that a new term has a finite lift.
    """
    # Every post also emits this sentinel, which no title can produce, so the same pass counts all posts.
    sentinel_term = ""
    first_snapshots = flagged(
        earliest_snapshot(posts.filter(F.col("run_date") <= today))
    )
    terms = F.array_append(distinct_matches("title", "[a-z]{3,}"), sentinel_term)
    is_recent = in_trailing_days("run_date", today, days)
    counts = checkpoint(
        first_snapshots.select("run_date", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if(is_recent).alias("recent_posts"),
            F.count_if(~is_recent).alias("baseline_posts"),
        )
        .filter(F.col("recent_posts") >= min_posts)
    )
    totals = counts.filter(F.col("term") == sentinel_term)
    recent_share, baseline_share = (
        (F.col(column) + 1) / totals.select(F.max(column) + 1).scalar()
        for column in ("recent_posts", "baseline_posts")
    )
    return counts.filter(F.col("term") != sentinel_term).withColumn(
        "lift", recent_share / baseline_share
    )


def author_reach(posts: DataFrame, lookbacks: Sequence[int] = (0, 7, 30)) -> DataFrame:
    """Estimate the number of distinct authors of flagged posts for each date and lookback window.

    One HyperLogLog sketch is built per day and merged across each window, so posts are read only once.
    """
    # Hash the name first, because the sketch would skip an empty string.
    author_hash = F.when(
        F.col("ai_related") & (F.col("author") != DELETED_AUTHOR), F.xxhash64("author")
    )
    daily_sketches = (
        posts.select("run_date", author_hash.alias("author"))
        .groupBy("run_date")
        .agg(
            F.count("author").alias("posts"),
            F.hll_sketch_agg("author", _AUTHOR_SKETCH_BITS).alias("authors"),
        )
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
    )
    agg_exprs = [
        F.sum("posts").alias("post_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
    ]
    reach = aggregate_trailing_windows(
        daily_sketches, F.col("lookback_days"), agg_exprs, ["lookback_days"], "run_date"
    )
    return reach.select("run_date", "lookback_days", "post_rows", "approx_authors")


def forecast_posts(
    posts: DataFrame, today: date, days: int = LOOKBACK_DAYS, horizon: int = 7
) -> DataFrame:
    """Forecast each community's daily flagged post count for ``horizon`` days using a least-squares linear fit.

    A loaded day on which a community has no flagged posts counts as 0. Such days add nothing to the
    community's sums, so they are never materialised; only the calendar-wide sums include them.
    """
    training_posts = posts.filter(in_trailing_days("run_date", today, days)).withColumn(
        "x", F.datediff("run_date", F.lit(today)).cast("bigint")
    )
    x = F.col("x")
    calendar_stats = (
        training_posts.select(x)
        .distinct()
        .agg(
            F.struct(
                F.count(x).alias("n"),
                F.sum(x).alias("sum_x"),
                F.sum(x * x).alias("sum_xx"),
            )
        )
    )
    n, sum_x, sum_xx, sum_y, sum_xy = map(
        F.col, ("n", "sum_x", "sum_xx", "sum_y", "sum_xy")
    )
    slope = F.try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
    prediction = (sum_y - slope * sum_x) / n + slope * F.col("days_ahead")
    return (
        filter_community_posts(flagged(training_posts))
        .groupBy("subreddit")
        .agg(F.count("*").alias("sum_y"), F.sum(x).alias("sum_xy"))
        .withColumn("calendar", calendar_stats.scalar())
        .select("*", "calendar.*")
        .filter(n >= MIN_POINTS)
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "subreddit",
            F.date_add(F.lit(today), "days_ahead").alias("forecast_date"),
            snap_to_thresholds(slope).alias("trend_per_day"),
            F.greatest(snap_to_thresholds(prediction), F.lit(0.0)).alias("forecast"),
        )
    )

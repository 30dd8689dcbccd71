"""Repository growth, change history, and star counts around mentions in posts.

A repository has at most one snapshot per day, so a window partitioned by id is bounded by the number of days.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.dates import in_trailing_days, start_of_week
from trendweave.functions.text import normalise_tags
from trendweave.operators.relational import (
    as_of_join,
    earliest_snapshot,
    join_summary,
    last_per_group,
    with_running_total,
)
from trendweave.operators.relevance import flagged
from trendweave.operators.series import LOOKBACK_DAYS
from trendweave.runtime import checkpoint

# Rate denominators are at most a month of days, so each unit interval has a few hundred distinct rates.
_RATE_BLOCK_WIDTH = 256


def filter_valid_star_counts(repos_df: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null, non-negative star count."""
    return repos_df.filter(F.col("stars") >= 0)


def rank_by_star_growth(
    repos_df: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Rank repositories whose latest snapshot is AI-related by stars gained per day.

    Ties share a rank. Ranks are derived from counts per distinct rate to avoid a global sort.
    """
    latest = F.max_by(F.struct("full_name", "stars", "ai_related"), "run_date")
    growth_df = checkpoint(
        filter_valid_star_counts(
            repos_df.filter(in_trailing_days("run_date", today, lookback_days))
        )
        .groupBy("id")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.min_by("stars", "run_date").cast("bigint").alias("first_stars"),
            latest.alias("latest"),
        )
        .select("*", "latest.*")
        .filter(F.col("ai_related") & (F.col("first_date") < F.col("last_date")))
        .withColumn("stars_gained", F.col("stars") - F.col("first_stars"))
        .withColumn(
            "stars_per_day",
            F.col("stars_gained") / F.datediff("last_date", "first_date"),
        )
        .select(
            "id",
            "full_name",
            "first_date",
            "last_date",
            "stars",
            "stars_gained",
            "stars_per_day",
        )
    )
    rate_counts_df = growth_df.groupBy("stars_per_day").agg(F.count("*").alias("repos"))
    higher_rate_count = F.col("total") - F.col("below") - F.col("repos")
    ranks_df = with_running_total(
        rate_counts_df, [], "stars_per_day", "repos", _RATE_BLOCK_WIDTH
    ).select("stars_per_day", (higher_rate_count + 1).alias("growth_rank"))
    return join_summary(growth_df, ranks_df, ["stars_per_day"]).select(
        *growth_df.columns, "growth_rank"
    )


def build_scd2_history(
    snapshots_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build each entity's SCD Type 2 history, starting a new version whenever a tracked column changes.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    Date gaps do not close a version, and null is distinct from the empty string.
    """
    entity_window = Window.partitionBy("id")
    date_window = entity_window.orderBy("run_date")
    tracked_values = F.struct(*tracked_columns)
    version_starts_df = snapshots_df.select(
        "id",
        "run_date",
        *tracked_columns,
        F.row_number().over(date_window).alias("ordinal"),
        (F.count("*").over(entity_window) + 1).alias("past_last"),
        tracked_values.eqNullSafe(F.lag(tracked_values).over(date_window)).alias(
            "unchanged"
        ),
    ).filter(~F.col("unchanged"))
    return version_starts_df.select(
        "id",
        F.row_number().over(date_window).alias("version"),
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(date_window).alias("valid_to"),
        (
            F.coalesce(F.lead("ordinal").over(date_window), "past_last")
            - F.col("ordinal")
        ).alias("snapshot_count"),
        *tracked_columns,
    )


def tag_trends(repos_df: DataFrame) -> DataFrame:
    """Aggregate AI-related repositories by week and tag from end-of-week snapshots, with the week-over-week change."""
    end_of_week_df = last_per_group(
        repos_df.withColumn("week", start_of_week("run_date")),
        ["id", "week"],
        ["run_date"],
    )
    prior_week_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return (
        flagged(end_of_week_df)
        .select("week", "stars", F.explode(normalise_tags("topics")).alias("tag"))
        .groupBy("week", "tag")
        .agg(F.count("*").alias("repo_count"), F.sum("stars").alias("total_stars"))
        .withColumn(
            "repo_change",
            F.col("repo_count")
            - F.zeroifnull(F.max("repo_count").over(prior_week_window)),
        )
    )


def link_impact(
    posts_df: DataFrame, repos_df: DataFrame, code_host: str, days_after: int = 7
) -> DataFrame:
    """Compare each repository's stars as of the date new posts linked to it with its stars in the following days.

    Links match ``<code_host>/owner/name`` case-insensitively, with any suffix, and are attributed to every
    repository that ever had that name. Posts are pre-aggregated by name and day before the join, so a
    heavily linked repository still adds only one row per day.
    """
    pattern = rf"\A{re.escape(code_host.lower().rstrip('/'))}/([^/?#]+/[^/?#]+)"
    links_df = posts_df.select(
        "id", "run_date", F.regexp_extract(F.lower("url"), pattern, 1).alias("link")
    )
    link_counts_df = (
        earliest_snapshot(links_df)
        .filter(F.col("link") != "")
        .groupBy("link", "run_date")
        .agg(F.count("*").alias("posts"))
    )
    repo_names_df = repos_df.select("id", F.lower("full_name").alias("link")).distinct()
    mentions_df = (
        link_counts_df.join(repo_names_df, "link")
        .groupBy("id", "run_date")
        .agg(F.sum("posts").alias("post_count"))
    )
    periods = {"stars_before": (None, 0), "stars_after": (1, days_after)}
    return as_of_join(
        checkpoint(mentions_df),
        filter_valid_star_counts(repos_df),
        "id",
        "run_date",
        "stars",
        periods,
    ).select(
        F.col("id").alias("repo_id"),
        F.col("run_date").alias("mention_date"),
        "post_count",
        *periods,
        (F.col("stars_after").cast("bigint") - F.col("stars_before")).alias(
            "stars_gained"
        ),
    )

"""Trace quality gate failures to the rows and days that caused them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS, Feed, Snapshots
from trendweave.functions.logic import any_of
from trendweave.operators.relational import union_with_label
from trendweave.quality.checks import FAIL, PASS, Check, RecordCount, with_broken_rules
from trendweave.quality.suites import Suite
from trendweave.tables import SNAPSHOT_KEY, conform_to_schema

# The minimum number of flagged rows per daily snapshot, and the mean comments-per-vote ratio
# at or above which a day of posts is considered implausible.
MIN_FLAGGED_PER_DAY = {POSTS: 2, REPOS: 2, COINS: 0}
MAX_COMMENT_RATIO = 5


def get_table_checks(suites: Iterable[Suite], table: str) -> list[Check]:
    return [check for suite in suites if suite.table == table for check in suite.checks]


def violating_rows(df: DataFrame, checks: Iterable[Check], now: datetime) -> DataFrame:
    """Return each invalid row once for every ``rule`` it violates."""
    checked_df = with_broken_rules(df, checks, now)
    return checked_df.filter("violating").select(
        *df.columns, F.explode("broken_rules").alias("rule")
    )


def list_violations(
    snapshots: Mapping[str, DataFrame], suites: Sequence[Suite], now: datetime
) -> DataFrame:
    """Return the snapshot key and rule name for each row-level violation of a table's suites."""
    violations_by_table = {
        table: violating_rows(df, get_table_checks(suites, table), now).select(
            F.col("id").cast("string"), "run_date", "rule"
        )
        for table, df in snapshots.items()
    }
    return union_with_label(violations_by_table, "table_name")


def find_rows_with_nulls(snapshots_df: DataFrame) -> DataFrame:
    """Return the key and ``null_columns`` of each snapshot row with nulls, to help diagnose null warnings."""
    null_conditions = {
        name: F.isnull(name)
        for name in snapshots_df.columns
        if name not in SNAPSHOT_KEY
    }
    null_columns = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in null_conditions.items()))
    )
    return snapshots_df.filter(any_of(null_conditions.values())).select(
        F.col("id").cast("string"), "run_date", null_columns.alias("null_columns")
    )


def validate_daily_snapshots(
    snapshots: Snapshots, suites: Sequence[Suite], now: datetime
) -> DataFrame:
    """Validate each daily snapshot independently, so an invalid historical row fails only its own day.

    A day fails if it has too few rows, too few flagged rows, any rule violation or, for posts, too many
    comments per vote.
    """
    results_by_table = {
        feed.table.name: _validate_feed_by_day(
            df, feed, get_table_checks(suites, feed.table.name), now
        )
        for feed, df in snapshots.items()
    }
    return union_with_label(results_by_table, "table_name")


def _validate_feed_by_day(
    df: DataFrame, feed: Feed, checks: Sequence[Check], now: datetime
) -> DataFrame:
    min_rows = max(
        (check.minimum for check in checks if isinstance(check, RecordCount)), default=0
    )
    comment_ratio = (
        F.when(F.col("score") > 0, F.col("num_comments") / F.col("score"))
        if feed is POSTS
        else F.lit(None)
    )
    is_failure = (
        (F.col("row_count") < min_rows)
        | (F.col("flagged_count") < MIN_FLAGGED_PER_DAY[feed])
        | (F.col("violating_rows") > 0)
        | (F.col("comment_ratio") >= MAX_COMMENT_RATIO)
    )
    # Derived columns that have not been computed are null, so they do not violate any rule.
    return (
        with_broken_rules(conform_to_schema(df, feed.table, now), checks, now)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("ai_related").alias("flagged_count"),
            F.count_if("violating").alias("violating_rows"),
            F.avg(comment_ratio.cast("double")).alias("comment_ratio"),
        )
        .withColumn("status", F.when(is_failure, FAIL).otherwise(PASS))
    )

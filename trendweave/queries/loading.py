"""Queries that load a warehouse from a dataset's historical snapshots and responses, and report its contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import COINS, FEEDS, POSTS, REPOS, Feed
from trendweave.functions.dates import get_utc_day, in_date_range, start_of_day
from trendweave.operators.relevance import KeywordRules
from trendweave.operators.sentiment import SentimentScorer
from trendweave.plans import load
from trendweave.plans.census import profile_columns, profile_snapshots
from trendweave.plans.daily_run import RUN_LEDGER, run_daily
from trendweave.plans.extract import stage_extracts
from trendweave.plans.rescoring import rescore
from trendweave.queries.defaults import FIRST_DAY, NOW
from trendweave.queries.overlay import (
    build_overlay_warehouse,
    attach_daily_table,
    build_history_warehouse,
)
from trendweave.runtime import run_in_parallel, scratch_folder
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming.replay import deliver
from trendweave.tables import DAILY, LEXICON, PREVIOUS_REPO_SNAPSHOTS, QUALITY_LOG

OWNER_LEADERBOARD_SQL = """
    SELECT substring_index(full_name, '/', 1) AS owner,
           count(DISTINCT id) AS repo_count,
           count(*) AS snapshot_count,
           max(stars) AS max_stars,
           max(run_date) AS last_seen
    FROM github_repos
    WHERE ai_related
      AND run_date BETWEEN :first_day AND :last_day
      AND stars > :min_stars
      AND full_name IS NOT NULL
    GROUP BY owner
"""


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the historical data and profile column completeness for the five warehouse tables."""
    warehouse = Warehouse.scratch(spark)
    load.set_up(warehouse, Dataset(spark, data_dir))
    return profile_columns(warehouse)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed listings and return the resulting post snapshots."""
    return _merged(Dataset(spark, data_dir), POSTS)


def upsert_posts_bucketed(
    spark: SparkSession, data_dir: str, buckets: int = 4
) -> DataFrame:
    """Return the post snapshots after an upsert into a bucketed table, which avoids shuffling existing rows."""
    return _merged(Dataset(spark, data_dir), POSTS, buckets)


def upsert_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed search results and return the resulting repository snapshots."""
    return _merged(Dataset(spark, data_dir), REPOS)


def upsert_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed quotes and return the resulting coin snapshots."""
    return _merged(Dataset(spark, data_dir), COINS)


def upsert_daily(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the daily table after an initial historical load at noon and a refresh following the snapshot upserts."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    load.refresh_daily(warehouse, start_of_day(get_utc_day(now)) + timedelta(hours=12))
    changed_dates = load.load_snapshots(dataset, warehouse)
    load.refresh_daily(warehouse, now, changed_dates)
    return warehouse.read(DAILY)


def daily_etl_run(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the daily ETL, continuing on failed checks, and return the daily table with the quality gate result."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    outcome = run_daily(dataset, warehouse, now, carry_on=True)
    return (
        warehouse.read(DAILY)
        .drop("analysis_timestamp")
        .withColumn("gate_passed", F.lit(outcome.passed))
    )


def daily_run_ledger(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the ledger of two daily runs: one after the six days before today land, and one after the rest."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    landing = Dataset(spark, scratch_folder(spark, "landing"))
    in_prior_six_days = in_date_range(
        "fetched_at",
        get_utc_day(now) - timedelta(days=6),
        get_utc_day(now) - timedelta(days=1),
    )
    for batch_filter in (in_prior_six_days, ~in_prior_six_days):
        run_in_parallel(spark, partial(deliver, dataset, landing, batch_filter), FEEDS)
        run_daily(landing, warehouse, now, carry_on=True)
    return warehouse.read(RUN_LEDGER).drop("run_at")


def rescore_warehouse(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    neutral_words: Sequence[str] = ("new", "open", "small"),
) -> DataFrame:
    """Rescore with whole-word matching and a reduced lexicon, and return the daily table with per-day changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    load.refresh_daily(warehouse, now)
    scorer = SentimentScorer.of(
        dataset.read(LEXICON).filter(~F.col("word").isin(*neutral_words))
    )
    changes_df = rescore(warehouse, KeywordRules(whole_words=True), scorer, now)
    return (
        warehouse.read(DAILY)
        .drop("analysis_timestamp")
        .join(changes_df, "analysis_date")
    )


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshots after a partial load (posts only) followed by a full retry."""
    dataset = Dataset(spark, data_dir)
    initial_warehouse = build_history_warehouse(dataset)
    load.load_snapshots(dataset, initial_warehouse, feeds=[POSTS])

    reopened_warehouse = Warehouse(spark, initial_warehouse.root)
    load.load_snapshots(Dataset(spark, data_dir), reopened_warehouse)
    return profile_snapshots(reopened_warehouse)


def load_staged_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from the staged CSV extracts only and profile its snapshots."""
    staging_dir = scratch_folder(spark, "staging")
    warehouse = Warehouse.scratch(spark)
    stage_extracts(Dataset(spark, data_dir), staging_dir)
    load.load_staged(staging_dir, warehouse)
    return profile_snapshots(warehouse)


def backfill_missed_days(
    spark: SparkSession, data_dir: str, now: datetime = NOW, first_day: date = FIRST_DAY
) -> DataFrame:
    """Backfill each feed's missing days from the landed responses and return the row count for each of those days."""
    dataset = Dataset(spark, data_dir)
    return load.backfill(
        dataset, build_history_warehouse(dataset), first_day, get_utc_day(now)
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    statement: str = OWNER_LEADERBOARD_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run parameterized SQL on the warehouse tables. Defaults to the month-to-date repository owner leaderboard."""
    if parameters is None:
        parameters = {
            "first_day": get_utc_day(now).replace(day=1),
            "last_day": get_utc_day(now),
            "min_stars": 100,
        }
    dataset = Dataset(spark, data_dir)
    warehouse = build_overlay_warehouse(
        dataset, QUALITY_LOG, PREVIOUS_REPO_SNAPSHOTS, scored=True
    )
    return attach_daily_table(
        warehouse, lambda: dataset.snapshots(scored=True), now
    ).sql(statement, parameters)


def _merged(dataset: Dataset, feed: Feed, buckets: int = 0) -> DataFrame:
    warehouse = build_history_warehouse(dataset, [feed], buckets)
    load.load_snapshots(dataset, warehouse, [feed])
    return warehouse.read(feed.table)

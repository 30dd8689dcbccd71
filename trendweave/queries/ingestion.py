"""Queries that validate, flatten, enrich, import and export feed records."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendweave.feeds import COINS, FEEDS, POSTS, REPOS, Feed
from trendweave.operators.relational import union_with_label
from trendweave.operators.relevance import audit_keywords
from trendweave.plans import extract
from trendweave.quality.landing import field_profile, rejection_rates, value_audit
from trendweave.queries.defaults import NOW
from trendweave.runtime import run_in_parallel, scratch_folder
from trendweave.sources import staged_lines
from trendweave.sources.csv_files import read_csv, write_csv
from trendweave.sources.database import Database
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import line_quarantine_table
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import SNAPSHOT_KEY, STAGED_COIN_LINES


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed response and quarantine the rejected ones."""
    landing = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    results = run_in_parallel(
        spark, lambda feed: extract.validate_responses(landing, feed, warehouse), FEEDS
    )
    return union_with_label(
        {feed.name: df for feed, df in zip(FEEDS, results, strict=True)}, "feed"
    )


def ingest_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected responses and accepted records per feed and day, to measure the loss from skipping bad ones."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {
            feed.name: rejection_rates(dataset.read(feed.responses), feed)
            for feed in FEEDS
        },
        "feed",
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload keys and value types per feed and day to detect schema drift."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {
            feed.name: field_profile(dataset.read(feed.responses), feed)
            for feed in FEEDS
        },
        "feed",
    )


def audit_payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed values that are malformed for their column, so that none silently becomes null.

    Also audits a second landing area, in tables named ``<payloads>_drift``, if the dataset has one.
    """
    dataset = Dataset(spark, data_dir)
    tables = {feed.responses: feed for feed in FEEDS}
    drift_tables = {
        replace(table, name=f"{table.name}_drift"): feed
        for table, feed in tables.items()
    }
    tables |= {
        table: feed for table, feed in drift_tables.items() if dataset.has(table)
    }
    return union_with_label(
        {
            table.name: value_audit(dataset.read(table), feed)
            for table, feed in tables.items()
        },
        "table_name",
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed post record as CSV, with its sentiment score and AI relevance flag."""
    return _stage_feed(Dataset(spark, data_dir), POSTS)


def extract_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest landed record per repository and day as CSV, with its AI relevance flag."""
    return _stage_feed(Dataset(spark, data_dir), REPOS)


def extract_coins(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage every landed coin quote as CSV, with typed columns and its AI relevance flag."""
    return _stage_feed(Dataset(spark, data_dir), COINS, strict)


def summarize_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and means for the three staged extracts before loading."""
    staging_dir = scratch_folder(spark, "staging")
    extract.stage_extracts(Dataset(spark, data_dir), staging_dir)
    return extract.summarize_staged(spark, staging_dir)


def load_staged_coins(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Parse staged CSV lines into typed coin rows and quarantine invalid lines."""
    parsed_df = staged_lines.parse_lines(
        Dataset(spark, data_dir).read(STAGED_COIN_LINES), COINS, now
    )
    Warehouse.scratch(spark).insert_missing(
        line_quarantine_table(COINS), staged_lines.rejected_lines(parsed_df)
    )
    return staged_lines.accepted_lines(parsed_df, COINS, now)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post snapshots as CSV and read them back."""
    posts_df = Dataset(spark, data_dir).read(POSTS.table)
    export_dir = scratch_folder(spark, "export")
    write_csv(posts_df, export_dir)
    return read_csv(spark, export_dir, posts_df.schema)


def database_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish all coin snapshots to a database and read back the AI-related ones."""
    database = Database(spark, url) if url else Database.embedded(spark)
    database.publish(Dataset(spark, data_dir).snapshot(COINS), COINS.table.name)
    return database.read(COINS.table).filter("ai_related").drop("ai_related")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each post snapshot from -1 to 1."""
    return (
        Dataset(spark, data_dir)
        .snapshot(POSTS, scored=True)
        .select(*SNAPSHOT_KEY, "sentiment_score")
    )


def flag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each post snapshot has an AI keyword in its title or body."""
    return Dataset(spark, data_dir).snapshot(POSTS).select(*SNAPSHOT_KEY, "ai_related")


def flag_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each repository snapshot has an AI keyword in its name or description."""
    return Dataset(spark, data_dir).snapshot(REPOS).select(*SNAPSHOT_KEY, "ai_related")


def flag_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each coin snapshot has an AI keyword in its name or id."""
    return Dataset(spark, data_dir).snapshot(COINS).select(*SNAPSHOT_KEY, "ai_related")


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and whole-word matches for each keyword to expose false positives."""
    return audit_keywords(Dataset(spark, data_dir).as_stored())


def _stage_feed(landing: Dataset, feed: Feed, strict: bool = False) -> DataFrame:
    staging_dir = scratch_folder(landing.spark, "staging")
    return extract.stage_extract(landing, feed, staging_dir, strict).drop(
        "extracted_at"
    )

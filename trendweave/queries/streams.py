"""Queries that run a streaming job over all landed data and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators.relational import union_with_label
from trendweave.operators.relevance import KeywordRules
from trendweave.plans.load import import_snapshots
from trendweave.queries.defaults import NOW
from trendweave.queries.overlay import build_overlay_warehouse
from trendweave.runtime import scratch_folder
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import store_rules
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming import quality_log, responses
from trendweave.streaming.replay import replay_responses
from trendweave.streaming.runner import await_queries
from trendweave.tables import QUALITY_LOG


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses across several stream restarts and return each snapshot's main metrics."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_snapshots(dataset, warehouse)
    replay_responses(dataset, scratch_folder(spark, "landing"), warehouse)
    metrics_by_table = {
        feed.table.name: warehouse.read(feed.table).select(
            F.col("id").cast("string"),
            "run_date",
            F.col(measure_col).cast("bigint").alias("measure"),
            *feed.table.derived,
        )
        for feed, measure_col in {
            POSTS: "score",
            REPOS: "stars",
            COINS: "market_cap",
        }.items()
    }
    return union_with_label(metrics_by_table, "table_name")


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and means from the response streams only."""
    warehouse = Warehouse.scratch(spark)
    await_queries(responses.start_daily_metrics(Dataset(spark, data_dir), warehouse))
    return warehouse.read(responses.LIVE_DAILY)


def stream_rescored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live daily counts and means in place after switching to whole-word keyword matching."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_queries(responses.start_daily_metrics(dataset, warehouse))
    store_rules(warehouse, dataset.scorer, KeywordRules(whole_words=True))
    await_queries(responses.start_daily_metrics(dataset, warehouse, afresh=True))
    return warehouse.read(responses.LIVE_DAILY)


def stream_community_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per community in six-hour windows."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        responses.start_community_sentiment(Dataset(spark, data_dir), warehouse)
    )
    return warehouse.read(responses.COMMUNITY_SENTIMENT)


def stream_coin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for invalid landed coin quotes, each with the coin's latest stored price."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_overlay_warehouse(dataset)
    await_queries(responses.start_coin_alerts(dataset, warehouse))
    return warehouse.read(responses.COIN_ALERTS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quality log per table in 24-hour windows sliding every six hours, with failure alerts."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        quality_log.start_quality_monitor(
            Dataset(spark, data_dir).stream(QUALITY_LOG), warehouse
        )
    )
    return warehouse.read(quality_log.QUALITY_WINDOWS)


def stream_stale_tables(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report gaps of more than 25 hours in each table's quality checks."""
    return quality_log.report_check_gaps(
        Dataset(spark, data_dir).stream(QUALITY_LOG), Warehouse.scratch(spark), now
    )

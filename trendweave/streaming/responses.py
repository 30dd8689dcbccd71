"""Structured Streaming jobs that process responses from the landing zone.

Responses can arrive any number of days late and must still be counted, so no watermark is used. Each
micro-batch appends its changes to the tables and never rewrites a date partition.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendweave.feeds import COINS, FEEDS, POSTS, RECORD_ORDER_COLUMNS, Feed
from trendweave.functions.dates import floor_hours, utc_date
from trendweave.operators.coins import with_known_price, with_stored_price
from trendweave.operators.communities import filter_community_posts
from trendweave.operators.merge import build_changes
from trendweave.operators.relational import union_with_label
from trendweave.operators.relevance import if_flagged
from trendweave.operators.series import DATE_COLUMN
from trendweave.plans.extract import flatten_and_enrich, extracted
from trendweave.plans.load import refresh_daily
from trendweave.quality.checks import Check
from trendweave.quality.suites import load_suites
from trendweave.quality.violations import get_table_checks, violating_rows
from trendweave.runtime import cached
from trendweave.sources.dataset import Dataset
from trendweave.sources.first_days import FirstSeenIndex
from trendweave.sources.payloads import accepted_records, flatten
from trendweave.sources.rules import apply_warehouse_rules
from trendweave.sources.warehouse import Warehouse, collect_partition_dates
from trendweave.streaming.runner import BatchHandler, start
from trendweave.streaming.totals import RunningTotals
from trendweave.tables import DAILY, Table

COMMUNITY_WINDOW_HOURS = 6

_DAILY_MEASURES = (
    *(feed.count_column for feed in FEEDS),
    *(feed.mean_column for feed in FEEDS),
)

LIVE_DAILY = Table(
    "live_daily_metrics",
    {name: DAILY.columns[name] for name in (*DAILY.key, *_DAILY_MEASURES)},
    key=DAILY.key,
    refreshed=_DAILY_MEASURES,
    partition=DATE_COLUMN,
)

_DAILY_TOTALS = RunningTotals(
    LIVE_DAILY,
    entity=("feed", "id"),
    values=("ai_related", *(feed.measure for feed in FEEDS)),
    counts={
        feed.count_column: f"ai_related AND feed = '{feed.name}'" for feed in FEEDS
    },
    means={feed.mean_column: feed.measure for feed in FEEDS},
)

COMMUNITY_SENTIMENT = Table(
    "community_sentiment",
    {
        "window_start": "timestamp",
        "subreddit": "string",
        "post_count": "bigint",
        "ai_post_count": "bigint",
        "avg_sentiment": "double",
    },
    key=("window_start", "subreddit"),
    refreshed=("post_count", "ai_post_count", "avg_sentiment"),
    partition_value=lambda: utc_date("window_start"),
)

_COMMUNITY_TOTALS = RunningTotals(
    COMMUNITY_SENTIMENT,
    entity=("id",),
    values=("sentiment_score", "ai_related"),
    counts={"post_count": "true", "ai_post_count": "ai_related"},
    means={"avg_sentiment": "sentiment_score"},
)

# Tables that these jobs append change records to.
STREAMED_TABLES = (*(feed.table for feed in FEEDS), LIVE_DAILY, COMMUNITY_SENTIMENT)

COIN_ALERTS = Table(
    "coin_alerts",
    {
        "request_seq": "bigint",
        "pos": "int",
        "rule": "string",
        "id": "string",
        "run_date": "date",
        "current_price": "decimal(20,8)",
        "price_change_24h": "decimal(10,4)",
        "stored_price": "decimal(20,8)",
    },
    key=("request_seq", "pos", "rule"),
)


def start_snapshot_load(
    landing: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    daily_clock: Callable[[], datetime] | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per feed to upsert responses into the snapshot tables.

    Rows track their source records, so the result matches a single batch load of all responses,
    even if they arrive out of order.

    Args:
        daily_clock: If set, each micro-batch also refreshes the daily table, using the timestamp that this
            callable returns. The refresh reads the measures for the dates affected by the batch.
    """
    landing, daily_refresh_lock = (
        apply_warehouse_rules(warehouse, landing, feeds),
        threading.Lock(),
    )

    def make_batch_handler(feed: Feed) -> BatchHandler:
        def load_batch(responses_df: DataFrame, _: int) -> None:
            with extracted(responses_df, feed, landing, warehouse) as batch:
                changes_df = build_changes(
                    batch.records,
                    feed.table,
                    RECORD_ORDER_COLUMNS,
                    feed.last_sighting_only,
                )
                warehouse.add_changes(feed.table, changes_df)
            if daily_clock:
                with daily_refresh_lock:
                    refresh_daily(warehouse, daily_clock(), batch.days)

        return load_batch

    warehouse.create(*(feed.table for feed in feeds))
    return [
        start(
            landing.stream(feed.responses),
            feed.table.name,
            warehouse,
            make_batch_handler(feed),
            every,
        )
        for feed in feeds
    ]


def start_daily_metrics(
    landing: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
    afresh: bool = False,
) -> StreamingQuery:
    """Start a query that updates ``live_daily_metrics`` from the latest record per entity and day.

    A later record replaces an earlier one, so an edit can also clear the ``ai_related`` flag. ``afresh`` forces
    a full refresh, reprocessing all responses with the warehouse's current keywords and lexicon.
    """
    landing = apply_warehouse_rules(warehouse, landing)

    def read_feed_records(feed: Feed) -> DataFrame:
        records_df = landing.keywords.flag(
            accepted_records(flatten(landing.stream(feed.responses), feed)), feed
        )
        records_df = (
            landing.scored(records_df, flagged_only=True) if feed.scored else records_df
        )
        date_col = F.col("run_date").alias(DATE_COLUMN)
        measure_col = if_flagged(feed.measure).alias(feed.measure)
        return records_df.select(
            F.col("id").cast("string"),
            date_col,
            *RECORD_ORDER_COLUMNS,
            "ai_related",
            measure_col,
        )

    all_records_df = union_with_label(
        {feed.name: read_feed_records(feed) for feed in FEEDS}, "feed"
    )
    return _DAILY_TOTALS.start(
        all_records_df, RECORD_ORDER_COLUMNS, warehouse, every, afresh
    )


def start_community_sentiment(
    landing: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
    afresh: bool = False,
) -> StreamingQuery:
    """Start a query that aggregates sentiment by community and six-hour window, using each post's latest record."""
    landing = apply_warehouse_rules(warehouse, landing)
    posts_df = filter_community_posts(
        _enriched_records(landing.stream(POSTS.responses), POSTS, landing)
    )
    windowed_df = posts_df.withColumn(
        "window_start", floor_hours("extracted_at", COMMUNITY_WINDOW_HOURS)
    )
    return _COMMUNITY_TOTALS.start(
        windowed_df, RECORD_ORDER_COLUMNS, warehouse, every, afresh
    )


def start_coin_alerts(
    landing: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
    checks: Iterable[Check] | None = None,
) -> StreamingQuery:
    """Start a query that appends quotes failing the coin quality checks to ``coin_alerts``, with the last stored price.

    Alerts are deduplicated no matter how late a response is redelivered. The job also maintains the
    ``first_priced_coins`` index to skip the price lookup for coins that have never had a price.
    """
    coin_checks = (
        get_table_checks(load_suites(), COINS.table.name)
        if checks is None
        else list(checks)
    )
    first_price_index = FirstSeenIndex(
        warehouse, "first_priced_coins", COINS.table, with_known_price
    )

    def write_alerts(responses_df: DataFrame, _: int) -> None:
        violations_df = violating_rows(
            _enriched_records(responses_df, COINS, landing),
            coin_checks,
            datetime.now(UTC),
        )
        columns = [
            name for name in COIN_ALERTS.columns if name in violations_df.columns
        ]
        with cached(violations_df.select(*columns).distinct()) as alerts_df:
            if alert_dates := collect_partition_dates(alerts_df, COIN_ALERTS):
                stored_dates = warehouse.partitions(COINS.table)
                read_partitions = partial(warehouse.read, COINS.table)
                priced_df = with_stored_price(
                    alerts_df,
                    stored_dates,
                    read_partitions,
                    first_price_index.seen_before,
                )
                warehouse.insert_missing(COIN_ALERTS, priced_df, alert_dates)

    warehouse.create(COIN_ALERTS)
    return start(
        landing.stream(COINS.responses),
        COIN_ALERTS.name,
        warehouse,
        write_alerts,
        every,
    )


def _enriched_records(
    responses_df: DataFrame, feed: Feed, landing: Dataset
) -> DataFrame:
    return accepted_records(flatten_and_enrich(responses_df, feed, landing))

"""Reprocess responses that were rejected because a provider renamed a key."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, RECORD_ORDER_COLUMNS, Feed
from trendweave.operators.relational import union_with_label
from trendweave.plans.extract import flatten_and_enrich
from trendweave.plans.load import refresh_daily
from trendweave.runtime import cached, checkpoint, run_in_parallel
from trendweave.sources.dataset import Dataset
from trendweave.sources.payloads import ACCEPTED, MISSING_KEY, accepted_records
from trendweave.sources.quarantine import response_quarantine_table
from trendweave.sources.rules import apply_warehouse_rules
from trendweave.sources.warehouse import Warehouse, collect_partition_dates

logger = logging.getLogger(__name__)


def retry_rejected(
    warehouse: Warehouse, aliases: Mapping[str, Mapping[str, str]], now: datetime
) -> DataFrame:
    """Reparse quarantined responses and upsert those that are now valid, as if they had been in the original load.

    Responses are removed from quarantine only after the snapshots and the daily table are updated, so an
    interrupted run is safe to retry. Returns the ``recovered`` count by ``feed`` and ``run_date``.

    Args:
        aliases: The alias of each renamed key, by feed, e.g. ``{"posts": {"subreddit": "community"}}``.
            Aliases are case-sensitive and apply only to records that lack the declared key.
    """
    if unknown_feeds := aliases.keys() - {feed.name for feed in FEEDS}:
        raise ValueError(f"There is no feed called {', '.join(sorted(unknown_feeds))}")
    feeds = [feed.with_aliases(aliases.get(feed.name, {})) for feed in FEEDS]
    spark = warehouse.spark
    rules = apply_warehouse_rules(warehouse, Dataset(warehouse.spark, warehouse.root))

    def reprocess_feed(feed: Feed) -> tuple[DataFrame, set[date]]:
        rejected_df = warehouse.read(response_quarantine_table(feed)).filter(
            F.col("reason") == MISSING_KEY
        )
        with cached(flatten_and_enrich(rejected_df, feed, rules)) as parsed_df:
            responses_df = checkpoint(
                parsed_df.filter(F.col("status") == ACCEPTED)
                .select("request_seq", "run_date")
                .distinct()
            )
            partition_dates = collect_partition_dates(responses_df, feed.table)
            warehouse.upsert(
                feed.table,
                accepted_records(parsed_df),
                RECORD_ORDER_COLUMNS,
                feed.last_sighting_only,
                partition_dates,
            )
        return responses_df, partition_dates

    def remove_from_quarantine(feed: Feed) -> None:
        (responses_df, partition_dates), quarantine_table = recovered_by_feed[
            feed
        ], response_quarantine_table(feed)
        warehouse.rewrite(
            quarantine_table,
            partition_dates,
            lambda df: df.join(responses_df, "request_seq", "left_anti"),
        )
        logger.info(
            "Recovered %s responses of %d days", feed.name, len(partition_dates)
        )

    recovered_by_feed = dict(
        zip(feeds, run_in_parallel(spark, reprocess_feed, feeds), strict=True)
    )
    refresh_daily(
        warehouse, now, set().union(*(dates for _, dates in recovered_by_feed.values()))
    )
    run_in_parallel(spark, remove_from_quarantine, feeds)
    recovered_df = union_with_label(
        {feed.name: df for feed, (df, _) in recovered_by_feed.items()}, "feed"
    )
    return recovered_df.groupBy("feed", "run_date").agg(F.count("*").alias("recovered"))

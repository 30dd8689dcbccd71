"""Replay archived responses through the streaming load, one date range at a time."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, Feed
from trendweave.functions.dates import in_date_range, utc_date
from trendweave.runtime import run_in_parallel
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import apply_warehouse_rules
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming.responses import start_snapshot_load
from trendweave.streaming.runner import await_queries


def replay_responses(
    archive: Dataset, landing_folder: str, warehouse: Warehouse, num_batches: int = 3
) -> None:
    """Deliver every archived response to a landing folder, in parts, and load each part as it arrives.

    The newest days come first, so that the warehouse is current early. The load stops after each
    delivery and resumes from its checkpoint, and the tables are compacted at the end.
    """
    archive, landing = apply_warehouse_rules(warehouse, archive), Dataset(
        archive.spark, landing_folder
    )

    def replay_feed(feed: Feed) -> None:
        for start_date, end_date in reversed(
            _split_date_range(archive.read(feed.responses), num_batches)
        ):
            deliver(
                archive,
                landing,
                in_date_range("fetched_at", start_date, end_date),
                feed,
            )
            await_queries(*start_snapshot_load(landing, warehouse, feeds=[feed]))
        warehouse.compact(feed.table)

    run_in_parallel(warehouse.spark, replay_feed, FEEDS)


def deliver(archive: Dataset, landing: Dataset, which: Column, feed: Feed) -> None:
    """Append a feed's archived responses that match the ``which`` predicate to the landing dataset."""
    archive.read(feed.responses).filter(which).write.mode("append").parquet(
        landing.path(feed.responses)
    )


def _split_date_range(
    responses_df: DataFrame, max_ranges: int
) -> list[tuple[date, date]]:
    """Return up to ``max_ranges`` inclusive (start, end) date ranges that together cover all responses."""
    fetch_dates = responses_df.agg(
        F.sort_array(F.collect_set(utc_date("fetched_at")))
    ).first()[0]
    chunk_size = max(1, math.ceil(len(fetch_dates) / max_ranges))
    return [
        (fetch_dates[start], fetch_dates[start : start + chunk_size][-1])
        for start in range(0, len(fetch_dates), chunk_size)
    ]

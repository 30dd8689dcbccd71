"""Build a warehouse from a dataset: as an overlay for read-only jobs, or as an imported copy for jobs that write."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from trendweave.feeds import FEEDS, Feed, Snapshots
from trendweave.operators.daily import build_daily_table
from trendweave.plans.load import import_snapshots
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, Table


def build_overlay_warehouse(
    dataset: Dataset, *extra_tables: Table, scored: bool = False
) -> Warehouse:
    """Create a scratch warehouse for logs and reports, with the dataset's snapshots and ``extra_tables`` attached.

    Args:
        scored: Whether to add sentiment scores to posts. If False, the lexicon is not required.
    """
    readers = {feed.table: partial(dataset.snapshot, feed, scored) for feed in FEEDS}
    readers |= {table: partial(dataset.read, table) for table in extra_tables}
    warehouse = Warehouse.scratch(dataset.spark)
    for table, read_table in readers.items():
        if dataset.has(table):
            warehouse.attach(table.name, read_table)
    return warehouse


def attach_daily_table(
    warehouse: Warehouse, read_snapshots: Callable[[], Snapshots], now: datetime
) -> Warehouse:
    """Attach the daily table as a view that is computed from the snapshots on each read."""
    warehouse.attach(DAILY.name, lambda: build_daily_table(read_snapshots(), now))
    return warehouse


def build_history_warehouse(
    dataset: Dataset, feeds: Sequence[Feed] = FEEDS, buckets: int = 0
) -> Warehouse:
    """Create a scratch warehouse and import the dataset's snapshots with relevance flags and sentiment scores."""
    warehouse = Warehouse.scratch(dataset.spark, buckets)
    import_snapshots(dataset, warehouse, feeds)
    return warehouse

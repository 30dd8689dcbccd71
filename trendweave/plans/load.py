"""Warehouse loading: setup, daily merges, backfills and the daily table refresh.

Every step is idempotent, so an interrupted load can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, RECORD_ORDER_COLUMNS, Feed, Snapshots
from trendweave.functions.dates import date_array, date_range, in_date_range, utc_date
from trendweave.operators.daily import daily_metrics, with_feed_correlations
from trendweave.operators.relational import one_row, union_with_label, union_all
from trendweave.operators.series import DATE_COLUMN
from trendweave.plans.extract import Extraction, extracted, read_extract
from trendweave.runtime import cached, checkpoint, run_in_parallel
from trendweave.sources.database import Database
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import apply_warehouse_rules
from trendweave.sources.warehouse import MergeCounts, Warehouse, collect_partition_dates
from trendweave.tables import (
    DAILY,
    LEXICON,
    QUALITY_LOG,
    WAREHOUSE_TABLES,
    conform_to_schema,
)


def set_up(warehouse: Warehouse, history: Dataset | None = None) -> None:
    """Create the five tables if missing, and import any snapshots, quality log and lexicon from ``history``."""
    warehouse.create(*WAREHOUSE_TABLES)
    if history is None:
        return
    if history.has(LEXICON):
        history = apply_warehouse_rules(warehouse, history)
    import_snapshots(
        history, warehouse, [feed for feed in FEEDS if history.has(feed.table)]
    )
    if history.has(QUALITY_LOG):
        warehouse.insert_missing(QUALITY_LOG, history.read(QUALITY_LOG))


def import_snapshots(
    history: Dataset, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Flag and score exported snapshots, and insert the rows whose keys are not yet in the warehouse."""
    history = apply_warehouse_rules(warehouse, history, feeds)

    def import_feed(feed: Feed) -> None:
        warehouse.insert_missing(feed.table, history.snapshot(feed, scored=True))

    run_in_parallel(warehouse.spark, import_feed, feeds)


def import_database(database: Database, warehouse: Warehouse, now: datetime) -> None:
    """Migrate the five tables from a relational warehouse, preserving its flags and scores.

    The daily table keeps its timestamps, but its metrics are recomputed from the snapshots.
    """
    for table in WAREHOUSE_TABLES:
        warehouse.insert_missing(
            table, conform_to_schema(database.read(table), table, now)
        )
    refresh_daily(warehouse, now)


def read_snapshots(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> Snapshots:
    return {feed: warehouse.read(feed.table, days) for feed in FEEDS}


def merge_extraction(
    batch: Extraction,
    feed: Feed,
    warehouse: Warehouse,
    on_counts: Callable[[MergeCounts], None] = lambda counts: None,
) -> None:
    """Upsert records into the feed's snapshot table by fetch date; see ``Warehouse.upsert``.

    Rows track their source records, so a late-arriving response gives the same result as an in-order load.
    """
    warehouse.upsert(
        feed.table,
        batch.records,
        RECORD_ORDER_COLUMNS,
        feed.last_sighting_only,
        batch.days,
        on_counts,
    )


def load_responses(
    responses: DataFrame, feed: Feed, landing: Dataset, warehouse: Warehouse
) -> frozenset[date]:
    """Extract and merge the given responses, and return the affected days."""
    with extracted(responses, feed, landing, warehouse) as batch:
        merge_extraction(batch, feed, warehouse)
    return batch.days


def load_snapshots(
    landing: Dataset, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> set[date]:
    """Load the feeds in parallel from all landed responses, including those already loaded."""
    landing = apply_warehouse_rules(warehouse, landing, feeds)

    def load_feed(feed: Feed) -> frozenset[date]:
        return load_responses(landing.read(feed.responses), feed, landing, warehouse)

    return set().union(*run_in_parallel(warehouse.spark, load_feed, feeds))


def load_staged(staging_dir: str, warehouse: Warehouse) -> set[date]:
    """Merge extracts that were staged for inspection, with the same result as a direct load."""

    def load_feed(feed: Feed) -> set[date]:
        with cached(read_extract(warehouse.spark, feed, staging_dir)) as records:
            order_columns = [
                column for column in RECORD_ORDER_COLUMNS if column in records.columns
            ]
            days = collect_partition_dates(records, feed.table)
            warehouse.upsert(
                feed.table, records, order_columns, feed.last_sighting_only, days
            )
        return days

    return set().union(*run_in_parallel(warehouse.spark, load_feed, FEEDS))


def refresh_daily(
    warehouse: Warehouse, now: datetime, changed: Collection[date] | None = None
) -> None:
    """Refresh the daily table from the snapshots, preserving each date's original creation timestamp.

    If ``changed`` is given, only those days and days missing from the table are recomputed, so the cost
    does not grow with the history. Correlations are recomputed from the daily table itself. A day whose
    snapshot rows have all been deleted is kept with zero counts.
    """
    warehouse.create(DAILY)
    existing = warehouse.read(DAILY)
    refresh_days = set().union(*(warehouse.partitions(feed.table) for feed in FEEDS))
    if changed is not None and warehouse.parts(DAILY):
        refresh_days -= set(
            existing.agg(F.collect_set(DATE_COLUMN)).first()[0]
        ).difference(changed)
    recomputed = daily_metrics(
        read_snapshots(warehouse, refresh_days), days=refresh_days
    )
    unchanged = existing.filter(
        ~F.array_contains(date_array(refresh_days), F.col(DATE_COLUMN))
    ).select(*recomputed.columns)
    series = with_feed_correlations(recomputed.unionByName(unchanged))
    warehouse.upsert(DAILY, checkpoint(conform_to_schema(series, DAILY, now)))


def backfill(
    landing: Dataset, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Load each feed's missing partitions in an inclusive date range, leaving existing partitions unchanged.

    Returns one row per table and missing day, with its status (``filled`` or ``still_missing``) and row counts.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    landing = apply_warehouse_rules(warehouse, landing)

    def backfill_feed(feed: Feed) -> DataFrame:
        warehouse.create(feed.table)
        missing_days = sorted(
            set(date_range(start_date, end_date)) - warehouse.partitions(feed.table)
        )
        date_filter = in_date_range("fetched_at", start_date, end_date) & utc_date(
            "fetched_at"
        ).isin(missing_days)
        load_responses(
            landing.read(feed.responses).filter(date_filter), feed, landing, warehouse
        )
        return _count_rows_by_day(
            warehouse.read(feed.table, missing_days), missing_days
        )

    results = run_in_parallel(warehouse.spark, backfill_feed, FEEDS)
    return union_with_label(
        {feed.table.name: df for feed, df in zip(FEEDS, results, strict=True)},
        "table_name",
    )


def _count_rows_by_day(snapshots: DataFrame, days: list[date]) -> DataFrame:
    date_spine = one_row(
        snapshots.sparkSession,
        F.explode(F.lit(days).cast("array<date>")).alias("run_date"),
    )
    row_count = F.count("id")
    return (
        union_all([snapshots.select("run_date", "id", "ai_related"), date_spine])
        .groupBy("run_date")
        .agg(
            F.when(row_count > 0, "filled").otherwise("still_missing").alias("status"),
            row_count.alias("rows_loaded"),
            F.count_if("ai_related").alias("flagged_loaded"),
        )
    )

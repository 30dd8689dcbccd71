"""Streaming jobs that monitor the data quality log.

Both are windowed aggregations whose state is a few rows per table per day, regardless of how many
checks are logged. Late data is never dropped.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendweave.functions.dates import get_utc_day, hours_between, utc_date
from trendweave.operators.merge import merge
from trendweave.quality.checks import MAX_AGE_HOURS
from trendweave.quality.monitors import (
    MAX_FAILED_CHECKS,
    MONITOR_EVERY_HOURS,
    MONITOR_LOOKBACK_HOURS,
    check_summary_aggregates,
)
from trendweave.runtime import cached
from trendweave.sources.warehouse import Warehouse, collect_partition_dates
from trendweave.streaming.runner import start, await_queries
from trendweave.tables import Table

logger = logging.getLogger(__name__)

_MAX_REPORTED_GAPS = 20

QUALITY_WINDOWS = Table(
    "quality_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "table_name": "string",
        "total_checks": "bigint",
        "avg_metric_value": "double",
        "failed_checks": "bigint",
        "alert": "boolean",
    },
    key=("window_start", "table_name"),
    refreshed=("total_checks", "avg_metric_value", "failed_checks"),
    partition="window_date",
    partition_value=lambda: utc_date("window_start"),
)

CHECK_DAYS = Table(
    "check_days",
    {
        "table_name": "string",
        "check_date": "date",
        "first_check": "timestamp",
        "last_check": "timestamp",
    },
    key=("table_name", "check_date"),
    refreshed=("first_check", "last_check"),
    partition="check_date",
)

CHECK_GAPS = Table(
    "silences",
    {
        "table_name": "string",
        "last_check": "timestamp",
        "next_check": "timestamp",
        "silent_hours": "double",
        "found_on": "date",
    },
    partition="found_on",
)


def start_quality_monitor(
    log_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``quality_windows``: per-table check metrics over a 24-hour window that slides every six hours.

    ``alert`` is set on every row of a window whose failed checks, summed across tables, exceed the threshold.
    """
    window = F.window(
        "check_timestamp",
        f"{MONITOR_LOOKBACK_HOURS} hours",
        f"{MONITOR_EVERY_HOURS} hours",
    )
    totals_df = (
        log_df.groupBy(window, "table_name")
        .agg(*check_summary_aggregates())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            affected_dates = collect_partition_dates(batch_df, QUALITY_WINDOWS)
            warehouse.rewrite(
                QUALITY_WINDOWS,
                affected_dates,
                lambda existing_df: _with_alerts(
                    merge(existing_df, batch_df, QUALITY_WINDOWS)
                ),
            )

    warehouse.create(QUALITY_WINDOWS)
    return start(
        totals_df, QUALITY_WINDOWS.name, warehouse, upsert_batch, trigger_interval
    )


def start_gap_monitor(
    log_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``check_days``: the first and last check timestamp per table per day.

    A gap longer than a day must cross a date boundary, so ``silences`` needs only those two timestamps.
    """
    daily_bounds_df = (
        log_df.dropna(subset="table_name")
        .groupBy(F.window("check_timestamp", "1 day"), "table_name")
        .agg(
            F.min("check_timestamp").alias("first_check"),
            F.max("check_timestamp").alias("last_check"),
        )
        .withColumn("check_date", utc_date("window.start"))
        .drop("window")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            warehouse.upsert(CHECK_DAYS, batch_df)

    warehouse.create(CHECK_DAYS)
    return start(
        daily_bounds_df, CHECK_DAYS.name, warehouse, upsert_batch, trigger_interval
    )


def silences(
    check_days_df: DataFrame, now: datetime, max_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return gaps longer than ``max_hours`` between a table's consecutive checks, or from its last check to ``now``.

    Checks after ``now`` are ignored.
    """
    if max_hours < 24:
        raise ValueError(
            "Silences shorter than a day cannot be told from each day's first and last check"
        )
    next_check = F.lead("first_check").over(
        Window.partitionBy("table_name").orderBy("check_date")
    )
    return (
        check_days_df.select("table_name", "last_check", next_check.alias("next_check"))
        .withColumn(
            "next_check", F.when(F.col("next_check") <= now, F.col("next_check"))
        )
        .withColumn(
            "silent_hours",
            hours_between("last_check", F.coalesce("next_check", F.lit(now))),
        )
        .filter(F.col("silent_hours") > max_hours)
    )


def report_check_gaps(
    log_df: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Process the log stream's backlog, write all check gaps to today's partition, and warn about ongoing ones."""
    await_queries(start_gap_monitor(log_df, warehouse))
    today = get_utc_day(now)
    gaps_df = silences(warehouse.read(CHECK_DAYS), now).withColumn(
        "found_on", F.lit(today)
    )
    warehouse.rewrite(CHECK_GAPS, [today], lambda _: gaps_df)
    stored_gaps_df = warehouse.read(CHECK_GAPS, [today]).drop("found_on")
    ongoing_gaps_df = stored_gaps_df.filter(F.col("next_check").isNull())
    if count := ongoing_gaps_df.count():
        logger.warning(
            "%d tables have gone silent; see %s", count, warehouse.path(CHECK_GAPS.name)
        )
        for gap in ongoing_gaps_df.orderBy("silent_hours", "table_name").take(
            _MAX_REPORTED_GAPS
        ):
            logger.warning(
                "%s has not been checked for %.1f hours",
                gap.table_name,
                gap.silent_hours,
            )
    return stored_gaps_df


def _with_alerts(windows_df: DataFrame) -> DataFrame:
    alerts_df = windows_df.groupBy("window_start").agg(
        (F.sum("failed_checks") > MAX_FAILED_CHECKS).alias("alert")
    )
    # Safe to broadcast: there are only four windows per day, regardless of the number of tables.
    return windows_df.drop("alert").join(F.broadcast(alerts_df), "window_start")

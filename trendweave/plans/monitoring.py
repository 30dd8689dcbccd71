"""Monitors that run every six hours. Alerts are logged as warnings and do not fail the job."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS
from trendweave.functions.dates import get_utc_day
from trendweave.functions.text import format_fixed_point
from trendweave.quality import monitors
from trendweave.quality.checks import MAX_AGE_HOURS
from trendweave.quality.measures import Measures, MergedMeasures
from trendweave.runtime import checkpoint, run_in_parallel
from trendweave.sources.reports import write_report
from trendweave.sources.summaries import DaySummary
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table

logger = logging.getLogger(__name__)


def watch_freshness(
    warehouse: Warehouse, now: datetime, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Check the freshness of the three snapshot tables and log a warning for each stale table.

    For warehouse-managed tables, only partitions written since the last call are scanned.
    """
    metrics = run_in_parallel(
        warehouse.spark,
        lambda feed: (feed.table.name, _compute_table_metrics(warehouse, feed.table)),
        FEEDS,
    )
    freshness = checkpoint(
        monitors.freshness_from_aggregates(dict(metrics), now, max_age_hours)
    )
    for stale in freshness.filter("alert").collect():
        age_message = (
            "has never been loaded"
            if stale.hours_old is None
            else f"is {stale.hours_old:.1f} hours old"
        )
        logger.warning(
            "%s %s; the limit is %g hours", stale.table_name, age_message, max_age_hours
        )
    return freshness


def watch_quality(quality_log: DataFrame, now: datetime, reports_dir: str) -> DataFrame:
    """Summarise the last day of the quality log, and warn once if too many checks failed.

    The log may cover any number of tables, so their lines are filed as the ``quality`` report.
    """
    summary = monitors.summarize_recent_checks(quality_log, now)
    report_line = F.format_string(
        "%s: %d of %d checks failed; mean value %s",
        F.coalesce("table_name", F.lit("(no table)")),
        "failed_checks",
        "total_checks",
        format_fixed_point("avg_metric_value", 2),
    )
    write_report(
        summary.select(report_line.alias("report")),
        reports_dir,
        "quality",
        get_utc_day(now),
    )
    overall = summary.select("total_failures", "alert").first()
    if overall and overall.alert:
        logger.warning(
            "%d checks failed in the last %d hours",
            overall.total_failures,
            monitors.MONITOR_LOOKBACK_HOURS,
        )
    return summary


def _compute_table_metrics(warehouse: Warehouse, table: Table) -> DataFrame:
    if warehouse.definition(table.name) is None:
        return warehouse.read(table).agg(*monitors.freshness_aggregates(Measures()))
    aggregates = monitors.freshness_aggregates(measures := MergedMeasures())
    return warehouse.spark.createDataFrame(
        DaySummary(warehouse, table, measures.states).updated()
    ).agg(*aggregates)

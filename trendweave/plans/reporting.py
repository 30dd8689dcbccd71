"""Publish the daily report and the nightly correlation and sentiment reports."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.operators import insights
from trendweave.operators.daily import (
    SENTIMENT_LOOKBACK_DAYS,
    daily_sentiment,
    sentiment_by_day,
)
from trendweave.runtime import checkpoint
from trendweave.sources.reports import (
    read_reports,
    report_location,
    write_report,
    write_reports,
)
from trendweave.sources.summaries import read_by_load_date
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, POST_SNAPSHOTS

logger = logging.getLogger(__name__)

_END_OF_DAY = time(23, 59, 59, tzinfo=UTC)


def publish_daily_report(warehouse: Warehouse, today: date) -> DataFrame:
    """Publish today's counts and correlations, if today's data has been loaded."""
    return _publish(
        warehouse, "daily", today, insights.daily_report(warehouse.read(DAILY), today)
    )


def publish_correlation_report(warehouse: Warehouse, today: date) -> DataFrame:
    """Publish the 30-day correlations and trends, if there are at least three days of data."""
    return _publish(
        warehouse,
        "correlation",
        today,
        insights.correlation_report(warehouse.read(DAILY), today),
    )


def publish_sentiment_report(
    warehouse: Warehouse, today: date, flagged_only: bool = False
) -> DataFrame:
    """Publish the past week's sentiment level and trend, if there are at least two days of data."""
    posts_df = read_by_load_date(
        warehouse,
        POST_SNAPSHOTS,
        today - timedelta(days=SENTIMENT_LOOKBACK_DAYS),
        today,
    )
    sentiment_df = daily_sentiment(
        posts_df, datetime.combine(today, _END_OF_DAY), flagged_only=flagged_only
    )
    return _publish(
        warehouse, "sentiment", today, insights.sentiment_report(sentiment_df, today)
    )


def run_nightly_analysis(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Publish the correlation and sentiment reports for a date range in a single pass, and log their locations.

    A report with insufficient data is skipped with a warning. Reports outside the range are left
    unchanged. Returns ``insights.nightly_reports`` with each report's ``location`` and the text read back from it.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    posts_df = read_by_load_date(
        warehouse,
        POST_SNAPSHOTS,
        start_date - timedelta(days=SENTIMENT_LOOKBACK_DAYS),
        end_date,
    )
    sentiment_df = sentiment_by_day(posts_df)
    reports_df = checkpoint(
        insights.nightly_reports(
            warehouse.read(DAILY), sentiment_df, start_date, end_date
        )
    )
    write_reports(reports_df.dropna(subset="report"), warehouse.reports_folder)
    join_keys = ["report_date", "report_name", "status"]
    for report_date, name, status in sorted(reports_df.select(*join_keys).collect()):
        _log_report_status(warehouse, name, report_date, status == insights.OK)
    path_template = report_location(
        warehouse.reports_folder.replace("%", "%%"), "%s", "%s"
    )
    location = F.format_string(
        path_template, "report_name", F.col("report_date").cast("string")
    ).alias("location")
    published_df = read_reports(warehouse.spark, warehouse.reports_folder).withColumn(
        "status", F.lit(insights.OK)
    )
    published_df = published_df.select(*join_keys, location, "report")
    return reports_df.drop("report").join(
        published_df.filter(F.col("report_date").between(start_date, end_date)),
        join_keys,
        "left",
    )


def _log_report_status(
    warehouse: Warehouse, name: str, report_date: date, written: bool
) -> None:
    if written:
        logger.info(
            "Wrote the %s report to %s",
            name,
            report_location(warehouse.reports_folder, name, report_date),
        )
    else:
        logger.warning(
            "%s for the %s report of %s", insights.INSUFFICIENT_DATA, name, report_date
        )


def _publish(
    warehouse: Warehouse, name: str, today: date, metrics_df: DataFrame
) -> DataFrame:
    """Write the report text and return the checkpointed metrics it was generated from."""
    metrics_df = checkpoint(metrics_df)
    report_df = metrics_df.dropna(subset="report")
    write_report(report_df, warehouse.reports_folder, name, today)
    _log_report_status(warehouse, name, today, not report_df.isEmpty())
    return metrics_df

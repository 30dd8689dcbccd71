"""Pipeline health monitors for table freshness and logged check results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.dates import (
    MICROS_PER_HOUR,
    hours_between,
    in_trailing_hours,
    utc_date,
)
from trendweave.functions.statistics import TOLERANCE
from trendweave.operators.relational import (
    one_row,
    union_with_label,
    top_k_rows,
    union_all,
)
from trendweave.quality.checks import FAIL, MAX_AGE_HOURS, PASS, WARNING
from trendweave.quality.measures import Measures
from trendweave.runtime import checkpoint

# The monitoring interval, the lookback window, and the failed checks allowed in that window before alerting.
MONITOR_EVERY_HOURS = 6
MONITOR_LOOKBACK_HOURS = 24
MAX_FAILED_CHECKS = 5

_CHECK_KEY = ("table_name", "metric_name")


def freshness(
    tables: Mapping[str, DataFrame], now: datetime, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return each table's row count and age, with an ``alert`` if it is stale or was never loaded."""
    table_stats = {
        name: df.agg(*freshness_aggregates(Measures())) for name, df in tables.items()
    }
    return freshness_from_aggregates(table_stats, now, max_age_hours)


def freshness_aggregates(measures: Measures) -> list[Column]:
    return [
        measures.rows().alias("total_records"),
        measures.max(F.col("extracted_at")).alias("latest_data"),
    ]


def freshness_from_aggregates(
    table_stats: Mapping[str, DataFrame], now: datetime, max_age_hours: float
) -> DataFrame:
    """Compute ``freshness`` from each table's single row of ``freshness_aggregates``."""
    return _with_freshness_alert(
        union_with_label(table_stats, "table_name"), F.lit(now), max_age_hours
    )


def freshness_history(
    tables: Mapping[str, DataFrame],
    first_check: datetime,
    until: datetime,
    interval_hours: int = MONITOR_EVERY_HOURS,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Reconstruct ``freshness`` as of each ``checked_at``, using the rows extracted by then.

    Each row is bucketed into the first check at or after its extraction, and the counts are summed cumulatively.
    """
    start = F.unix_micros(F.lit(first_check))
    step = interval_hours * MICROS_PER_HOUR
    last_tick = F.floor((F.unix_micros(F.lit(until)) - start) / step)
    loads_df = union_with_label(
        {name: df.select("extracted_at") for name, df in tables.items()}, "table_name"
    )
    bucketed_df = loads_df.filter(F.col("extracted_at") <= until).withColumn(
        "tick",
        F.greatest(F.ceil((F.unix_micros("extracted_at") - start) / step), F.lit(0)),
    )
    time_spine_df = one_row(
        loads_df.sparkSession, F.explode(F.lit(list(tables))).alias("table_name")
    ).withColumn(
        "tick", F.explode(F.sequence(F.lit(0), F.greatest(last_tick, F.lit(0))))
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("tick")
    history_df = (
        union_all([bucketed_df, time_spine_df])
        .groupBy("table_name", "tick")
        .agg(
            F.count("extracted_at").alias("new_records"),
            F.max("extracted_at").alias("newest"),
        )
        .filter(F.col("tick") <= last_tick)
        .select(
            "table_name",
            F.timestamp_micros(start + F.col("tick") * step).alias("checked_at"),
            F.sum("new_records").over(cumulative_window).alias("total_records"),
            F.max("newest").over(cumulative_window).alias("latest_data"),
        )
    )
    return _with_freshness_alert(history_df, F.col("checked_at"), max_age_hours)


def check_summary_aggregates() -> list[Column]:
    """Return the aggregate expressions used to summarize quality log entries."""
    return [
        F.count("*").alias("total_checks"),
        F.avg("metric_value").alias("avg_metric_value"),
        F.count_if(F.col("status") == FAIL).alias("failed_checks"),
    ]


def summarize_recent_checks(
    log_df: DataFrame,
    now: datetime,
    hours: float = MONITOR_LOOKBACK_HOURS,
    max_failures: int = MAX_FAILED_CHECKS,
) -> DataFrame:
    """Summarize recent checks per table, with total failures and an ``alert`` if they exceed ``max_failures``."""
    summary_df = checkpoint(
        log_df.filter(in_trailing_hours("check_timestamp", now, hours))
        .groupBy("table_name")
        .agg(*check_summary_aggregates())
    )
    return summary_df.withColumn(
        "total_failures", summary_df.agg(F.sum("failed_checks")).scalar()
    ).withColumn("alert", F.col("total_failures") > max_failures)


def latest_results(log_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` quality log entries. Null timestamps sort first."""
    return top_k_rows(log_df, [F.desc_nulls_first("check_timestamp"), "id"], k)


def detect_metric_drift(
    log_df: DataFrame, days: int = 14, num_stddevs: float = 3, min_days: int = 5
) -> DataFrame:
    """Return the days on which a check's value is an outlier relative to its preceding ``days``.

    This catches changes that fixed thresholds miss, such as a table halving but still meeting its minimum
    row count. Values are first averaged per day, so each window partition has at most one row per date.
    """
    baseline_window = (
        Window.partitionBy(*_CHECK_KEY)
        .orderBy(F.unix_date("check_date"))
        .rangeBetween(-days, -1)
    )
    baseline_columns = {
        "usual_value": F.avg("metric_value").over(baseline_window),
        "usual_deviation": F.stddev_samp("metric_value").over(baseline_window),
        "days_compared": F.count("*").over(baseline_window),
    }
    threshold = num_stddevs * F.col("usual_deviation") + TOLERANCE * (
        1 + F.abs("usual_value")
    )
    return (
        log_df.dropna(subset=[*_CHECK_KEY, "check_timestamp", "metric_value"])
        .groupBy(*_CHECK_KEY, utc_date("check_timestamp").alias("check_date"))
        .agg(F.avg("metric_value").alias("metric_value"))
        .withColumns(baseline_columns)
        .filter(
            (F.col("days_compared") >= min_days)
            & (F.abs(F.col("metric_value") - F.col("usual_value")) > threshold)
        )
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a check, with its recovery time.

    The log may be skewed towards one check, so a check's history is never sorted in a single task. The log
    is range-partitioned and streaks are found within each partition. Only those that touch a partition
    boundary, at most two per check and partition, are then merged across partitions.
    """
    sort_key = F.struct("check_timestamp", "id")
    is_failure = F.col("status") == FAIL
    entries_df = (
        log_df.filter(F.col("status").isin(PASS, WARNING, FAIL))
        .dropna(subset=[*_CHECK_KEY, "check_timestamp"])
        .repartitionByRange(*_CHECK_KEY, "check_timestamp", "id")
        .select(
            *_CHECK_KEY,
            F.spark_partition_id().alias("slice"),
            is_failure.cast("bigint").alias("failures"),
            F.when(is_failure, sort_key).alias("first_failure"),
            F.when(is_failure, sort_key).alias("last_failure"),
            F.when(~is_failure, sort_key).alias("recovery"),
        )
    )
    partition_keys = [*_CHECK_KEY, "slice"]
    # A streak is complete, and needs no further merging, if its partition has both its recovery and an earlier one.
    is_complete = F.col("recovery") > F.min("recovery").over(
        Window.partitionBy(*partition_keys)
    )
    segments_df = (
        _merge_streak_segments(entries_df, partition_keys)
        .withColumn("alone", F.when(is_complete, F.col("recovery.id")))
        .filter(F.col("alone").isNull() | (F.col("failures") > 0))
    )
    return (
        _merge_streak_segments(segments_df, [*_CHECK_KEY, "alone"])
        .filter(F.col("failures") > 0)
        .select(
            F.col("first_failure.id").alias("first_id"),
            *_CHECK_KEY,
            F.col("first_failure.check_timestamp").alias("started_at"),
            F.col("last_failure.check_timestamp").alias("last_failed_at"),
            "failures",
            F.col("recovery.check_timestamp").alias("recovered_at"),
        )
    )


def _merge_streak_segments(
    segments_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Merge consecutive segments (failures and an optional recovery), up to and including each recovery."""
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        F.coalesce("recovery", "last_failure").desc()
    )
    next_recovery = F.min("recovery").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments_df.withColumn("recovery", next_recovery)
        .groupBy(*partition_keys, "recovery")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
        )
    )


def _with_freshness_alert(
    stats_df: DataFrame, checked_at: Column, max_age_hours: float
) -> DataFrame:
    age_hours = hours_between("latest_data", checked_at)
    return stats_df.withColumns(
        {
            "hours_old": age_hours,
            "alert": F.coalesce(age_hours > max_age_hours, F.lit(True)),
        }
    )

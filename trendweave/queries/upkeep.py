"""Maintenance queries for a loaded warehouse: publishing, reclaiming storage, repairing and extending it."""

from __future__ import annotations

import tomllib
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import COINS, FEEDS, REPOS
from trendweave.functions.dates import get_utc_day, start_of_day, utc_date
from trendweave.functions.statistics import snap_to_thresholds
from trendweave.operators.relational import union_with_label, union_all
from trendweave.operators.series import DATE_COLUMN
from trendweave.plans import load
from trendweave.plans.census import (
    PUBLISHED_PROFILE_SQL,
    profile_snapshots,
    count_stored_versions,
)
from trendweave.plans.copies import changes_since_copy, get_backup_table, refresh_copy
from trendweave.plans.maintenance import run_maintenance
from trendweave.plans.repair import repair
from trendweave.plans.retry import retry_rejected
from trendweave.quality.checks import (
    FAIL,
    RESULT_COLUMNS,
    BusinessRule,
    SqlCheck,
    get_time_parameters,
)
from trendweave.quality.gate import GateOutcome, run_gate
from trendweave.quality.suites import load_checks, load_suites, run_query_rules
from trendweave.queries.defaults import NOW
from trendweave.queries.overlay import build_overlay_warehouse, build_history_warehouse
from trendweave.runtime import checkpoint, run_in_parallel, scratch_folder
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import (
    response_quarantine_table,
    row_quarantine_table,
)
from trendweave.sources.summaries import load_date_summary, read_by_load_date
from trendweave.sources.user_functions import load_functions
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming.replay import deliver
from trendweave.streaming.responses import start_snapshot_load
from trendweave.streaming.runner import await_queries
from trendweave.tables import DAILY, PREVIOUS_REPO_SNAPSHOTS

KEY_ALIASES = {
    "posts": {"subreddit": "community"},
    "repos": {"open_issues_count": "openIssuesCount"},
    "coins": {"total_volume": "volume"},
}


def publish_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = NOW, database: str | None = None
) -> DataFrame:
    """Publish the tables and profile them via SQL in another session: initially, after a batch and after a stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    database = database or f"warehouse_{uuid.uuid4().hex}"
    load.set_up(warehouse, dataset)
    warehouse.publish(database)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)

    def land_responses(condition: Column) -> Dataset:
        landing = Dataset(spark, scratch_folder(spark, "landing"))
        run_in_parallel(spark, partial(deliver, dataset, landing, condition), FEEDS)
        return landing

    is_before_cutoff = F.col("fetched_at") < start_of_day(
        get_utc_day(now) - timedelta(days=2)
    )
    profiles = [reader_session.sql(PUBLISHED_PROFILE_SQL, {"stage": 1}).toArrow()]
    load.refresh_daily(
        warehouse, now, load.load_snapshots(land_responses(is_before_cutoff), warehouse)
    )
    profiles.append(reader_session.sql(PUBLISHED_PROFILE_SQL, {"stage": 2}).toArrow())
    await_queries(
        *start_snapshot_load(
            land_responses(~is_before_cutoff), warehouse, daily_clock=lambda: now
        )
    )
    profiles.append(reader_session.sql(PUBLISHED_PROFILE_SQL, {"stage": 3}).toArrow())
    return spark.createDataFrame(pa.concat_tables(profiles, promote_options="default"))


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot date after a streaming load, counting stored row versions before and after maintenance."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    join_keys = ["table_name", "run_date"]
    await_queries(*start_snapshot_load(dataset, warehouse))
    before_df = checkpoint(count_stored_versions(warehouse, "stored_before"))
    run_maintenance(warehouse, keep=timedelta(0))
    after_df = count_stored_versions(warehouse, "stored_after")
    return (
        profile_snapshots(warehouse)
        .drop("distinct_ids")
        .join(before_df, join_keys)
        .join(after_df, join_keys)
    )


def repair_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Quarantine invalid rows and return the daily table with the checks that failed before and after the repair."""
    warehouse = build_history_warehouse(Dataset(spark, data_dir))
    load.refresh_daily(warehouse, now)
    outcome = repair(warehouse, now)

    def get_failed_checks(gate_outcome: GateOutcome) -> Column:
        return (
            gate_outcome.results.filter(F.col("status") == FAIL)
            .agg(F.sort_array(F.collect_list("check_name")))
            .scalar()
        )

    daily_df = warehouse.read(DAILY).drop("analysis_timestamp")
    daily_df = daily_df.withColumns(
        {
            feed.mean_column: snap_to_thresholds(F.col(feed.mean_column))
            for feed in FEEDS
        }
    )
    for feed in (REPOS, COINS):
        removed_counts_df = (
            warehouse.read(row_quarantine_table(feed))
            .groupBy(F.col("run_date").alias(DATE_COLUMN))
            .count()
        )
        daily_df = (
            daily_df.join(removed_counts_df, DATE_COLUMN, "left")
            .withColumn(f"{feed.name}_removed", F.zeroifnull("count"))
            .drop("count")
        )
    return daily_df.withColumns(
        {
            "failed_before": get_failed_checks(outcome.before),
            "failed_after": get_failed_checks(outcome.after),
        }
    )


def replay_rejected_responses(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    aliases: Mapping[str, Mapping[str, str]] = KEY_ALIASES,
) -> DataFrame:
    """Load ``<payloads>_drift``, retry rejects with key aliases and return before/after counts per feed and day."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    feed_names = {feed.table.name: feed.name for feed in FEEDS}
    drift_responses = {
        feed: dataset.read(replace(feed.responses, name=f"{feed.responses.name}_drift"))
        for feed in FEEDS
    }

    def count_by_day(
        responses_by_feed: Mapping[str, DataFrame], count_col: str
    ) -> DataFrame:
        by_day = union_with_label(responses_by_feed, "feed").groupBy(
            "feed", utc_date("fetched_at").alias("run_date")
        )
        return by_day.agg(F.count("*").alias(count_col))

    def profile_feeds(count_col: str) -> DataFrame:
        profile_df = profile_snapshots(warehouse).replace(
            feed_names, subset="table_name"
        )
        return profile_df.withColumnsRenamed(
            {"table_name": "feed", "row_count": count_col}
        )

    run_in_parallel(
        spark,
        lambda feed: load.load_responses(
            drift_responses[feed], feed, dataset, warehouse
        ),
        FEEDS,
    )
    rejected_counts_df = count_by_day(
        {feed.name: warehouse.read(response_quarantine_table(feed)) for feed in FEEDS},
        "rejected",
    )
    before_df = checkpoint(
        union_all(
            [
                rejected_counts_df,
                profile_feeds("rows_before").select("feed", "run_date", "rows_before"),
            ]
        )
    )
    recovered_counts_df = retry_rejected(warehouse, aliases, now)

    landed_counts_df = count_by_day(
        {feed.name: df for feed, df in drift_responses.items()}, "landed"
    )
    count_cols = ["rejected", "recovered", "rows_before", "rows_after", "flagged_count"]
    return (
        union_all(
            [
                landed_counts_df,
                before_df,
                recovered_counts_df,
                profile_feeds("rows_after"),
            ]
        )
        .groupBy("feed", "run_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*count_cols, "measure_sum", "landed")
            )
        )
        .filter(F.col("landed") > 0)
        .drop("landed")
        .fillna(0, count_cols)
    )


def sql_user_functions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    script: Path | Traversable | None = None,
) -> DataFrame:
    """Run a SQL statement that calls UDFs, adding the status of a business rule and a SQL check that also call them.

    The default script returns the sites linked from AI-related posts; see ``example_functions.toml``.
    """
    script = script or files(__package__) / "example_functions.toml"
    warehouse = build_overlay_warehouse(Dataset(spark, data_dir), scored=True)
    warehouse.define(load_functions(script))
    results_df = run_query_rules(warehouse, load_checks(script), now)
    statuses = {
        name: results_df.filter(F.col("check_name").startswith(check_type.prefix))
        .agg(F.min("status"))
        .scalar()
        for name, check_type in {
            "rule_status": BusinessRule,
            "check_status": SqlCheck,
        }.items()
    }
    statement = tomllib.loads(script.read_text(encoding="utf-8"))["statement"]
    return warehouse.sql(statement, get_time_parameters(now)).withColumns(statuses)


def dq_suites_incremental(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return full-history snapshot suite results from an incremental run that measures only the last loaded day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    snapshots = dataset.snapshots(scored=True)
    suites = [suite for suite in load_suites() if suite.table != DAILY.name]

    def load_and_check(date_filter: Column, run_at: datetime) -> GateOutcome:
        run_in_parallel(
            spark,
            lambda feed: warehouse.append(
                feed.table, snapshots[feed].filter(date_filter)
            ),
            FEEDS,
        )
        return run_gate(warehouse, suites, run_at)

    load_and_check(F.col("run_date") < get_utc_day(now), now - timedelta(days=1))
    return load_and_check(F.col("run_date") >= get_utc_day(now), now).results.select(
        "table_name", *RESULT_COLUMNS
    )


def filter_today(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return snapshot rows loaded today, regardless of run date, scanning only the partitions that contain them."""
    warehouse = build_history_warehouse(Dataset(spark, data_dir))
    run_in_parallel(
        spark, lambda feed: load_date_summary(warehouse, feed.table).updated(), FEEDS
    )
    columns = F.col("id").cast("string"), "run_date", "extracted_at", "ai_related"
    loaded_today = {
        feed.table.name: read_by_load_date(
            warehouse, feed.table, get_utc_day(now)
        ).select(*columns)
        for feed in FEEDS
    }
    return union_with_label(loaded_today, "table_name")


def refresh_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh out-of-date partitions of the repository backup table and return its daily totals before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset, [REPOS])
    backup_table = get_backup_table(warehouse, REPOS.table)
    warehouse.append(
        backup_table,
        dataset.keywords.flag(dataset.read(PREVIOUS_REPO_SNAPSHOTS), REPOS),
    )

    def profile_backup(suffix: str) -> DataFrame:
        by_day = warehouse.read(backup_table).groupBy("run_date")
        return by_day.agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("stars").alias(f"stars_{suffix}"),
        )

    before_df = checkpoint(profile_backup("before"))
    rewritten_dates = refresh_copy(warehouse, REPOS.table)
    is_rewritten = F.when(F.isnull("run_date"), None in rewritten_dates).otherwise(
        F.col("run_date").isin(rewritten_dates - {None})
    )
    return (
        union_all([before_df, profile_backup("after")])
        .groupBy("run_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "rows_after", "stars_before", "stars_after")
            )
        )
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("rewritten", is_rewritten)
    )


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses and return snapshot inserts and updates with their changed columns, omitting no-ops."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_history_warehouse(dataset)
    tables = {feed.table.name: feed.table for feed in FEEDS}
    run_in_parallel(spark, partial(refresh_copy, warehouse), tables.values())
    load.load_snapshots(dataset, warehouse)
    diffs = run_in_parallel(
        spark, partial(changes_since_copy, warehouse), tables.values()
    )
    columns = (
        F.col("id").cast("string"),
        "run_date",
        F.col("difference").alias("change"),
        "changed_columns",
    )
    changes_df = union_with_label(
        {name: df.select(*columns) for name, df in zip(tables, diffs)}, "table_name"
    )
    return changes_df.replace(
        {"source_only": "inserted", "changed": "updated"}, subset="change"
    )

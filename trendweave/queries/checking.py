"""Queries for data quality checks and monitoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import COINS, FEEDS, POSTS, REPOS
from trendweave.functions.dates import start_of_day
from trendweave.operators.relational import union_with_label, union_all
from trendweave.plans.monitoring import watch_freshness, watch_quality
from trendweave.quality import comparison, landing, monitors, profiles, violations
from trendweave.quality.checks import (
    RESULT_COLUMNS,
    BusinessRule,
    Check,
    Distribution,
    Freshness,
    NullPercentage,
    Range,
    RecordCount,
    Rule,
    SqlCheck,
    measure,
)
from trendweave.quality.gate import run_gate
from trendweave.quality.suites import (
    Suite,
    load_checks,
    load_suites,
    run_query_rules,
    run_suite,
)
from trendweave.queries.defaults import FIRST_DAY, NOW
from trendweave.queries.overlay import build_overlay_warehouse, attach_daily_table
from trendweave.runtime import run_in_parallel
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, PREVIOUS_REPO_SNAPSHOTS, QUALITY_LOG, Table

_SNAPSHOT_TABLES = tuple(feed.table for feed in FEEDS)


def dq_suite_posts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the post snapshot suite and return the logged results."""
    return _run_and_log_suite(
        build_overlay_warehouse(Dataset(spark, data_dir), scored=True), POSTS.table, now
    )


def dq_suite_repos(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the repository snapshot suite and return the logged results."""
    return _run_and_log_suite(
        build_overlay_warehouse(Dataset(spark, data_dir)), REPOS.table, now
    )


def dq_suite_coins(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the coin snapshot suite and return the logged results."""
    return _run_and_log_suite(
        build_overlay_warehouse(Dataset(spark, data_dir)), COINS.table, now
    )


def dq_suite_daily(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the daily table's suite and return the logged results."""
    return _run_and_log_suite(
        attach_daily_table(
            Warehouse.scratch(spark), Dataset(spark, data_dir).snapshots, now
        ),
        DAILY,
        now,
    )


def dq_gate(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the quality gate and return each table's outcome, with the updated quality log's row count."""
    warehouse = _with_quality_log(Dataset(spark, data_dir), now)
    verdicts_df = run_gate(warehouse, load_suites(), now).verdicts()
    return verdicts_df.withColumn(
        "log_rows", warehouse.read(QUALITY_LOG).agg(F.count("*")).scalar()
    )


def append_quality_log(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run all four suites, append their results to the quality log and return the full log."""
    warehouse = _with_quality_log(Dataset(spark, data_dir), now)
    run_gate(warehouse, load_suites(), now, carry_on=True)
    return warehouse.read(QUALITY_LOG)


def dq_table_checks(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check that each expected table exists and meets its minimum row count before the first daily run."""
    warehouse = build_overlay_warehouse(Dataset(spark, data_dir))
    warehouse.create(DAILY)
    row_count_suites = [
        Suite(
            suite.table,
            tuple(check for check in suite.checks if isinstance(check, RecordCount)),
        )
        for suite in load_suites()
    ]
    row_count_suites.append(Suite("reddit_posts_previous", (RecordCount(),)))
    results = run_in_parallel(
        spark, lambda suite: run_suite(warehouse, suite, now), row_count_suites
    )
    return union_all(results).select("table_name", *RESULT_COLUMNS)


def dq_null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null percentage of each column in the snapshot tables and the quality log."""
    checks = {table: [NullPercentage()] for table in (*_SNAPSHOT_TABLES, QUALITY_LOG)}
    return _run_table_checks(Dataset(spark, data_dir), checks).select(
        "table_name", *RESULT_COLUMNS
    )


def dq_freshness(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Check freshness using each table's preferred timestamp column, and ``last_updated`` for coin quotes."""
    tables = Dataset(spark, data_dir).by_name(
        *_SNAPSHOT_TABLES, PREVIOUS_REPO_SNAPSHOTS, QUALITY_LOG
    )
    results = {name: measure(df, [Freshness()], now) for name, df in tables.items()}
    results["coin_quotes"] = measure(
        tables[COINS.table.name], [Freshness(columns=("last_updated",))], now
    )
    return union_with_label(results, "table_name").select("table_name", *RESULT_COLUMNS)


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range count and the observed minimum and maximum of each key metric."""
    bounds = {
        POSTS.table: {"score": (0, None), "num_comments": (0, None)},
        REPOS.table: {"stars": (0, None)},
        COINS.table: {
            "price_change_24h": (-1000, 1000),
            "market_cap_rank": (None, 200),
        },
    }
    checks = {
        table: [
            Range(column, column, low, high)
            for column, (low, high) in column_bounds.items()
        ]
        for table, column_bounds in bounds.items()
    }
    return _run_table_checks(Dataset(spark, data_dir), checks)


def dq_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the coefficient of variation of each key metric."""
    checks = {
        POSTS.table: [
            Distribution("score_distribution", "score", max_cv=5),
            Distribution("comments_distribution", "num_comments"),
        ],
        REPOS.table: [Distribution("stars_distribution", "stars", max_cv=8)],
        COINS.table: [
            Distribution("price_distribution", "current_price", max_cv=15),
            Distribution("change_distribution", "price_change_24h"),
        ],
    }
    return _run_table_checks(Dataset(spark, data_dir), checks).select(
        "table_name", *RESULT_COLUMNS
    )


def dq_business_rule(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the example business rules, whose SQL result must equal an expected value."""
    return _run_example_rules(Dataset(spark, data_dir), BusinessRule, now)


def dq_sql_check(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the example SQL checks, whose result must be true or positive."""
    return _run_example_rules(Dataset(spark, data_dir), SqlCheck, now)


def dq_count_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the post snapshot count is below the baseline."""
    return comparison.check_count_baseline(Dataset(spark, data_dir).read(POSTS.table))


def dq_compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the repository snapshots with their previous copy, by repository ID and by snapshot key."""
    dataset = Dataset(spark, data_dir)
    source_df = dataset.read(REPOS.table)
    target_df = dataset.read(PREVIOUS_REPO_SNAPSHOTS)
    return comparison.compare_tables(
        source_df,
        target_df,
        "keys",
        [("id",), REPOS.table.key],
        source_key=REPOS.table.key,
    )


def dq_compare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column between the repository snapshots and their previous copy."""
    dataset = Dataset(spark, data_dir)
    source_df = dataset.read(REPOS.table)
    target_df = dataset.read(PREVIOUS_REPO_SNAPSHOTS)
    return comparison.compare_values(
        source_df, target_df, REPOS.table.key, source_key=REPOS.table.key
    )


def dq_compare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository snapshots that are missing, extra, duplicated or different in the previous copy."""
    dataset = Dataset(spark, data_dir)
    return comparison.diff_by_key(
        dataset.read(REPOS.table),
        dataset.read(PREVIOUS_REPO_SNAPSHOTS),
        REPOS.table.key,
    )


def dq_compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's posts with those of the previous loaded day."""
    return comparison.compare_periods(Dataset(spark, data_dir).read(POSTS.table))


def filter_violations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the repository and coin snapshots that violate a rule in their suite."""
    tables = Dataset(spark, data_dir).by_name(REPOS.table, COINS.table)
    return violations.list_violations(tables, load_suites(), now)


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and null column names of each snapshot row that contains nulls."""
    tables = Dataset(spark, data_dir).by_name(*_SNAPSHOT_TABLES)
    return union_with_label(
        {name: violations.find_rows_with_nulls(df) for name, df in tables.items()},
        "table_name",
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and delay of late-arriving rows for each snapshot day."""
    tables = Dataset(spark, data_dir).by_name(*_SNAPSHOT_TABLES)
    return union_with_label(
        {name: landing.load_delays(df) for name, df in tables.items()}, "table_name"
    )


def dq_rules_by_day(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Validate each day of each feed independently."""
    return violations.validate_daily_snapshots(
        Dataset(spark, data_dir).snapshots(), load_suites(), now
    )


def dq_clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's outliers in coin price changes and compute the market mean without them."""
    return profiles.clip_outliers(
        Dataset(spark, data_dir).read(COINS.table), "price_change_24h"
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate daily p50, p90 and p99 of post scores, repository stars and coin prices."""
    dataset = Dataset(spark, data_dir)
    metrics = {POSTS.table: "score", REPOS.table: "stars", COINS.table: "current_price"}
    results = {
        table.name: profiles.daily_percentiles(dataset.read(table), column)
        for table, column in metrics.items()
    }
    return union_with_label(results, "table_name")


def monitor_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the row count and age of each snapshot table, with an alert if it is stale."""
    return watch_freshness(build_overlay_warehouse(Dataset(spark, data_dir)), now)


def monitor_quality(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """The last 24 hours of the quality log by table, with an alert if too many checks failed."""
    log_df = Dataset(spark, data_dir).read(QUALITY_LOG)
    return watch_quality(log_df, now, Warehouse.scratch(spark).reports_folder)


def freshness_history(
    spark: SparkSession, data_dir: str, now: datetime = NOW, first_day: date = FIRST_DAY
) -> DataFrame:
    """Reconstruct the freshness monitor's historical results at six-hour intervals."""
    tables = Dataset(spark, data_dir).by_name(*_SNAPSHOT_TABLES)
    return monitors.freshness_history(tables, start_of_day(first_day), now)


def latest_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest quality log entries."""
    return monitors.latest_results(Dataset(spark, data_dir).read(QUALITY_LOG))


def dq_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged metrics that drifted from their trailing two-week baseline, regardless of check status."""
    return monitors.detect_metric_drift(Dataset(spark, data_dir).read(QUALITY_LOG))


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure streaks in the quality log, with their length and recovery time."""
    return monitors.find_failure_streaks(Dataset(spark, data_dir).read(QUALITY_LOG))


def _with_quality_log(dataset: Dataset, now: datetime) -> Warehouse:
    warehouse = attach_daily_table(
        build_overlay_warehouse(dataset, scored=True), dataset.snapshots, now
    )
    warehouse.append(QUALITY_LOG, dataset.read(QUALITY_LOG))
    return warehouse


def _run_and_log_suite(warehouse: Warehouse, table: Table, now: datetime) -> DataFrame:
    suites = [suite for suite in load_suites() if suite.table == table.name]
    return run_gate(warehouse, suites, now).results.select(*RESULT_COLUMNS)


def _run_table_checks(
    dataset: Dataset, checks: Mapping[Table, Sequence[Check]]
) -> DataFrame:
    return union_with_label(
        {
            table.name: measure(dataset.read(table), table_checks, NOW)
            for table, table_checks in checks.items()
        },
        "table_name",
    )


def _run_example_rules(
    dataset: Dataset, rule_type: type[Rule], now: datetime
) -> DataFrame:
    rules = [
        rule
        for rule in load_checks(files(__package__) / "example_rules.toml")
        if isinstance(rule, rule_type)
    ]
    return run_query_rules(
        build_overlay_warehouse(dataset, PREVIOUS_REPO_SNAPSHOTS), rules, now
    ).select(*RESULT_COLUMNS)

"""Quarantine invalid historical rows that would otherwise fail every subsequent quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, Feed
from trendweave.plans.load import refresh_daily
from trendweave.quality.checks import concat_rule_sql, with_broken_rules
from trendweave.quality.gate import GateOutcome, run_gate
from trendweave.quality.suites import Suite, load_suites
from trendweave.quality.violations import get_table_checks
from trendweave.runtime import checkpoint, run_in_parallel
from trendweave.sources.quarantine import row_quarantine_table
from trendweave.sources.warehouse import Warehouse, collect_partition_dates

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Quality gate outcomes for the snapshot tables before and after a repair."""

    before: GateOutcome
    after: GateOutcome


def repair(
    warehouse: Warehouse, now: datetime, suites: Sequence[Suite] | None = None
) -> RepairResult:
    """Move snapshot rows that violate a ``forbids`` rule to ``rejected_<table>_rows`` and refresh the daily table.

    Each row is quarantined exactly once, with all its columns and ``broken_rules``, before it is deleted
    from its table, so an interrupted run is safe to retry. Partitions without invalid rows are not
    rewritten, and a date whose rows are all removed stays in the daily table with counts of 0.
    """
    table_names = {feed.table.name for feed in FEEDS}
    suites = [
        suite
        for suite in (load_suites() if suites is None else suites)
        if suite.table in table_names
    ]
    before = run_gate(warehouse, suites, now, carry_on=True)
    repaired_dates = run_in_parallel(
        warehouse.spark,
        lambda feed: _quarantine_invalid_rows(warehouse, feed, suites, now),
        FEEDS,
    )
    refresh_daily(warehouse, now, set().union(*repaired_dates))
    return RepairResult(before, run_gate(warehouse, suites, now, carry_on=True))


def _quarantine_invalid_rows(
    warehouse: Warehouse, feed: Feed, suites: Sequence[Suite], now: datetime
) -> set[date]:
    """Move a feed's invalid rows to quarantine and return all quarantine partition dates.

    Dates from earlier runs are included because those runs may have stopped before refreshing the daily table.
    """
    checks = get_table_checks(suites, feed.table.name)
    quarantine_table = row_quarantine_table(feed)
    is_invalid = F.col("violating").eqNullSafe(True)

    def flag_violations(df: DataFrame) -> DataFrame:
        with warehouse.names_bound(concat_rule_sql(checks)):
            return with_broken_rules(df, checks, now)

    digest = F.xxhash64(F.to_json(F.struct(*feed.table.columns), {"timeZone": "UTC"}))
    invalid_df = checkpoint(
        flag_violations(warehouse.read(feed.table))
        .filter("violating")
        .withColumn("row_digest", digest)
    )
    if partition_dates := collect_partition_dates(invalid_df, feed.table):
        warehouse.insert_missing(quarantine_table, invalid_df, partition_dates)
        warehouse.rewrite(
            feed.table,
            partition_dates,
            lambda df: flag_violations(df).filter(~is_invalid),
        )
        logger.info(
            "Moved %d %s to %s",
            invalid_df.count(),
            feed.name,
            warehouse.path(quarantine_table.name),
        )
    return warehouse.partitions(quarantine_table)

"""Incremental table backups and change detection since the last backup.

The table and its backup each store a checksum per day, recomputed only after a write to that day. Days
with matching checksums are neither read nor copied, so cost scales with the changes, not the history.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.quality.comparison import diff_by_key, row_hash
from trendweave.runtime import run_in_parallel
from trendweave.sources.summaries import SUMMARY_DAY, DaySummary
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table

logger = logging.getLogger(__name__)


def get_backup_table(warehouse: Warehouse, table: Table) -> Table:
    """Return the keyless ``<table>_previous`` definition. An existing backup keeps its columns, which may be fewer."""
    name = f"{table.name}_previous"
    existing = warehouse.definition(name)
    if warehouse.definition(table.name) is None:
        raise ValueError(f"{table.name} is not a table that this warehouse has written")
    if existing is None and warehouse.exists(name):
        raise ValueError(
            f"{name} was put there by someone else, and is not kept by this warehouse"
        )
    return replace(
        table,
        name=name,
        columns=(existing or table).columns,
        key=(),
        refreshed=(),
        snapshots=False,
    )


def find_changed_days(warehouse: Warehouse, table: Table) -> set[date | None]:
    """Return the days on which a table and its backup differ, counting duplicates. None represents undated rows.

    Days that were only compacted or reloaded with identical values are not included.
    """
    backup = get_backup_table(warehouse, table)
    hashes = row_hash(warehouse.read(backup, []), list(backup.columns)).cast(
        "decimal(28,0)"
    )

    def get_checksums(side: Table) -> set[tuple]:
        summary = DaySummary(
            warehouse, side, {"rows": F.count("*"), "digest": F.sum(hashes)}
        )
        return {
            (row[SUMMARY_DAY], row["rows"], row["digest"])
            for row in summary.updated().to_pylist()
        }

    source_checksums, backup_checksums = run_in_parallel(
        warehouse.spark, get_checksums, (table, backup)
    )
    return {day for day, _, _ in source_checksums ^ backup_checksums}


def refresh_copy(warehouse: Warehouse, table: Table) -> set[date | None]:
    """Sync the backup from the table, regardless of which side changed, and return the rewritten days.

    Each day is replaced atomically. If the sync is interrupted, the next call writes the remaining days.
    """
    backup = get_backup_table(warehouse, table)
    days = find_changed_days(warehouse, table)
    warehouse.rewrite(backup, days, lambda _: warehouse.read(table, days))
    logger.info("Wrote %d days of %s", len(days), backup.name)
    return days


def changes_since_copy(warehouse: Warehouse, table: Table) -> DataFrame:
    """Compare a table (the source) with its backup using ``diff_by_key``. Without a backup, every key is new."""
    if not table.key:
        raise ValueError(f"{table.name} has no key by which to tell its rows apart")
    backup = get_backup_table(warehouse, table)
    days = find_changed_days(warehouse, table)
    return diff_by_key(
        warehouse.read(table, days), warehouse.read(backup, days), table.key
    )

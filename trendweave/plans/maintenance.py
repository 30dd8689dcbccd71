"""Compaction and cleanup of storage left by rewrites. Table contents are unchanged and no partitions expire.

The library only deletes directories created in the current run. Expired directories from earlier runs
are listed in a manifest file for the storage administrator to delete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from trendweave.runtime import run_in_parallel
from trendweave.sources.parts import next_stamp
from trendweave.sources.quarantine import is_quarantine_table
from trendweave.sources.warehouse import SUPERSEDED_RETENTION, Warehouse
from trendweave.streaming.responses import STREAMED_TABLES

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceResult:
    """Bytes freed, plus the expired directories awaiting deletion (``left``) and their total size."""

    bytes_freed: int
    left: list[str]
    bytes_left: int


def compact(warehouse: Warehouse) -> None:
    """Compact changes appended by streaming queries into their base tables. The queries must be stopped first."""
    run_in_parallel(
        warehouse.spark,
        warehouse.compact,
        [table for table in STREAMED_TABLES if warehouse.parts(table)],
    )


def run_maintenance(
    warehouse: Warehouse, keep: timedelta = SUPERSEDED_RETENTION
) -> MaintenanceResult:
    """Compact tables, and vacuum versions superseded at least ``keep`` ago and files orphaned by aborted writes.

    Quarantine tables and reports are skipped. There must be no concurrent writers. Only unreferenced
    directories are deleted, so an interruption loses no data and a rerun completes the cleanup.
    """
    definitions = (
        warehouse.definition(name)
        for name in warehouse.names()
        if not is_quarantine_table(name)
    )
    tables = [table for table in definitions if table]
    # Vacuum first to make room for the compaction output.
    bytes_freed = sum(warehouse.free(table, keep) for table in tables)
    compact(Warehouse(warehouse.spark, warehouse.root, keep_replaced=timedelta.max))
    bytes_freed += sum(warehouse.free(table, keep) for table in tables)
    expired_dirs = [path for table in tables for path in warehouse.expired(table, keep)]
    result = MaintenanceResult(
        bytes_freed, expired_dirs, sum(map(warehouse.files.total_size, expired_dirs))
    )
    logger.info("Freed %d bytes", bytes_freed)
    if expired_dirs:
        manifest_path = f"{warehouse.root}/_expired/{next_stamp()}.txt"
        warehouse.files.write_new_text(
            manifest_path, "".join(f"{path}\n" for path in expired_dirs)
        )
        logger.warning(
            "Earlier runs left %d bytes in expired folders; see %s",
            result.bytes_left,
            manifest_path,
        )
    return result

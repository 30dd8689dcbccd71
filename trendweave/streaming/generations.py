"""Recompute a streaming table from all responses after a rule change or checkpoint loss.

Batch IDs restart at 0 with each new checkpoint, so ordering by batch ID alone would rank new totals below
the stored ones. Each checkpoint therefore gets a generation number, and later generations take precedence.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from trendweave.sources.rules import rules_version
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming.runner import checkpoint_folder
from trendweave.tables import Table

logger = logging.getLogger(__name__)

_BATCH_BITS = 40


@dataclass(frozen=True)
class Generation:
    """One computation of a table from the first response onward. ``rules`` is the rules version it started with."""

    table_name: str
    number: int
    rules: int

    @property
    def job_name(self) -> str:
        return f"{self.table_name}-{self.number}" if self.number else self.table_name

    def rank(self, batch_id: int) -> int:
        return (self.number << _BATCH_BITS) + batch_id


def resume_or_start_generation(
    warehouse: Warehouse, table: Table, full_refresh: bool
) -> Generation:
    """Return the table's latest generation, or start a new one if ``full_refresh`` is set or the checkpoint is lost."""
    files = warehouse.files
    metadata_folder = f"{warehouse.root}/_generations/{table.name}"
    current_rules_version = rules_version(warehouse)
    metadata = files.read_latest(metadata_folder)
    generation = (
        Generation(**metadata)
        if metadata
        else Generation(table.name, 0, current_rules_version)
    )
    planned_batches = files.count_matching(
        checkpoint_folder(warehouse, generation.job_name), "offsets/[0-9]*"
    )
    if checkpoint_lost := bool(warehouse.parts(table)) and not planned_batches:
        logger.warning(
            "%s has no checkpoint, and is counted again from all responses", table.name
        )
    if full_refresh or checkpoint_lost:
        generation = Generation(
            table.name, generation.number + 1, current_rules_version
        )
    elif generation.rules != current_rules_version:
        logger.warning(
            "%s was begun under other keywords or another lexicon; recount it",
            table.name,
        )
    if vars(generation) != metadata:
        files.write_next(metadata_folder, vars(generation))
    return generation

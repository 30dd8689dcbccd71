"""Cached daily aggregates of a warehouse table, recomputed only for partitions that have changed.

A summary has one row per day regardless of data volume, so it is stored as a single small file.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.dates import in_date_range, utc_date
from trendweave.sources.parts import next_stamp
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table

SUMMARY_DAY = "summarised_day"


@dataclass(frozen=True)
class DaySummary:
    """Daily ``aggregates`` over the rows matching ``where``. Both must depend only on the row data."""

    warehouse: Warehouse
    table: Table
    aggregates: Mapping[str, Column]
    where: str | None = None

    def known(self) -> tuple[pa.Table | None, set[date]]:
        """Return the valid cached rows (None if there is no cache) and the stale dates, without scanning the table."""
        return self._known(self._stamps())

    def updated(self) -> pa.Table:
        """Refresh the summary and return one row per date with matching data. Only stale partitions are read."""
        stamps = self._stamps()
        cached_summary, stale_dates = self._known(stamps)
        if cached_summary is not None and not stale_dates:
            return cached_summary
        df = self.warehouse.read(self.table, stale_dates).filter(self.where or "true")
        by_day = df.groupBy(self.table.partition_column().alias(SUMMARY_DAY))
        recomputed = by_day.agg(
            *(aggregate.alias(name) for name, aggregate in self.aggregates.items())
        ).toArrow()
        summary = (
            recomputed
            if cached_summary is None
            else pa.concat_tables(
                [cached_summary, recomputed], promote_options="permissive"
            )
        )
        metadata = {
            "stamps": json.dumps({str(day): stamp for day, stamp in stamps.items()})
        }
        path = f"{self._folder}/{next_stamp()}.parquet"
        self.warehouse.files.write_new_table(
            path, summary.replace_schema_metadata(metadata)
        )
        return summary

    @cached_property
    def _folder(self) -> str:
        """The cache folder, keyed by a hash of the definition so that changing it invalidates the cache."""
        definition = repr([self.where, *self.aggregates.items()]).encode()
        return f"{self.warehouse.root}/_summaries/{self.table.name}/{hashlib.sha256(definition).hexdigest()[:24]}"

    def _stamps(self) -> dict[date | None, int]:
        return {part.day: part.stamp for part in self.warehouse.parts(self.table)}

    def _known(
        self, stamps: Mapping[date | None, int]
    ) -> tuple[pa.Table | None, set[date]]:
        if not (versions := self.warehouse.files.matching(self._folder, "*.parquet")):
            return None, set(stamps)
        cached_summary = self.warehouse.files.read_table(max(versions))
        cached_stamps = json.loads(cached_summary.schema.metadata[b"stamps"])
        unchanged_dates = {
            day for day, stamp in stamps.items() if cached_stamps.get(str(day)) == stamp
        }
        valid_mask = pa.array(
            [day in unchanged_dates for day in cached_summary[SUMMARY_DAY].to_pylist()],
            pa.bool_(),
        )
        return cached_summary.filter(valid_mask), stamps.keys() - unchanged_dates


def load_date_summary(warehouse: Warehouse, snapshot_table: Table) -> DaySummary:
    """Return a summary of each snapshot partition's load dates, which may be weeks after the snapshot date."""
    return DaySummary(
        warehouse,
        snapshot_table,
        {"loaded_on": F.collect_set(utc_date("extracted_at"))},
    )


def read_by_load_date(
    warehouse: Warehouse,
    snapshot_table: Table,
    start_date: date,
    end_date: date | None = None,
) -> DataFrame:
    """Read the rows loaded on a date or within a date range, regardless of snapshot date.

    The scan is pruned to the partitions that match in ``load_date_summary``, plus any missing or stale there.
    """
    df = warehouse.read(snapshot_table).filter(
        in_date_range("extracted_at", start_date, end_date)
    )
    cached_summary, stale_dates = load_date_summary(warehouse, snapshot_table).known()
    if cached_summary is None:
        return df
    matching_dates = (
        row[SUMMARY_DAY]
        for row in cached_summary.to_pylist()
        if any(
            start_date <= day <= (end_date or start_date) for day in row["loaded_on"]
        )
    )
    return df.filter(
        snapshot_table.partition_column().isin(*matching_dates, *stale_dates)
    )

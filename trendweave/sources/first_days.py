"""Index of each entity's first snapshot date, so lookbacks for new entities avoid scanning the full history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table


@dataclass(frozen=True)
class FirstSeenIndex:
    """An index table called ``name`` with the first date each id had a snapshot passing the ``chosen`` filter.

    Its size scales with the number of entities, not days. It is append-only, so an id stays indexed
    after its snapshots are deleted; this causes an unnecessary lookup but never a wrong result.
    """

    warehouse: Warehouse
    name: str
    snapshots: Table
    chosen: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            {"id": self.snapshots.columns["id"], "first_day": "date"},
            partition="first_day",
        )

    def seen_before(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` may have a snapshot before their ``run_date``.

        Changes to an attached table cannot be detected, so in that case all rows are returned.
        """
        if self.warehouse.definition(self.snapshots.name) is None:
            return df
        self.update()
        index_df = self.warehouse.read(self.table)
        return df.join(
            index_df,
            (df.id == index_df.id) & (index_df.first_day < df.run_date),
            "left_semi",
        )

    def update(self) -> None:
        """Index the partitions written since the last update. An interrupted update is safely redone."""
        files = self.warehouse.files
        state_folder = f"{self.warehouse.root}/_summaries/{self.name}"
        indexed_stamps = files.read_latest(state_folder) or {}
        current_stamps = {
            part.day: part.stamp for part in self.warehouse.parts(self.snapshots)
        }
        if not (
            changed_days := [
                day
                for day, stamp in current_stamps.items()
                if indexed_stamps.get(str(day)) != stamp
            ]
        ):
            return
        df = self.chosen(self.warehouse.read(self.snapshots, changed_days))
        first_seen_df = df.groupBy("id").agg(F.min("run_date").alias("first_day"))
        index_df = self.warehouse.read(self.table)
        is_indexed = (first_seen_df.id == index_df.id) & (
            index_df.first_day <= first_seen_df.first_day
        )
        self.warehouse.append(
            self.table, first_seen_df.join(index_df, is_indexed, "left_anti")
        )
        files.write_next(
            state_folder, {str(day): stamp for day, stamp in current_stamps.items()}
        )

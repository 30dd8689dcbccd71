"""Streaming counts and means over the latest record per key, backed by Spark's state store.

Each micro-batch looks up state only for its own keys. When a record is superseded, it is retracted from
the totals, which are themselves a streaming sum. The aggregation needs no table reads or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendweave.functions.statistics import snap_to_thresholds
from trendweave.operators.merge import build_changes
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming import runner
from trendweave.streaming.generations import resume_or_start_generation
from trendweave.tables import Table

# Sum as decimals so that retracting a record restores the previous total exactly.
_VALUE_TYPE = "decimal(28,16)"


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregation that maintains the ``totals`` table from the latest record per group and ``entity``.

    Attributes:
        values: Additional columns referenced by the counts and means.
        counts: Maps each count column to the SQL predicate that selects the records to count.
        means: Maps each mean column to the SQL expression to average, ignoring nulls.
    """

    totals: Table
    entity: tuple[str, ...]
    values: tuple[str, ...]
    counts: Mapping[str, str]
    means: Mapping[str, str]

    def start(
        self,
        records_df: DataFrame,
        order_cols: Sequence[str],
        warehouse: Warehouse,
        every: str | None,
        full_refresh: bool = False,
    ) -> StreamingQuery:
        """Start a query that updates the table. Each micro-batch writes the groups it changed, versioned by batch ID.

        Args:
            full_refresh: Reprocess all records, which also happens if the checkpoint is lost. The table stays readable
                during the refresh, and groups with no records left in the stream keep their existing totals.
        """
        terms = self._terms()
        generation = resume_or_start_generation(warehouse, self.totals, full_refresh)
        sum_exprs = (
            F.sum(F.when(F.col("withdrawn"), -term).otherwise(term)).alias(name)
            for name, term in terms.items()
        )
        changelog_df = latest_record_changes(
            records_df, (*self.totals.key, *self.entity), self.values, order_cols
        )
        totals_df = (
            changelog_df.groupBy(*self.totals.key)
            .agg(*sum_exprs)
            .withColumns({name: _mean_from_totals(name) for name in self.means})
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes_df = build_changes(
                batch_df.withColumn("batch", F.lit(generation.rank(batch_id))),
                self.totals,
                ["batch"],
            )
            warehouse.add_changes(self.totals, changes_df)

        warehouse.create(self.totals)
        return runner.start(
            totals_df, generation.job_name, warehouse, write_batch, every
        )

    def _terms(self) -> dict[str, Column]:
        """Return expressions for a single record's contribution to each sum."""
        terms = {
            name: F.when(F.expr(condition), 1).otherwise(0)
            for name, condition in self.counts.items()
        }
        for name, value_expr in self.means.items():
            terms[f"{name}_sum"] = F.expr(value_expr).cast(_VALUE_TYPE)
            terms[f"{name}_n"] = F.expr(value_expr).isNotNull().cast("int")
        return terms


def latest_record_changes(
    records_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return a changelog stream of each key's latest record: new values, plus old values flagged as ``withdrawn``.

    Duplicates and records older by ``order_cols`` than one already seen produce no output, however late
    they arrive. Ties on ``order_cols`` are broken in favour of the record with the greater values.

    The stream must run in update mode, where an aggregation emits one row per key in each micro-batch.
    Aggregations do not expose the value they replaced, so three are chained. The first keeps the latest
    record and pre-aggregates hot keys before the only shuffle. The second counts the batches that
    contain the key. The third keeps the latest record as of the most recent odd-numbered and
    even-numbered of those batches: one is the current record, and the other the record before this batch.
    """
    record_struct = F.struct(*order_cols, F.struct(*value_cols).alias("values"))
    latest_df = records_df.groupBy(F.struct(*key_cols).alias("key")).agg(
        F.max(record_struct).alias("last")
    )
    parity_df = latest_df.groupBy("key").agg(
        F.max("last").alias("last"), (F.count("*") % 2 == 1).alias("is_odd")
    )
    latest_odd, latest_even = (
        F.max(F.when(condition, F.col("last")))
        for condition in (F.col("is_odd"), ~F.col("is_odd"))
    )
    versions_df = parity_df.groupBy("key").agg(
        F.greatest(latest_odd, latest_even)["values"].alias("new"),
        F.when(
            latest_even.isNotNull(), F.least(latest_odd, latest_even)["values"]
        ).alias("old"),
    )
    changed_df = versions_df.filter(~F.col("new").eqNullSafe(F.col("old")))
    exploded_df = changed_df.select(
        "key", F.posexplode(F.array("new", "old")).alias("side", "values")
    )
    return exploded_df.filter(F.col("values").isNotNull()).select(
        "key.*", "values.*", (F.col("side") == 1).alias("withdrawn")
    )


def _mean_from_totals(name: str) -> Column:
    return snap_to_thresholds(
        F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n"))
    )

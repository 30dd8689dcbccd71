"""Upserts where insert-only columns keep their first value and updatable columns take the latest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.logic import all_of
from trendweave.tables import Table

# For each key, the row with the lowest INSERT_RANK supplies the insert-only columns and the row with
# the highest UPDATE_RANK supplies the updatable columns. Rows with null ranks sort first.
INSERT_RANK = "kept_rank"
UPDATE_RANK = "refreshed_rank"
_RANK_TYPE = "array<bigint>"


def with_stored_ranks(table: Table) -> Table:
    """Return ``table`` with two rank columns that track each row's source records.

    Merges into it are idempotent and independent of batch arrival order. Readers of the base table
    do not see the rank columns, and rows written without them are treated as the oldest.
    """
    return replace(
        table,
        columns={**table.columns, INSERT_RANK: _RANK_TYPE, UPDATE_RANK: _RANK_TYPE},
    )


def merge(
    target_df: DataFrame,
    batch_df: DataFrame,
    table: Table,
    order_by: Sequence[str] = (),
    latest_only: bool = False,
) -> DataFrame:
    """Upsert a batch into the target as if applied one record at a time, returning one row per key.

    New keys are inserted in full. Existing keys have only ``table.refreshed`` overwritten, even by nulls.

    Args:
        order_by: Integer columns that order the batch's records within each key.
        latest_only: Apply only each key's latest record, so it also supplies a new key's insert-only columns.
    """
    return apply_changes(
        target_df, build_changes(batch_df, table, order_by, latest_only), table
    )


def build_changes(
    batch_df: DataFrame,
    table: Table,
    order_by: Sequence[str] = (),
    latest_only: bool = False,
) -> DataFrame:
    """Reduce a batch to one ranked change per key."""
    order_columns = [F.col(column) for column in order_by] or [F.lit(0)]
    ascending_rank = F.array(*order_columns).cast(_RANK_TYPE)
    descending_rank = F.array(*map(F.bitwise_not, order_columns)).cast(_RANK_TYPE)
    ranks = {
        INSERT_RANK: descending_rank if latest_only else ascending_rank,
        UPDATE_RANK: ascending_rank,
    }
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name not in batch_df.columns
    }
    return combine_changes(batch_df.withColumns(missing_columns | ranks), table)


def combine_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Combine changes into one per key. Map-side partial aggregation keeps hot keys cheap."""
    return (
        changes_df.groupBy(*table.key)
        .agg(
            F.min_by(
                F.struct(*_insert_only_columns(table), INSERT_RANK), INSERT_RANK
            ).alias("kept"),
            F.max_by(F.struct(*table.refreshed, UPDATE_RANK), UPDATE_RANK).alias(
                "refreshed"
            ),
        )
        .select(*table.key, "kept.*", "refreshed.*")
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Upsert one change per key. The target is never aggregated, and is not shuffled for small change sets."""
    old_df = _with_ranks(target_df).alias("old")
    new_df = changes_df.alias("new")
    updated_df = old_df.join(new_df, _join_condition(table), "left").selectExpr(
        *_build_merge_expressions(table, is_new="false")
    )
    return updated_df.unionByName(
        new_df.join(old_df, _join_condition(table), "left_anti").select(*table.columns)
    )


def merge_changes(
    target_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Upsert like ``apply_changes``, using a full outer join that scans each side once and suits any change volume.

    Each row also has a ``was_stored`` flag and a ``change`` struct, which is null if the key has no change.
    """
    old_df = _with_ranks(target_df).withColumn("present", F.lit(True)).alias("old")
    new_df = changes_df.withColumn("present", F.lit(True)).alias("new")
    return old_df.join(new_df, _join_condition(table), "full").selectExpr(
        *_build_merge_expressions(table, is_new="old.present IS NULL"),
        "old.present IS NOT NULL AS was_stored",
        "if(new.present, struct(new.*), NULL) AS change",
    )


def _with_ranks(target_df: DataFrame) -> DataFrame:
    missing_ranks = [
        rank for rank in (INSERT_RANK, UPDATE_RANK) if rank not in target_df.columns
    ]
    return target_df.withColumns(
        dict.fromkeys(missing_ranks, F.lit(None).cast(_RANK_TYPE))
    )


def _build_merge_expressions(table: Table, is_new: str) -> list[str]:
    # Wrap the ranks in structs so that a null rank compares lowest.
    is_later = f"{is_new} OR struct(new.{UPDATE_RANK}) > struct(old.{UPDATE_RANK})"
    is_earlier = f"{is_new} OR new.{INSERT_RANK} < old.{INSERT_RANK}"
    overwrite_conditions = dict.fromkeys(table.key, is_new) | dict.fromkeys(
        (*table.refreshed, UPDATE_RANK), is_later
    )
    return [
        f"if({overwrite_conditions.get(name, is_earlier)}, new.`{name}`, old.`{name}`) AS `{name}`"
        for name in table.columns
    ]


def _join_condition(table: Table) -> Column:
    """Match keys null-safely, or with plain equality where keys are never null so the join can reuse hash partitioning."""
    equality_op = "=" if table.snapshots else "<=>"
    return all_of(
        F.expr(f"old.`{column}` {equality_op} new.`{column}`") for column in table.key
    )


def _insert_only_columns(table: Table) -> list[str]:
    excluded_columns = {*table.key, *table.refreshed, INSERT_RANK, UPDATE_RANK}
    return [column for column in table.columns if column not in excluded_columns]

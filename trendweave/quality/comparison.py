"""Reconciliation checks that compare a table with a baseline, another table or its previous snapshot.

These checks only warn; they never fail a run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.logic import all_of
from trendweave.functions.statistics import percentage
from trendweave.operators.relational import union_with_label
from trendweave.quality.checks import PASS, WARNING
from trendweave.runtime import checkpoint

logger = logging.getLogger(__name__)

BASELINE_ROWS = 50
COMPARISON_TYPES = ("count", "keys")

_SIDE = "compared_side"
_BUCKET = "compared_bucket"
_DIFFERS = "compared_bucket_differs"
_VALUES = "compared_values"
_COUNTS = ("source_count", "target_count")

# Number of hash buckets per date in the key. The total is also capped so that the IDs of
# mismatched buckets take at most 8 MB and can be broadcast.
_BUCKETS_PER_DATE, _MAX_BUCKETS = 2**12, 2**20


def check_count_baseline(table: DataFrame, baseline: int = BASELINE_ROWS) -> DataFrame:
    """Return one row with the table's row count and whether it is below the baseline, logging a warning if so."""
    count_df = checkpoint(
        table.agg(
            F.count("*").alias("source_count"),
            F.lit(baseline).cast("bigint").alias("baseline_count"),
            (F.count("*") < baseline).alias("below_baseline"),
        )
    )
    warn_below_baseline(count_df.first().source_count, baseline)
    return count_df


def warn_below_baseline(rows: int, baseline: int = BASELINE_ROWS) -> None:
    if rows < baseline:
        logger.warning("Only %d rows, against a baseline of %d", rows, baseline)


def compare_tables(
    source: DataFrame,
    target: DataFrame,
    comparison: str = "count",
    keys: Sequence[Sequence[str]] = (("id",),),
    tolerance_percentage: float = 5,
    source_key: Sequence[str] = (),
) -> DataFrame:
    """Reconcile two tables, and log a warning if their row counts differ by more than the tolerance.

    The ``count`` comparison returns one row with both row counts. The ``keys`` comparison returns one row
    per set of key columns, adding the number of distinct source-only, target-only and shared keys. Key
    comparison is null-safe.

    Keys are first compared by hash bucket digest, which shuffles only the digests. Keys in mismatched
    buckets are then unioned and grouped, so duplicate keys cause no fan-out.

    Args:
        source_key: A unique key of the source, if it has one. For a comparison key that does not include
            these columns, source keys in matching buckets must also be grouped to get a distinct count.
    """
    if comparison not in COMPARISON_TYPES:
        raise ValueError(
            f"Unknown comparison {comparison!r}; choose from {', '.join(COMPARISON_TYPES)}"
        )
    if comparison == "count":
        counts_df = _union_source_and_target(source, target, ()).agg(
            *_side_count_aggregates()
        )
        comparison_df = counts_df.select(
            "*", *_row_count_difference(tolerance_percentage)
        )
    else:
        results_by_key = {
            ",".join(key): _compare_keys(
                source, target, key, source_key, tolerance_percentage
            )
            for key in keys
        }
        comparison_df = union_with_label(results_by_key, "key_columns")
    comparison_df = checkpoint(comparison_df)
    first_row = comparison_df.first()
    if first_row.status == WARNING:
        logger.warning(
            "The source has %d rows and the target %d",
            first_row.source_count,
            first_row.target_count,
        )
    return comparison_df


def compare_values(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    source_key: Sequence[str] = (),
) -> DataFrame:
    """For each common non-key column, count the shared keys and those with mismatched values.

    A duplicate key is a mismatch unless all of its rows have the same value. Comparison is null-safe.

    Args:
        source_key: A unique key of the source, if it has one. If ``key`` includes these columns, rows are
            first compared by hash bucket digest, and only mismatched buckets are shuffled.
    """
    value_columns = [
        column
        for column in source.columns
        if column not in key and column in target.columns
    ]
    if _is_unique_key(key, source_key):
        matched_key_count, remaining_df = _prefilter_values_by_digest(
            source, target, key, value_columns
        )
    else:
        matched_key_count, remaining_df = 0, _union_source_and_target(
            source, target, [*key, *value_columns]
        )

    equality_flags = (
        _all_equal_null_safe(name).alias(name) for name in (_SIDE, *value_columns)
    )
    shared_keys_df = (
        remaining_df.groupBy(*key).agg(*equality_flags).filter(~F.col(_SIDE))
    )
    counts = [
        F.struct(
            F.lit(name), F.count("*") + matched_key_count, F.count_if(~F.col(name))
        )
        for name in value_columns
    ]
    return shared_keys_df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts").alias("column_name", "shared_keys", "differing_keys")
    )


def diff_by_key(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row for each key whose rows differ between the two tables, in values or in duplicate counts.

    ``difference`` is ``source_only``, ``target_only``, ``changed``, or ``repeated`` if the key's rows are
    identical and only their counts differ. The counts are in ``source_count`` and ``target_count``. For a
    changed key, ``changed_columns`` lists the columns that vary across its rows, in alphabetical order.

    Columns missing from either table are ignored, and comparison is null-safe, including for keys. Only rows
    in buckets with mismatched digests are shuffled, and duplicate rows are pre-aggregated before the shuffle.
    """
    value_columns = sorted(
        column
        for column in source.columns
        if column not in key and column in target.columns
    )
    _, bucketed_df = _compare_bucket_digests(source, target, key, value_columns)
    row_counts_df = (
        bucketed_df.filter(_DIFFERS)
        .groupBy(*key, F.struct(*value_columns).alias(_VALUES))
        .agg(*_side_count_aggregates())
    )
    source_count, target_count = (F.sum(count) for count in _COUNTS)
    is_shared = (source_count > 0) & (target_count > 0)
    changed_name_exprs = [
        F.when(is_shared & ~_all_equal_null_safe(F.col(_VALUES)[name]), name)
        for name in value_columns
    ]
    changed_columns = F.array_compact(
        F.array(*changed_name_exprs).cast("array<string>")
    )
    difference = (
        F.when(target_count == 0, "source_only")
        .when(source_count == 0, "target_only")
        .when(F.size(changed_columns) > 0, "changed")
        .otherwise("repeated")
    )
    diff_df = row_counts_df.groupBy(*key).agg(
        F.when(
            F.bool_or(F.col("source_count") != F.col("target_count")), difference
        ).alias("difference"),
        *(F.sum(count).alias(count) for count in _COUNTS),
        changed_columns.alias("changed_columns"),
    )
    return diff_df.dropna(subset="difference")


def row_hash(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of each row's values in ``columns``."""
    # xxhash64 skips nulls, so also hash their positions, both in the row and within nested values.
    nested_columns = [
        name
        for name, dtype in rows.select(*columns).dtypes
        if dtype.startswith(("array", "struct"))
    ]
    return F.xxhash64(
        *columns, *map(F.isnull, columns), *map(F.to_json, nested_columns)
    )


def compare_periods(
    snapshots: DataFrame, tolerance_percentage: float = 75
) -> DataFrame:
    """Compare each daily snapshot with the previous one by row count and by new and dropped IDs.

    A single pass counts each day's IDs by the date they were last seen. Everything else is computed from
    that summary, whose row count is at most the number of dates squared.
    """
    last_seen = F.lag("run_date").over(Window.partitionBy("id").orderBy("run_date"))
    daily_counts_df = (
        snapshots.select("run_date", last_seen.alias("last_seen"))
        .groupBy("run_date", "last_seen")
        .agg(F.count("*").alias("ids"))
        .groupBy("run_date")
        .agg(
            F.sum("ids").alias("source_count"),
            F.max("last_seen").alias("nearest_sighting"),
            F.max_by("ids", "last_seen").alias("ids_from_then"),
        )
    )
    date_window = Window.orderBy("run_date")
    retained_count = F.when(
        F.col("nearest_sighting") == F.col("previous_date"), F.col("ids_from_then")
    ).otherwise(0)
    return (
        daily_counts_df.withColumn("previous_date", F.lag("run_date").over(date_window))
        .withColumn("target_count", F.lag("source_count").over(date_window))
        .dropna(subset="previous_date")
        .select(
            "run_date",
            "previous_date",
            "source_count",
            "target_count",
            *_row_count_difference(tolerance_percentage),
            (F.col("source_count") - retained_count).alias("new_ids"),
            (F.col("target_count") - retained_count).alias("dropped_ids"),
        )
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return union_with_label(
        {"source": source.select(*columns), "target": target.select(*columns)}, _SIDE
    )


def _side_count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col(_SIDE) == side).alias(f"{side}_count")
        for side in ("source", "target")
    ]


def _all_equal_null_safe(value: Column | str) -> Column:
    """Check that all values in a group are equal. The struct wrapper stops min and max from skipping nulls."""
    return F.min(F.struct(value)) == F.max(F.struct(value))


def _compare_keys(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    source_key: Sequence[str],
    tolerance: float,
) -> DataFrame:
    matched_buckets_df, remaining_df = _prefilter_keys_by_digest(
        source, target, key, _is_unique_key(key, source_key)
    )
    in_source = F.col("source_count") > 0
    in_target = F.col("target_count") > 0
    categories = {
        "source_only_keys": ~in_target,
        "target_only_keys": ~in_source,
        "shared_keys": in_source & in_target,
    }
    totals = [F.zeroifnull(F.sum(count)).alias(count) for count in _COUNTS]
    key_counts_df = (
        remaining_df.groupBy(*key).agg(*totals).select(*_COUNTS, F.lit(1).alias("keys"))
    )
    return (
        matched_buckets_df.unionByName(key_counts_df)
        .agg(
            *totals,
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col("keys")))).alias(name)
                for name, condition in categories.items()
            ),
        )
        .select(*_COUNTS, *_row_count_difference(tolerance), *categories)
    )


def _prefilter_keys_by_digest(
    source: DataFrame, target: DataFrame, key: Sequence[str], is_unique: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets resolved by digest alone, with their ``keys`` count, and the rows that still need grouping.

    Both DataFrames include the number of source and target rows that each record represents.
    """
    digests_df, bucketed_df = _compare_bucket_digests(source, target, key)
    in_source = F.col(_SIDE) == "source"
    bucket_differs = F.col(_DIFFERS)
    remaining_df = bucketed_df.filter(
        bucket_differs if is_unique else bucket_differs | in_source
    )
    counts = in_source.cast("long").alias("source_count"), (
        ~in_source | ~bucket_differs
    ).cast("long").alias("target_count")
    matched_buckets_df = digests_df.filter(F.col("is_equal") & F.lit(is_unique))
    return matched_buckets_df.select(
        *_COUNTS, F.col("source_count").alias("keys")
    ), remaining_df.select(*key, *counts)


def _prefilter_values_by_digest(
    source: DataFrame, target: DataFrame, key: Sequence[str], values: Sequence[str]
) -> tuple[int, DataFrame]:
    """Return the number of unique source keys in matching buckets, and the rows in mismatched buckets."""
    digests_df, bucketed_df = _compare_bucket_digests(source, target, key, values)
    return digests_df.filter("is_equal").agg(
        F.zeroifnull(F.sum("source_count"))
    ).first()[0], bucketed_df.filter(_DIFFERS)


def _compare_bucket_digests(
    source: DataFrame, target: DataFrame, key: Sequence[str], values: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return per-bucket row counts with an ``is_equal`` flag, and all rows flagged by whether their bucket differs.

    A digest is the sum of the hashes of keys and ``values``, so duplicate rows do not cancel out.
    """
    columns = [*key, *values]
    hash_value = row_hash(source, columns)
    date_columns = [
        name for name, dtype in source.select(*key).dtypes if dtype == "date"
    ]
    bucket = F.pmod(
        F.xxhash64(*date_columns, F.pmod(F.hash(*key), F.lit(_BUCKETS_PER_DATE))),
        F.lit(_MAX_BUCKETS),
    )
    bucketed_df = _union_source_and_target(source, target, columns).withColumn(
        _BUCKET, bucket
    )
    in_source = F.col(_SIDE) == "source"
    hash_halves = F.shiftright(hash_value, 32), F.shiftright(
        F.shiftleft(hash_value, 32), 32
    )
    deltas = [
        F.try_sum(F.when(in_source, term).otherwise(-term))
        for term in (F.lit(1), *hash_halves)
    ]
    is_equal = all_of(delta.eqNullSafe(0) for delta in deltas).alias("is_equal")
    digests_df = checkpoint(
        bucketed_df.groupBy(_BUCKET).agg(*_side_count_aggregates(), is_equal)
    )

    mismatched_buckets_df = F.broadcast(
        digests_df.filter(~F.col("is_equal")).select(
            _BUCKET, F.lit(True).alias(_DIFFERS)
        )
    )
    return digests_df, bucketed_df.join(
        mismatched_buckets_df, _BUCKET, "left"
    ).withColumn(_DIFFERS, F.col(_DIFFERS).isNotNull())


def _is_unique_key(key: Sequence[str], source_key: Sequence[str]) -> bool:
    return bool(source_key) and set(source_key) <= set(key)


def _row_count_difference(tolerance: float) -> tuple[Column, Column]:
    """Return the row count difference as a percentage of the target (null if the target is empty) and its status."""
    abs_diff = F.abs(F.col("source_count") - F.col("target_count"))
    diff_pct = percentage(abs_diff, F.col("target_count"))
    status = F.when((abs_diff == 0) | (diff_pct <= tolerance), PASS).otherwise(WARNING)
    return diff_pct.alias("difference_percentage"), status.alias("status")

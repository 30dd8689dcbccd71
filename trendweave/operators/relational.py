"""General-purpose relational operators that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Values per block in a running total. For a 32-bit range, the block count is at most the block width.
_BLOCK_WIDTH = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with ``union_all``, adding each one's name in a leading ``label_column``."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def one_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Select constant expressions from a single row. A generator expression may expand it to several."""
    return spark.range(1, numPartitions=1).select(*columns)


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For this filter pattern with ``k`` up to 1,000, Spark limits each group to ``k`` rows per task
    before the shuffle, so a skewed group is never sent to a single task in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order_by``, with all its columns."""
    return top_per_group(df, by, order_by, 1).drop("position")


def last_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order_by``, with all its columns."""
    return first_per_group(df, by, [F.desc(column) for column in order_by])


def earliest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the earliest snapshot of each entity."""
    return first_per_group(snapshots_df, ["id"], ["run_date"])


def latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot of each entity."""
    return last_per_group(snapshots_df, ["id"], ["run_date"])


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a leading 1-based ``position``. The limit is applied before numbering."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate grouped by the join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key and would be joined without one, so it is
    rebalanced first. It is still broadcast if it turns out to be small.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)


def with_running_total(
    counts_df: DataFrame,
    by: Sequence[str],
    value_column: str,
    weight_column: str,
    block_width: float = _BLOCK_WIDTH,
) -> DataFrame:
    """Add ``below``, the cumulative weight of smaller values in the group, and ``total``, the group's total weight.

    ``counts_df`` must have one row per group and value, with no nulls. Weights are summed within
    blocks and then across blocks, so no task sorts an entire group.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    binned_df = counts_df.withColumn(
        "block", F.floor(F.col(value_column) / block_width)
    )
    group_window = Window.partitionBy(*by)
    block_totals_df = (
        binned_df.groupBy(*by, "block")
        .agg(F.sum(weight_column).alias("block_weight"))
        .select(
            *by,
            "block",
            F.sum("block_weight")
            .over(group_window.orderBy("block").rowsBetween(*preceding_frame))
            .alias("below_block"),
            F.sum("block_weight").over(group_window).alias("total"),
        )
    )
    block_running_sum = F.sum(weight_column).over(
        Window.partitionBy(*by, "block")
        .orderBy(value_column)
        .rowsBetween(*preceding_frame)
    )
    return (
        binned_df.join(block_totals_df, [*by, "block"])
        .withColumn(
            "below",
            F.coalesce("below_block", F.lit(0))
            + F.coalesce(block_running_sum, F.lit(0)),
        )
        .drop("block", "below_block")
    )


def exact_median(
    counts_df: DataFrame, by: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a frequency table of integer values."""
    cumulative_df = with_running_total(counts_df, by, value_column, weight_column)

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("below") <= rank) & (
            rank < F.col("below") + F.col(weight_column)
        )
        return F.max(F.when(contains_rank, F.col(value_column).cast("double")))

    lower_rank = F.shiftright(F.col("total") - 1, 1)
    upper_rank = F.shiftright("total", 1)
    return cumulative_df.groupBy(*by).agg(
        ((get_value_at_rank(lower_rank) + get_value_at_rank(upper_rank)) / 2).alias(
            "median"
        )
    )


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    date_column: str,
    value_column: str,
    periods: Mapping[str, tuple[int | None, int]],
) -> DataFrame:
    """Add to each left row the latest non-null ``value_column`` for its key within periods relative to its date.

    ``periods`` maps each new column to inclusive (start, end) day offsets; a start of None is unbounded.
    Both inputs must have at most one row per key and date. They are unioned and windowed in date
    order, which avoids joining each left row to its key's full history.
    """
    matched_history_df = history_df.select(
        join_key, date_column, F.col(value_column).alias("known")
    ).join(left_df.select(join_key), join_key, "left_semi")
    timeline_df = union_all(
        [left_df.withColumn("is_probe", F.lit(True)), matched_history_df]
    )
    date_window = Window.partitionBy(join_key).orderBy(F.unix_date(date_column))
    as_of_columns = {
        name: F.last("known", ignorenulls=True).over(
            date_window.rangeBetween(
                Window.unboundedPreceding if start is None else start, end
            )
        )
        for name, (start, end) in periods.items()
    }
    return (
        timeline_df.withColumns(as_of_columns)
        .filter("is_probe")
        .select(*left_df.columns, *periods)
    )

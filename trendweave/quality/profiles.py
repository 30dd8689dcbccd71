"""Daily distribution profiles that reveal what a fixed threshold or a single mean would miss."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.functions.statistics import TOLERANCE
from trendweave.operators.relational import union_all
from trendweave.runtime import checkpoint

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Decimal precisions are low enough for Spark to multiply these types without losing scale.
_PERCENTAGE = "decimal(10,4)"
_COUNT = "decimal(15,0)"
_SUM = "decimal(25,4)"
_SUM_OF_SQUARES = "decimal(37,8)"


def daily_percentiles(
    snapshots_df: DataFrame, column: str, accuracy: int = 2_000
) -> DataFrame:
    """Approximate daily p50, p90 and p99. Each is one of the day's n values, with rank error up to n / ``accuracy``."""
    percentiles = F.percentile_approx(
        F.col(column).cast("double"), list(PERCENTILES.values()), accuracy
    )
    return (
        snapshots_df.filter(F.col(column).isNotNull())
        .groupBy("run_date")
        .agg(
            F.count("*").alias("value_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def clip_outliers(
    snapshots_df: DataFrame, column: str, num_stddevs: float = 3
) -> DataFrame:
    """Sigma-clip each day's percentages until convergence and summarize the remaining values.

    ``rounds`` counts the iterations that removed outliers. The inliers always form an interval, so the only
    state is two bounds per day. These are small enough to broadcast and join to a histogram of the values,
    so the snapshots are read once and a large day's rows are never collected in a single task.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one deviation could drop all of a day's values"
        )
    histogram_df = checkpoint(
        snapshots_df.filter(F.col(column).isNotNull())
        .groupBy("run_date", F.col(column).cast(_PERCENTAGE).alias("value"))
        .agg(F.count("*").cast(_COUNT).alias("times"))
    )
    bounded_df = histogram_df.withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    clip = _make_clipping_step(num_stddevs)
    converged_dfs = []
    for iteration in count():
        daily_stats_df = checkpoint(
            clip(bounded_df).withColumn("rounds", F.lit(iteration))
        )
        converged_dfs.append(daily_stats_df.filter("settled"))
        unconverged_df = daily_stats_df.filter(~F.col("settled")).select(
            "run_date", "low", "high"
        )
        if unconverged_df.isEmpty():
            break
        bounded_df = histogram_df.join(F.broadcast(unconverged_df), "run_date")
    return union_all(converged_dfs).select(
        "run_date",
        "kept_count",
        "outlier_count",
        "rounds",
        "kept_mean",
        "kept_min",
        "kept_max",
    )


def _make_clipping_step(num_stddevs: float) -> Callable[[DataFrame], DataFrame]:
    """Build a step that aggregates each day's values between ``low`` and ``high`` and tightens those bounds."""
    value, frequency = F.col("value"), F.col("times")
    is_inlier = value.between(F.col("low"), F.col("high"))
    aggregates = (
        F.sum(F.when(is_inlier, frequency)).cast("bigint").alias("kept_count"),
        F.sum(F.when(~is_inlier, frequency).otherwise(0))
        .cast("bigint")
        .alias("outlier_count"),
        F.sum(F.when(is_inlier, value * frequency)).cast(_SUM).alias("total"),
        F.sum(F.when(is_inlier, value * value * frequency))
        .cast(_SUM_OF_SQUARES)
        .alias("squares"),
        F.min(F.when(is_inlier, value)).alias("kept_min"),
        F.max(F.when(is_inlier, value)).alias("kept_max"),
    )
    n, total = F.col("kept_count"), F.col("total")
    mean = total.cast("double") / n
    # Center the exact decimal sums near the mean before casting to double, to avoid cancellation in the variance.
    center = mean.cast(_PERCENTAGE)
    shifted_total = (total - center * n.cast(_COUNT)).cast(_SUM)
    shifted_sum_sq = F.col("squares") - center * (total + shifted_total)
    variance = F.try_divide(
        shifted_sum_sq.cast("double") - F.pow(shifted_total, 2) / n, n - 1
    )
    margin = num_stddevs * F.sqrt(variance) + TOLERANCE
    updated_columns = {
        "kept_mean": mean,
        "low": F.greatest("low", mean - margin),
        "high": F.least("high", mean + margin),
    }
    has_converged = (F.col("kept_min") >= F.col("low")) & (
        F.col("kept_max") <= F.col("high")
    )

    def clip(bounded_df: DataFrame) -> DataFrame:
        stats_df = bounded_df.groupBy("run_date", "low", "high").agg(*aggregates)
        return stats_df.withColumns(updated_columns).withColumn(
            "settled", has_converged
        )

    return clip

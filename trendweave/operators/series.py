"""Correlations and trends of daily time series.

A series has one row per ``analysis_date``, and missing dates are not filled. Operators that take
``by`` analyse multiple series at once. Group size is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.statistics import (
    MIN_POINTS,
    pearson,
    round_half_away,
    snap_to_thresholds,
)
from trendweave.operators.relational import one_row, union_all

DATE_COLUMN = "analysis_date"

# Lookback for correlations and trends, not counting the current day.
LOOKBACK_DAYS = 30

# Maps each output name to its pair of input columns.
ColumnPairs = Mapping[str, tuple[str, str]]


def aggregate_trailing_windows(
    series_df: DataFrame,
    lookback_days: Column | int,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    day: str = DATE_COLUMN,
) -> DataFrame:
    """For each date in a series, aggregate over that date and the preceding ``lookback_days``.

    Aggregates may reference ``days_back``, the number of days from a row to the window's end date.
    """
    return (
        series_df.withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(*by, F.date_add(day, "days_back").alias(day))
        .agg(*aggregates, F.min("days_back").alias("nearest"))
        .filter(F.col("nearest") == 0)
        .drop("nearest")
    )


def with_rolling_correlations(
    series_df: DataFrame,
    pairs: ColumnPairs,
    lookback_days: int = LOOKBACK_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``data_points`` and each pair's correlation over a trailing window, rounded to 4 decimal places."""
    passthrough_columns = [
        F.min_by(column, "days_back").alias(column)
        for column in series_df.columns
        if column not in (*by, DATE_COLUMN)
    ]
    correlations = [
        round_half_away(pearson(x, y), 4).cast("decimal(5,4)").alias(name)
        for name, (x, y) in pairs.items()
    ]
    return aggregate_trailing_windows(
        series_df,
        lookback_days,
        [*passthrough_columns, F.count("*").alias("data_points"), *correlations],
        by,
    )


def with_time_axis(
    series_df: DataFrame,
    by: Sequence[str] = (),
    day: str = DATE_COLUMN,
    calendar: bool = False,
) -> DataFrame:
    """Add ``step``, the x-axis for trends: the row number in date order, or the epoch day if ``calendar`` is set."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(day))
    return series_df.withColumn("step", F.unix_date(day) if calendar else position)


def trend_slope(values: Column | str) -> Column:
    """Return the least-squares slope of ``values`` against ``step``."""
    return snap_to_thresholds(F.regr_slope(values, "step"))


def correlations_and_trends(
    series_df: DataFrame,
    pairs: ColumnPairs,
    trends: Mapping[str, str],
    by: Sequence[str] = (),
    calendar: bool = False,
) -> DataFrame:
    """Return one row per series with ``data_points``, each pair's correlation and each named column's trend.

    Correlations and trends are null if the series is too short. With ``calendar``, trends are per day, not per row.
    """
    has_enough_data = F.count("*") >= MIN_POINTS
    return (
        with_time_axis(series_df, by, calendar=calendar)
        .groupBy(*by)
        .agg(
            F.count("*").alias("data_points"),
            *(pearson(x, y).alias(name) for name, (x, y) in pairs.items()),
            *(
                F.when(has_enough_data, trend_slope(column)).alias(name)
                for name, column in trends.items()
            ),
        )
    )


def fit_lagged_regressions(
    series_df: DataFrame, pairs: ColumnPairs, lags: Sequence[int]
) -> DataFrame:
    """Regress each pair's second column on its first column, lagged by each of ``lags`` calendar days.

    Returns one row per ``pair`` and ``lag_days``, even with no observations, with ``data_points``,
    ``correlation`` and the regression ``slope``. An observation requires both dates and both values.
    The series is scanned once: both sides are aligned by grouping on the first column's date.
    """
    exploded_lags = F.explode(F.lit(list(lags))).alias("lag_days")
    null_value = F.lit(None).cast("double")

    def build_partial_point(pair: str, day: Column, x: Column, y: Column) -> Column:
        return F.struct(
            F.lit(pair).alias("pair"),
            day.alias("day"),
            x.cast("double").alias("x"),
            y.cast("double").alias("y"),
        )

    x_points = [
        build_partial_point(pair, F.col(DATE_COLUMN), F.col(x), null_value)
        for pair, (x, _) in pairs.items()
    ]
    y_points = [
        build_partial_point(
            pair, F.date_sub(DATE_COLUMN, "lag_days"), null_value, F.col(y)
        )
        for pair, (_, y) in pairs.items()
    ]
    points_df = (
        series_df.select("*", exploded_lags)
        .select("lag_days", F.inline(F.array(*x_points, *y_points)))
        .groupBy("pair", "lag_days", "day")
        .agg(F.max("x").alias("x"), F.max("y").alias("y"))
        .dropna(subset=["x", "y"])
    )
    pair_lag_grid_df = one_row(
        series_df.sparkSession, F.explode(F.lit(list(pairs))).alias("pair")
    ).select("*", exploded_lags)
    correlation = pearson("x", "y")
    return (
        union_all([points_df, pair_lag_grid_df])
        .groupBy("pair", "lag_days")
        .agg(
            F.count("x").alias("data_points"),
            snap_to_thresholds(correlation).alias("correlation"),
            F.when(correlation.isNotNull(), F.regr_slope("y", "x")).alias("slope"),
        )
    )

"""Coin performance metrics and comparisons of post mentions with price changes.

A coin has at most one snapshot per day, so a window partitioned by id is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.dates import in_trailing_days
from trendweave.functions.statistics import snap_to_thresholds
from trendweave.functions.text import distinct_matches
from trendweave.operators.relational import as_of_join, join_summary, union_all
from trendweave.operators.series import LOOKBACK_DAYS
from trendweave.runtime import checkpoint
from trendweave.tables import COIN_SNAPSHOTS, SNAPSHOT_KEY


def with_known_price(coins: DataFrame) -> DataFrame:
    """Return the snapshots with a positive price."""
    return coins.filter(F.col("current_price") > 0)


def compute_performance(
    coins: DataFrame, today: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each coin's recent return, log-return volatility and maximum drawdown, as fractions."""
    price = F.col("current_price")
    coin_window = Window.partitionBy("id").orderBy("run_date")
    peak = F.max(price).over(coin_window)
    returns = with_known_price(
        coins.filter(in_trailing_days("run_date", today, days))
    ).select(
        *SNAPSHOT_KEY,
        "ai_related",
        price,
        F.log(_ratio(price, F.lag(price).over(coin_window))).alias("log_return"),
        _ratio(peak - price, peak).alias("drawdown"),
    )
    first_price = F.min_by(price, "run_date")
    last_price = F.max_by(price, "run_date")
    return (
        returns.groupBy("id")
        .agg(
            F.max_by("ai_related", "run_date").alias("ai_related"),
            F.count("*").alias("days"),
            _ratio(last_price - first_price, first_price).alias("total_return"),
            F.stddev_samp("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("days") >= 2)
    )


def compute_market_index(coins: DataFrame, max_rise_pct: float = 1000) -> DataFrame:
    """Compute separate chain-linked price indexes for flagged and unflagged coins, with a base ``level`` of 100.

    Between consecutive loaded days, an index changes by the returns of its coins quoted on both days,
    weighted by their previous market caps. A missed day's change is thus included in the next loaded day.
    Quotes without a positive price and market cap are excluded, as are moves in either direction by more
    than a factor of ``1 + max_rise_pct / 100``. If no coins qualify, the level is unchanged.
    """
    coin_window = Window.partitionBy("id").orderBy("run_date")
    price = F.col("current_price")
    market_cap = F.col("market_cap").cast("double")
    max_ratio = 1 + max_rise_pct / 100
    loaded_days = coins.agg(F.sort_array(F.collect_set("run_date"))).scalar()
    price_ratios = (
        with_known_price(coins.filter(market_cap > 0))
        .withColumn("load", F.array_position(loaded_days, F.col("run_date")))
        .withColumn("ratio", _ratio(price, F.lag(price).over(coin_window)))
    )
    is_chained = (F.lag("load").over(coin_window) == F.col("load") - 1) & F.col(
        "ratio"
    ).between(1 / max_ratio, max_ratio)
    growth = F.sum(F.col("weight") * F.col("ratio")) / F.sum("weight")
    cumulative_window = Window.partitionBy("ai_related").orderBy("run_date")
    return (
        price_ratios.withColumn(
            "weight", F.when(is_chained, F.lag(market_cap).over(coin_window))
        )
        .groupBy("ai_related", "run_date")
        .agg(
            F.count("*").alias("coin_count"),
            F.sum(market_cap).alias("market_cap"),
            growth.alias("growth"),
        )
        .withColumn("change_percentage", (F.col("growth") - 1) * 100)
        .withColumn(
            "level",
            100 * F.product(F.coalesce("growth", F.lit(1))).over(cumulative_window),
        )
        .drop("growth")
    )


def count_mentions(posts: DataFrame, coins: DataFrame) -> DataFrame:
    """Count post titles containing ``$symbol`` per coin and day, with the same-day and next-day price changes.

    Coins that share a symbol each count all of its posts. Posts are aggregated by symbol and day before
    the join, so a frequently mentioned symbol still contributes only one row per day.
    """
    mentions = (
        posts.filter(F.col("title").contains("$"))
        .withColumn("symbol", F.explode(distinct_matches("title", r"\$([a-z0-9]+)", 1)))
        .groupBy("symbol", "run_date")
        .agg(
            F.count("*").alias("post_count"),
            snap_to_thresholds(F.avg("sentiment_score")).alias("avg_sentiment"),
        )
    )
    next_day_window = (
        Window.partitionBy("id").orderBy(F.unix_date("run_date")).rangeBetween(1, 1)
    )
    quotes = coins.select(
        F.col("id").alias("coin_id"),
        "run_date",
        F.lower("symbol").alias("symbol"),
        "price_change_24h",
        F.max("price_change_24h").over(next_day_window).alias("next_day_change"),
    )
    return join_summary(quotes, mentions, ["symbol", "run_date"]).select(
        "coin_id",
        "run_date",
        "post_count",
        "avg_sentiment",
        "price_change_24h",
        "next_day_change",
    )


def with_stored_price(
    quotes: DataFrame,
    stored_days: Collection[date],
    read_days: Callable[[list[date]], DataFrame],
    prune_keys: Callable[[DataFrame], DataFrame] = lambda keys: keys,
) -> DataFrame:
    """Add ``stored_price``: the coin's latest positive stored price from before the quote's date.

    History is scanned newest first, in batches that grow fourfold, until every quote has a price or
    the history is exhausted. The lookback is unbounded.

    Args:
        prune_keys: Filters out the quote keys that are known to have no earlier price.
    """
    pending_keys = prune_keys(quotes.select(*SNAPSHOT_KEY).distinct())
    matches, unread_days, lookback = [], sorted(stored_days, reverse=True), 2
    while True:
        min_date, max_date = pending_keys.agg(
            F.min("run_date"), F.max("run_date")
        ).first()
        if not (
            unread_days := [day for day in unread_days if max_date and day < max_date]
        ):
            break
        num_days = sum(day >= min_date for day in unread_days) + lookback
        history, unread_days, lookback = (
            with_known_price(read_days(unread_days[:num_days])),
            unread_days[num_days:],
            4 * lookback,
        )
        joined = checkpoint(
            as_of_join(
                pending_keys,
                history,
                "id",
                "run_date",
                "current_price",
                {"stored_price": (None, -1)},
            )
        )
        matches.append(joined.dropna(subset="stored_price"))
        pending_keys = joined.filter(F.col("stored_price").isNull()).drop(
            "stored_price"
        )
    unmatched = pending_keys.withColumn(
        "stored_price", F.lit(None).cast(COIN_SNAPSHOTS.columns["current_price"])
    )
    enriched_quotes = join_summary(
        quotes, union_all([*matches, unmatched]), SNAPSHOT_KEY, "left"
    )
    return enriched_quotes.select(*quotes.columns, "stored_price")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, because decimal division retains only a few decimal places."""
    return numerator.cast("double") / denominator.cast("double")

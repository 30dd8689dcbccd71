"""Backfill keyword or lexicon changes across all history so that they are not mistaken for a trend."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, Feed
from trendweave.functions.statistics import TOLERANCE
from trendweave.operators.relational import union_all
from trendweave.operators.relevance import KeywordRules
from trendweave.operators.sentiment import SentimentScorer
from trendweave.operators.series import DATE_COLUMN
from trendweave.plans.load import refresh_daily
from trendweave.runtime import checkpoint, run_in_parallel
from trendweave.sources.rules import store_rules
from trendweave.sources.warehouse import Warehouse, collect_partition_dates

logger = logging.getLogger(__name__)


def rescore(
    warehouse: Warehouse, keywords: KeywordRules, scorer: SentimentScorer, now: datetime
) -> DataFrame:
    """Recompute each row's relevance flag and sentiment score from its stored text, and refresh the daily table.

    The rules are persisted in the warehouse for future loads. Only changed partitions are
    rewritten, so an interrupted run is safe to retry. Returns ``flags_changed`` and
    ``scores_changed`` per day.
    """
    store_rules(warehouse, scorer, keywords)

    def rescore_feed(feed: Feed) -> DataFrame:
        def recompute_derived_columns(df: DataFrame) -> DataFrame:
            return (
                scorer.score(keywords.flag(df, feed))
                if feed.scored
                else keywords.flag(df, feed)
            )

        warehouse.create(feed.table)
        derived_struct = F.struct(*feed.table.derived)
        score_delta = (
            F.abs(F.col("sentiment_score") - F.col("before.sentiment_score"))
            if feed.scored
            else F.lit(0)
        )
        daily_changes_df = checkpoint(
            recompute_derived_columns(
                warehouse.read(feed.table).withColumn("before", derived_struct)
            )
            .groupBy("run_date")
            .agg(
                F.count_if(
                    ~F.col("ai_related").eqNullSafe(F.col("before.ai_related"))
                ).alias("flags_changed"),
                F.count_if(score_delta.isNull() | (score_delta > TOLERANCE)).alias(
                    "scores_changed"
                ),
                F.bool_or(derived_struct != F.col("before")).alias("differs"),
            )
        )
        stale_dates = collect_partition_dates(
            daily_changes_df.filter("differs"), feed.table
        )
        warehouse.rewrite(feed.table, stale_dates, recompute_derived_columns)
        logger.info("Rescoring rewrote %d days of %s", len(stale_dates), feed.name)
        return daily_changes_df

    changes_df = union_all(run_in_parallel(warehouse.spark, rescore_feed, FEEDS))
    refresh_daily(warehouse, now)
    totals = (F.sum(name).alias(name) for name in ("flags_changed", "scores_changed"))
    return changes_df.groupBy(F.col("run_date").alias(DATE_COLUMN)).agg(*totals)

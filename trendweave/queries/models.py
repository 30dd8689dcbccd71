"""Queries that fit a model to the posts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import POSTS
from trendweave.functions.dates import get_utc_day
from trendweave.learning import classifier, regression, themes
from trendweave.queries.defaults import NOW
from trendweave.runtime import scratch_folder
from trendweave.sources.dataset import Dataset
from trendweave.tables import POST_LABELS

# Posts first seen within this many days, including today, are held out from training.
HOLDOUT_DAYS = 14


def learn_post_relevance(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train a classifier on manual labels and predict the probability that each post is about AI."""
    scored_df = _train_and_score_posts(Dataset(spark, data_dir), "relevant", now)
    predictions_df = scored_df.select(
        "id", "held_out", classifier.probability().alias("probability")
    )
    return predictions_df.withColumn("predicted", F.col("probability") >= 0.5)


def learn_post_sentiment(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train a classifier on manual labels and predict each post's polarity from -1 to 1, without a lexicon."""
    scored_df = _train_and_score_posts(Dataset(spark, data_dir), "favorable", now)
    return scored_df.select("id", "held_out", classifier.polarity().alias("polarity"))


def engagement_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress post engagement on relevance, sentiment and the presence of body text."""
    return regression.engagement_regression(
        Dataset(spark, data_dir).snapshot(POSTS, scored=True)
    )


def discover_post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in AI-related posts and return each theme's top terms and weekly share."""
    return themes.weekly_theme_shares(Dataset(spark, data_dir).snapshot(POSTS))


def _train_and_score_posts(
    dataset: Dataset, label_col: str, now: datetime
) -> DataFrame:
    holdout_start = get_utc_day(now) - timedelta(days=HOLDOUT_DAYS - 1)
    model_dir = scratch_folder(dataset.spark, f"{label_col}-model")
    return classifier.train_and_score(
        dataset.read(POSTS.table),
        dataset.read(POST_LABELS),
        label_col,
        holdout_start,
        model_dir,
    )

"""Relevance and sentiment text classifiers trained on manually labelled posts.

The model is naive Bayes over hashed unigrams and bigrams; the bigrams let it learn negation.
Training is one aggregation, the model is a table of ``feature`` and ``weight``, and scoring is a join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import POSTS
from trendweave.operators.relational import earliest_snapshot, with_running_total
from trendweave.operators.relevance import match_text
from trendweave.runtime import checkpoint

logger = logging.getLogger(__name__)

# Size of the hashed feature space. It bounds the model size so that the model can be broadcast.
NUM_FEATURES = 2**21

# Minimum count for a feature to get a weight, and the additive smoothing applied to each class.
MIN_OCCURRENCES = 3
SMOOTHING = 0.3

# Decimal sums are order-independent, so identical texts get exactly the same score.
_WEIGHT_TYPE = "decimal(8,6)"
_WORD_PATTERN = r"[\p{L}\p{N}']+"
_TERM_COLUMNS = ("word", "pair")


def train(labelled_posts: DataFrame) -> DataFrame:
    """Train a model on posts with a ``label`` of 0 or 1, weighting both classes equally regardless of imbalance.

    If either class has no examples, the model is empty and gives every post log odds of zero.
    """
    classes = {"positive": 1, "negative": 0}
    feature_counts = checkpoint(
        _tokenize(labelled_posts, ["label"])
        .withColumn("feature", F.explode(F.array(*_TERM_COLUMNS)))
        .groupBy("feature")
        .agg(
            F.count("*").alias("occurrences"),
            *(
                F.sum(
                    F.when(F.col("label") == label, F.col("damping")).otherwise(0)
                ).alias(name)
                for name, label in classes.items()
            ),
        )
        .filter(F.col("occurrences") >= MIN_OCCURRENCES)
    )
    # Rescale both classes to the same total weight.
    imbalance = feature_counts.agg(
        F.sqrt(F.try_divide(F.sum("positive"), F.sum("negative")))
    ).scalar()
    odds = (F.try_divide("positive", imbalance) + SMOOTHING) / (
        F.col("negative") * imbalance + SMOOTHING
    )
    return feature_counts.select(
        "feature", F.log(odds).cast(_WEIGHT_TYPE).alias("weight")
    ).dropna()


def save_model(model: DataFrame, path: str) -> None:
    model.write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"feature bigint, weight {_WEIGHT_TYPE}").parquet(path)


def score(
    model: DataFrame, posts: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Return ``key_columns`` and the ``log_odds`` of label 1 per post. The keys must uniquely identify a post."""
    weighted = _tokenize(posts, key_columns)
    for term in _TERM_COLUMNS:
        weighted = weighted.join(
            F.broadcast(model.toDF(term, f"{term}_weight")), term, "left"
        )
    weight_sum = sum(F.zeroifnull(F.sum(f"{term}_weight")) for term in _TERM_COLUMNS)
    return weighted.groupBy(*key_columns).agg(
        (weight_sum.cast("double") * F.max("damping")).alias("log_odds")
    )


def probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def polarity() -> Column:
    """Map ``log_odds`` to (-1, 1) with softsign, which saturates slowly enough to keep extreme scores distinct."""
    return F.col("log_odds") / (1 + F.abs("log_odds"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the labelled post count, balanced accuracy and area under the ROC curve."""
    is_positive = F.col("label") == 1
    predicted_positive = probability() >= 0.5
    counts_by_score = scored.groupBy(polarity().alias("polarity")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.count_if(is_positive & predicted_positive).alias("true_positives"),
        F.count_if(~is_positive & ~predicted_positive).alias("true_negatives"),
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives").cast("double")
    recall = F.try_divide(F.sum("true_positives"), positives)
    specificity = F.try_divide(F.sum("true_negatives"), negatives)
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("below") + F.col("negatives") / 2)
    )
    return with_running_total(
        counts_by_score, [], "polarity", "negatives", block_width=0.005
    ).agg(
        F.zeroifnull(positives + negatives).cast("bigint").alias("labelled_posts"),
        ((recall + specificity) / 2).alias("balanced_accuracy"),
        F.try_divide(concordant_pairs, positives * negatives).alias("area_under_roc"),
    )


def train_and_score(
    posts: DataFrame,
    labels: DataFrame,
    label_column: str,
    holdout_start: date,
    folder: str,
) -> DataFrame:
    """Train on ``label_column`` and return every post's ``log_odds`` and ``held_out`` flag.

    Uses the earliest snapshot of each post. Posts first seen on or after ``holdout_start`` are excluded
    from training and used for evaluation. The model is written to ``model`` and its metrics to
    ``quality`` under the new ``folder``; scoring uses the saved model.
    """
    is_held_out = F.col("run_date") >= holdout_start
    valid_labels = labels.select("id", F.col(label_column).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    save_model(
        train(earliest_snapshot(posts.filter(~is_held_out).join(valid_labels, "id"))),
        f"{folder}/model",
    )

    model = load_model(posts.sparkSession, f"{folder}/model")
    scored = checkpoint(
        score(
            model,
            earliest_snapshot(posts).withColumn("held_out", is_held_out),
            ["id", "held_out"],
        )
    )

    metrics = checkpoint(evaluate(scored.filter("held_out").join(valid_labels, "id")))
    metrics.write.json(f"{folder}/quality", ignoreNullFields=False)
    logger.info(
        "Held-out quality of the %s model: %s", label_column, metrics.first().asDict()
    )
    return scored


def _tokenize(posts: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return one row per token with its hashed unigram (``word``) and bigram (``pair``) features.

    A post with no tokens gets one placeholder row. ``damping`` makes a post's weight grow with the
    square root of its length, so that very long posts do not dominate.
    """
    words, token = F.col("words"), F.col("token")

    def hash_feature(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(NUM_FEATURES))

    return (
        posts.select(
            *passthrough_columns,
            F.regexp_extract_all(match_text(POSTS), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select("*", F.posexplode_outer(words).alias("at", "token"))
        .select(
            *passthrough_columns,
            (1 / F.sqrt(F.size(words) + 1)).alias("damping"),
            hash_feature(token).alias("word"),
            hash_feature(token, F.lit(" "), F.get(words, F.col("at") + 1)).alias(
                "pair"
            ),
        )
    )

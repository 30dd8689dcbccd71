"""Unsupervised clustering of flagged posts into themes.

As in correspondence analysis, each post is represented by its deviation from the corpus word distribution,
so ubiquitous words and post length have no effect. Subspace iteration finds the principal directions of
those deviations. Starting from these, posts are repeatedly reassigned to the theme that maximises the
likelihood of their words. Both stages run to convergence. The full vocabulary is hashed into a fixed number
of buckets, so small themes remain detectable in a large corpus. Each iteration is a single scan in which
tasks return sparse partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.feeds import POSTS
from trendweave.functions.dates import start_of_week
from trendweave.functions.text import distinct_matches, concat_text
from trendweave.operators.relational import earliest_snapshot, top_per_group
from trendweave.operators.relevance import flagged
from trendweave.runtime import checkpoint, ship_package

# Theme ID for posts that contain only stop words. Fitted themes are numbered from 1.
NO_THEME = 0

# Weight of the corpus word distribution mixed into each theme, so that no single word can rule a theme out.
_SMOOTHING = 0.25
_EPSILON = 1e-9

State = TypeVar("State")


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for fitting themes.

    Attributes:
        buckets: Number of hash buckets for words. The model has one loading per bucket and theme.
        prior_posts: Pseudocount added to every word's document frequency, so that words specific
            to a few posts do not form a theme of their own.
        tolerance: Fitting stops when an iteration's relative improvement falls below this value.
    """

    buckets: int = 2**18
    prior_posts: float = 25
    tolerance: float = 0.001
    seed: int = 7


def weekly_theme_shares(
    posts: DataFrame, themes: int = 12, terms: int = 6, config: FitConfig = FitConfig()
) -> DataFrame:
    """Count newly flagged posts by week and theme, with each theme's ``share`` of the weekly total.

    ``top_terms`` lists words that are frequent in the theme and rare elsewhere, most salient first.
    """
    assignments = assign_themes(posts, themes, config)
    return (
        assignments.groupBy("week", "theme")
        .agg(F.count("*").alias("post_count"))
        .withColumn(
            "share",
            F.col("post_count") / F.sum("post_count").over(Window.partitionBy("week")),
        )
        .join(_top_terms(assignments, terms), "theme", "left")
        .select(
            "week",
            "theme",
            F.coalesce("top_terms", F.array()).alias("top_terms"),
            "post_count",
            "share",
        )
    )


def assign_themes(
    posts: DataFrame, themes: int = 12, config: FitConfig = FitConfig()
) -> DataFrame:
    """Fit the theme model and return each flagged post's ``id``, ``week``, ``words`` and ``theme``."""
    spark = posts.sparkSession
    ship_package(spark)
    words = F.array_except(
        distinct_matches(concat_text(*POSTS.text_columns), r"\p{L}{3,}"),
        F.split(F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "),
    )
    tokenized = earliest_snapshot(flagged(posts)).select(
        "id", start_of_week("run_date").alias("week"), words.alias("words")
    )
    tokenized = checkpoint(tokenized)
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(config.buckets))
    )
    model = _fit(
        checkpoint(
            tokenized.filter(F.size("words") > 0).select(buckets.alias("buckets"))
        ),
        themes,
        config,
    )
    if model is None:
        return tokenized.withColumn("theme", F.lit(NO_THEME))
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def predict_theme(post_buckets: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.affinities(post_buckets).argmax(axis=0) + 1,
            pa.int32(),
        )

    theme = F.when(F.size("words") > 0, predict_theme(buckets)).otherwise(NO_THEME)
    return checkpoint(tokenized.withColumn("theme", theme))


@dataclass(frozen=True)
class _ThemeModel:
    """The sorted observed ``buckets`` and a ``loadings`` matrix of shape (themes, observed buckets)."""

    buckets: np.ndarray
    loadings: np.ndarray

    def affinities(self, post_buckets: pa.Array) -> np.ndarray:
        """Return the mean loading of each post's words as a (themes, posts) matrix."""
        post_indices, word_indices, word_weights = self._occurrences(post_buckets)
        return np.stack(
            [
                np.bincount(
                    post_indices, row[word_indices] * word_weights, len(post_buckets)
                )
                for row in self.loadings
            ]
        )

    def sums(self, post_buckets: pa.Array, closest_only: bool) -> np.ndarray:
        """Sum normalised word frequencies per theme, weighting posts by affinity or, if ``closest_only``, one-hot."""
        post_indices, word_indices, word_weights = self._occurrences(post_buckets)
        theme_weights = self.affinities(post_buckets)
        if closest_only:
            theme_weights = np.eye(len(theme_weights))[:, theme_weights.argmax(axis=0)]
        return np.stack(
            [
                np.bincount(
                    word_indices, row[post_indices] * word_weights, len(self.buckets)
                )
                for row in theme_weights
            ]
        )

    def _occurrences(
        self, post_buckets: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        post_indices = pc.list_parent_indices(post_buckets).to_numpy()
        bucket_to_index = np.zeros(self.buckets[-1] + 1, np.int32)
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return (
            post_indices,
            bucket_to_index[post_buckets.flatten().to_numpy()],
            1 / pc.list_value_length(post_buckets).to_numpy()[post_indices],
        )


def _fit(posts: DataFrame, themes: int, config: FitConfig) -> _ThemeModel | None:
    occurrences = posts.select(
        F.explode("buckets").alias("bucket"), (1 / F.size("buckets")).alias("share")
    )
    totals = (
        occurrences.groupBy("bucket")
        .agg(F.count("*"), F.sum("share"))
        .toArrow()
        .sort_by("bucket")
    )
    if not len(totals):
        return None
    buckets, frequencies, bucket_weights = (
        column.to_numpy() for column in totals.columns
    )
    background = bucket_weights / bucket_weights.sum()
    scale = np.sqrt(background + config.prior_posts / frequencies.sum())

    def build_model(directions: np.ndarray) -> _ThemeModel:
        loadings = directions / scale
        return _ThemeModel(buckets, loadings - (loadings @ background)[:, None])

    def update_subspace(directions: np.ndarray) -> tuple[np.ndarray, float]:
        sums = _sum_posts_by_theme(posts, build_model(directions), closest_only=False)
        svd = np.linalg.svd(
            (sums - np.outer(sums.sum(axis=1), background)) / scale, full_matrices=False
        )
        return svd.Vh, svd.S.sum()

    def update_themes(model: _ThemeModel) -> tuple[_ThemeModel, float]:
        sums = _sum_posts_by_theme(posts, model, closest_only=True)
        smoothing = _SMOOTHING * scale**2
        word_probs = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1)
        loadings = np.log((word_probs + smoothing) / (background + smoothing))
        return _ThemeModel(buckets, loadings), (sums * loadings).sum()

    random_init = np.random.default_rng(config.seed).normal(
        size=(len(buckets), min(themes, len(buckets)))
    )
    directions = _iterate_until_converged(
        update_subspace, np.linalg.qr(random_init).Q.T, config.tolerance
    )
    return _iterate_until_converged(
        update_themes,
        build_model(
            _normalise_rows(_init_from_anchor_words(directions, background / scale))
        ),
        config.tolerance,
    )


def _iterate_until_converged(
    step: Callable[[State], tuple[State, float]], state: State, tolerance: float
) -> State:
    """Repeat ``step``, which returns a new state and its objective, while the relative gain exceeds ``tolerance``."""
    best_objective = 0.0
    while True:
        state, objective = step(state)
        if objective <= best_objective * (1 + tolerance) + _EPSILON:
            return state
        best_objective = objective


def _init_from_anchor_words(
    directions: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Initialise themes from the subspace projections of anchor words, chosen to lie furthest apart in it."""
    background = _normalise_rows(background[None])
    residuals = np.vstack([background, directions[:-1]])
    anchors = []
    for _ in directions:
        anchors.append(np.linalg.norm(residuals, axis=0).argmax())
        pivot = _normalise_rows(residuals[:, anchors[-1]][None])
        residuals = residuals - pivot.T @ (pivot @ residuals)
    return directions[:-1, anchors].T @ directions[:-1]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)


def _sum_posts_by_theme(
    posts: DataFrame, model: _ThemeModel, closest_only: bool
) -> np.ndarray:
    broadcast_model = posts.sparkSession.sparkContext.broadcast(model)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.ravel(
            sum(
                (
                    broadcast_model.value.sums(batch["buckets"], closest_only)
                    for batch in batches
                ),
                0.0,
            )
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "partial": sums[sums != 0]}
        )

    cells = (
        posts.mapInArrow(compute_partial_sums, "cell bigint, partial double")
        .groupBy("cell")
        .sum("partial")
        .toArrow()
    )
    broadcast_model.unpersist()
    flat_indices, totals = (column.to_numpy() for column in cells.columns)
    return np.bincount(flat_indices, totals, model.loadings.size).reshape(
        model.loadings.shape
    )


def _top_terms(assignments: DataFrame, terms: int) -> DataFrame:
    exclusivity = F.col("posts") / F.sum("posts").over(Window.partitionBy("word"))
    scored_terms = (
        assignments.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn("salience", F.col("posts") * exclusivity * exclusivity)
    )
    return (
        top_per_group(scored_terms, ["theme"], [F.desc("salience"), "word"], terms)
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"].alias(
                "top_terms"
            )
        )
    )

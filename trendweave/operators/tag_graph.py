"""Relevance propagation and tag clustering on the bipartite graph of repositories and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.text import normalise_tags
from trendweave.operators.components import find_connected_components
from trendweave.operators.relational import join_summary, latest_snapshot
from trendweave.operators.set_join import find_similar_sets
from trendweave.runtime import cached, checkpoint

# Broadcast the tag scores up to this size; above it, use a sort-merge join.
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 48


def propagate_relevance(
    repos: DataFrame,
    steps: int = 10,
    seed_weight: float = 0.5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score each repository from 0 to 1 by how closely its tags connect it to AI-related repositories.

    Scores are seeded from the latest ``ai_related`` flag. Each iteration assigns every tag the mean score
    of its repositories, then scores each repository as a weighted average of its seed (``seed_weight``)
    and its mean tag score. Untagged repositories keep their seed. Repository pairs are never materialised.
    """
    repo_tags = latest_snapshot(repos).select(
        "id", "ai_related", F.explode_outer(normalise_tags("topics")).alias("tag")
    )
    seed_score = F.col("ai_related").cast("double")

    def compute_tag_scores(scored: DataFrame) -> DataFrame:
        return checkpoint(scored.groupBy("tag").agg(F.avg("score").alias("value")))

    def blend_with_seed(mean_tag_score: Column) -> Column:
        return seed_weight * seed_score + (1 - seed_weight) * mean_tag_score

    # The cached rows stay partitioned by repository, so with a broadcast join only the per-tag sums are shuffled.
    with cached(repo_tags):
        tagged = repo_tags.filter(F.col("tag").isNotNull())
        untagged = repo_tags.filter(F.col("tag").isNull())
        tag_scores = compute_tag_scores(tagged.withColumn("score", seed_score))
        size_bytes = (
            tag_scores.agg(F.sum(F.octet_length("tag") + _BYTES_PER_ENTRY)).first()[0]
            or 0
        )
        strategy = "broadcast" if size_bytes <= max_broadcast_bytes else "merge"
        score = blend_with_seed(F.avg("value").over(Window.partitionBy("id")))
        for _ in range(steps - 1):
            tag_scores = compute_tag_scores(
                tagged.join(tag_scores.hint(strategy), "tag").withColumn("score", score)
            )
        with_tag_scores = tagged.join(tag_scores.hint(strategy), "tag")
        propagated = with_tag_scores.groupBy("id", "ai_related").agg(
            blend_with_seed(F.avg("value")).alias("relevance")
        )
        return checkpoint(
            propagated.union(untagged.select("id", "ai_related", seed_score))
        )


def cluster_tags(repos: DataFrame, min_similarity: float = 0.25) -> DataFrame:
    """Cluster the tags in the latest snapshots, labelling each cluster (``family``) with its smallest tag.

    Two tags are linked if their repository sets have a Jaccard similarity of at least ``min_similarity``.
    Each cluster is a connected component of the resulting graph.
    """
    tagged = latest_snapshot(repos).select("id", normalise_tags("topics").alias("tags"))
    repo_tags = checkpoint(tagged.select("id", F.explode("tags").alias("tag")))
    tag_stats = checkpoint(_compute_tag_stats(repo_tags))
    deduplicated = repo_tags.join(
        tag_stats.filter(F.col("tag") == F.col("twin")), "tag", "left_semi"
    )
    components = find_connected_components(
        find_similar_sets(deduplicated.select("tag", "id"), min_similarity)
    ).toDF("twin", "family")
    members = tag_stats.join(components, "twin", "left").withColumn(
        "family", F.coalesce("family", "twin")
    )
    cluster_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return join_summary(members, cluster_sizes, ["family"]).select(
        "tag", "repo_count", "family", "family_size"
    )


def _compute_tag_stats(repo_tags: DataFrame) -> DataFrame:
    """Return each tag's ``repo_count`` and canonical tag (``twin``), the smallest with the same repositories.

    Tags with identical repository sets have the same links, so one can represent them all.
    The sets are compared by a 128-bit hash.
    """
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "id")) for salt in (0, 1))
    )
    tag_stats = repo_tags.groupBy("tag").agg(
        F.count("*").alias("repo_count"), fingerprint.alias("fingerprint")
    )
    join_keys = ["repo_count", "fingerprint"]
    return join_summary(
        tag_stats,
        tag_stats.groupBy(*join_keys).agg(F.min("tag").alias("twin")),
        join_keys,
    )

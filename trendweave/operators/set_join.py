"""Exact set-similarity self-join that avoids enumerating every pair of sets with a common element.

Elements are ordered by ascending frequency. Sets are joined only on their prefixes (the prefix filter
of Chaudhuri et al., ICDE 2006), which excludes most occurrences of frequent elements. Pairs are pruned
by set size and by bitmaps that bound the overlap (Sandes et al., Information Systems 2020). To limit
skew, the sets containing a frequent element are split into blocks that are compared in separate tasks.
The few remaining candidates are verified by computing their exact intersection size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.operators.relational import join_summary
from trendweave.runtime import checkpoint

_ROUNDING_TOLERANCE = 1e-14
_BITMAP_WORDS = 16
_SETS_PER_BLOCK = 512
# Elements are ordered by frequency bucket, so ranking them within a large set needs a histogram instead of a sort.
_BUCKETS_PER_DOUBLING = 64


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    Some qualifying pairs may be omitted, but the connected components are the same as with all of them.
    ``members`` must have two columns, the set name and an element, and no duplicate rows.
    """
    entries = checkpoint(with_member_stats(members))
    candidates = generate_candidate_pairs(entries, min_similarity)
    left, right = (
        entries.select(F.col("set.name").alias(side), "element")
        for side in ("left", "right")
    )
    verified = (
        join_summary(left, candidates, ["left"])
        .join(right, ["right", "element"], "left_semi")
        .groupBy("left", "right", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    # When one shared element meets the threshold, pair each set with the smallest set containing that element.
    trivial_matches = entries.filter(
        _min_intersection_size(
            F.col("set.size"), F.col("smallest.size"), min_similarity
        )
        <= 1
    )
    return verified.select("left", "right").union(
        trivial_matches.select("smallest.name", "set.name")
    )


def with_member_stats(members: DataFrame) -> DataFrame:
    """Return each ``set`` and ``element`` pair with the statistics used by the candidate filters.

    ``remaining`` is an upper bound on the number of the set's elements at or after this one.
    """
    members = members.toDF("name", "element")
    bit = F.pmod(F.xxhash64("element"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    words = [
        F.bit_xor(
            F.when(
                F.shiftright(bit, 6) == word,
                F.call_function("shiftleft", F.lit(1).cast("long"), bit),
            )
        )
        for word in range(_BITMAP_WORDS)
    ]
    set_stats = members.groupBy("name").agg(
        F.count("*").alias("size"), F.array(*map(F.zeroifnull, words)).alias("bitmap")
    )
    with_sizes = join_summary(members, set_stats.drop("bitmap"), ["name"]).withColumn(
        "set", F.struct("size", "name")
    )
    element_stats = with_sizes.groupBy("element").agg(
        F.count("*").alias("width"), F.min("set").alias("smallest")
    )

    bucket_offset = F.pmod(F.hash("element"), F.lit(_BUCKETS_PER_DOUBLING))
    bucket = F.floor(F.log2("width")) * _BUCKETS_PER_DOUBLING + bucket_offset
    bucketed = join_summary(with_sizes, element_stats, ["element"]).withColumn(
        "grade", bucket
    )
    suffix_size = (
        F.sum("count")
        .over(Window.partitionBy("name").orderBy(F.desc("grade")))
        .alias("remaining")
    )
    suffix_sizes = (
        bucketed.groupBy("name", "grade").count().select("name", "grade", suffix_size)
    )
    return join_summary(
        bucketed, suffix_sizes.join(set_stats.drop("size"), "name"), ["name", "grade"]
    ).drop("name", "size", "grade")


def generate_candidate_pairs(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs that may share the ``needed`` number of elements, where that number is at least two.

    ``left`` is the smaller set. At most half of the required elements can fall in the last ``needed / 2``
    elements of either set, so the rest must match in the prefixes.
    """
    size = F.col("set.size")
    prefixes = entries.filter(
        F.col("remaining") > F.greatest(F.floor(min_similarity * size / 2), F.lit(1))
    )
    num_blocks = F.ceil(F.col("width") / _SETS_PER_BLOCK)
    # Salt the join to spread frequent elements across tasks: replicate the left side to every block.
    left = prefixes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).alias("left")
    right = prefixes.withColumn("block", F.pmod(F.xxhash64("set"), num_blocks)).alias(
        "right"
    )

    left_size = F.col("left.set.size")
    right_size = F.col("right.set.size")
    min_overlap = _min_intersection_size(left_size, right_size, min_similarity)
    hamming_distance = sum(
        F.bit_count(F.col("left.bitmap")[word].bitwiseXOR(F.col("right.bitmap")[word]))
        for word in range(_BITMAP_WORDS)
    )
    return (
        left.join(right.hint("merge"), ["element", "block"])
        .filter(
            min_overlap.between(2, left_size)
            & (F.least("left.remaining", "right.remaining") > F.floor(min_overlap / 2))
            & (left_size + right_size - hamming_distance >= 2 * min_overlap)
            & (F.col("left.set") < F.col("right.set"))
        )
        .groupBy(
            F.col("left.set.name").alias("left"),
            F.col("right.set.name").alias("right"),
            min_overlap.alias("needed"),
        )
        .agg(F.count("*").alias("met"))
        .filter(2 * F.col("met") >= F.col("needed"))
    )


def _min_intersection_size(
    size: Column, other_size: Column, min_similarity: float
) -> Column:
    return F.ceil(
        min_similarity
        / (1 + min_similarity)
        * (size + other_size)
        * (1 - _ROUNDING_TOLERANCE)
    )

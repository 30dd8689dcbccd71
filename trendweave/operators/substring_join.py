"""Substring join implemented as an equi-join, for any number of keywords of any length.

Keywords are bucketed by byte length, from one power of two (the ``base``) up to the next. For each
bucket, a short anchor is extracted from the text every ``base / 2`` bytes. Any keyword occurrence fully
contains one of these anchors, so indexing one anchor per keyword and alignment is sufficient. A text
produces fewer than three anchors per byte across all buckets. Each anchor match is verified against a
window of the surrounding text, so the full text column never enters the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.operators.relational import first_per_group, join_summary
from trendweave.runtime import checkpoint

# Broadcast the keyword anchors up to this size; above it, use a sort-merge join.
MAX_BROADCAST_BYTES = 64 * 2**20

# Sentinel that cannot occur in lowercase text. It is prepended to every text and represents the empty keyword.
_START_MARKER = "A"


def substring_join(
    texts: DataFrame,
    keywords: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per occurrence of a ``keyword`` in a ``text``, matching on the join keys in ``on``.

    Texts and keywords must be lowercase. The result contains all other columns of both inputs.
    """
    anchors = checkpoint(_keyword_anchors(keywords))
    bases, size_bytes = anchors.agg(
        F.collect_set("base"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    base, position = F.col("base"), F.col("at")
    lookbehind = F.least(position - 1, 2 * base)
    passthrough_columns = [column for column in texts.columns if column != "text"]
    probes = (
        texts.withColumn("text", F.concat(F.lit(_START_MARKER), "text").cast("binary"))
        .withColumn("base", F.explode(F.lit(bases).cast("array<int>")))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text"), _stride())))
        .select(
            *passthrough_columns,
            base,
            F.substr("text", position, _anchor_length()).alias("anchor"),
            lookbehind.alias("before"),
            F.substr("text", position - lookbehind, 4 * base).alias("window"),
        )
    )
    start = F.col("before") - F.col("offset") + 1
    strategy = "broadcast" if (size_bytes or 0) <= max_broadcast_bytes else "merge"
    return (
        probes.join(anchors.hint(strategy), [*on, "base", "anchor"])
        .filter(
            (start >= 1)
            & (F.substr("window", start, F.length("keyword")) == F.col("keyword"))
        )
        .select(
            *passthrough_columns,
            *(column for column in keywords.columns if column not in (*on, "keyword")),
        )
    )


def _stride() -> Column:
    return F.greatest(F.shiftright("base", 1), F.lit(1))


def _anchor_length() -> Column:
    return F.col("base") - _stride() + 1


def _keyword_anchors(keywords: DataFrame) -> DataFrame:
    """For each keyword and alignment, the ``anchor`` that the fewest other keywords have, and its ``offset``."""
    length = F.length("keyword")
    candidates = (
        keywords.withColumn(
            "keyword",
            F.when(length == 0, _START_MARKER)
            .otherwise(F.col("keyword"))
            .cast("binary"),
        )
        .withColumn("base", F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), length - _anchor_length()))
        )
        .withColumn(
            "anchor", F.substr("keyword", F.col("offset") + 1, _anchor_length())
        )
        .withColumn("alignment", F.col("offset") % _stride())
    )
    with_counts = join_summary(
        candidates,
        candidates.groupBy("anchor").agg(F.count("*").alias("sharers")),
        ["anchor"],
    )
    rarest = first_per_group(
        with_counts, [*keywords.columns, "alignment"], ["sharers", "offset"]
    )
    return rarest.drop("alignment", "sharers")

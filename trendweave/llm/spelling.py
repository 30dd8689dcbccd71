"""Group a corpus's spelling variants under their most frequent forms, using finite-state composition.

Two words are neighbours if their edit distance is 1: one insertion, deletion or substitution. Such pairs
are found by composing the vocabulary's acceptor with a one-edit transducer and then with itself.

No task loads the whole vocabulary. Neighbours share the prefix and suffix around the segment containing
the edit, so words are partitioned by prefix and suffix, and each partition becomes one initial state of an
acceptor built from the segments alone. A segment starts as half a word and is halved repeatedly while its
partition is too large. Each pair is found in exactly one partition: the one covering its first difference.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.llm.automata import Acceptor, one_edit_pairs
from trendweave.llm.tasks import map_groups, text_or_empty
from trendweave.operators.relational import join_summary, union_all
from trendweave.runtime import checkpoint

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_PARTITION_KEYS = ["front", "back", "width"]
_MAX_SEGMENT_WIDTH = 64
_WORDS_PER_ACCEPTOR = 8_192


def extract_words(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = LATIN_WORD,
) -> DataFrame:
    """Return one row per match in each full text, with the document id and the ``word``. Only A-Z is lowercased.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and null ids are preserved.
    """
    matches = documents.select(
        id_column,
        F.explode(
            F.regexp_extract_all(text_or_empty(text_column), F.lit(pattern), 0)
        ).alias("word"),
    )
    # translate() is slow, so use it only where lower() could also change non-ASCII letters.
    lowercased = F.lower("word")
    can_use_lower = (lowercased == F.col("word")) | (
        F.octet_length("word") == F.length("word")
    )
    return matches.withColumn(
        "word",
        F.when(can_use_lower, lowercased).otherwise(
            F.translate("word", ascii_uppercase, ascii_lowercase)
        ),
    )


def group_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    partition_words: int = 4_096,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per distinct word with at least ``min_length`` characters and ``min_count`` occurrences.
    The columns are ``word``; ``form``, its most frequent neighbour if that is at least ``min_ratio`` times
    as frequent, otherwise null; ``root``, the last word in its chain of forms; ``n``, its frequency;
    ``n_near``, its number of neighbours; and ``form_n``, the frequency of its form.

    Ties between equally frequent neighbours go to the first in code point order. Every input row counts
    as an occurrence, including duplicates. Null words are ignored, there is no maximum word length, and
    empty input produces no rows.

    Args:
        partition_words: See ``find_similar_word_pairs``.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    words = occurrences.select(F.col(word_column).alias("word")).filter(
        F.length("word") >= max(min_length, 1)
    )
    vocabulary = checkpoint(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )

    endpoints = [
        F.struct("word", "n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n")),
    ]
    symmetric_edges = F.array(
        *(
            F.struct(src.alias("own"), dst.alias("near"))
            for src, dst in (endpoints, endpoints[::-1])
        )
    )
    neighbours = (
        find_similar_word_pairs(vocabulary, partition_words)
        .select(F.inline(symmetric_edges))
        .select("own.*", "near")
    )
    candidate = F.when(
        F.col("near.n") >= F.col("n") * min_ratio,
        F.struct(-F.col("near.n"), "near.word", "near.n"),
    )
    word_forms = checkpoint(
        union_all([neighbours, vocabulary])
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min(candidate).alias("best"))
        .select(
            "word",
            F.col("best.word").alias("form"),
            "n",
            "n_near",
            F.col("best.n").alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, partition_words: int = 4_096
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    Args:
        vocabulary: Distinct values of ``word``, each with a count ``n``.
        partition_words: Partitions with more words than this are split. Affects task memory, not the result.
    """
    members, row_count = _partition_vocabulary(vocabulary, partition_words)
    segment = F.substr(
        "word",
        F.length("front") + 1,
        F.length("word") - F.length("front") - F.length("back"),
    )
    acceptor_id = F.pmod(
        F.xxhash64(*_PARTITION_KEYS),
        F.lit(max(1, math.ceil(row_count / _WORDS_PER_ACCEPTOR))),
    )
    bucketed = members.withColumns({"stretch": segment, "acceptor": acceptor_id})
    return map_groups(
        bucketed,
        ["acceptor"],
        _match_within_partitions,
        "word string, n long, other string, other_n long",
    )


def _partition_vocabulary(
    vocabulary: DataFrame, max_words: int
) -> tuple[DataFrame, int]:
    """Return one row per word and partition, excluding single-word partitions, along with the row count.

    Words in a partition have ``width`` or ``width + 1`` characters between the prefix ``front`` and the
    suffix ``back``. A partition of width 1 cannot be split, but its size is bounded by the alphabet.
    """
    widths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("width")
    pending = vocabulary.select(
        "word", "n", F.lit("").alias("front"), F.lit("").alias("back"), widths
    )
    needs_split = (F.col("width") > 1) & (
        (F.col("count") > max_words) | (F.col("width") > _MAX_SEGMENT_WIDTH)
    )
    finalized, total_count = [], 0
    while True:
        members = pending.select("word", "n", F.inline(_split_partition())).filter(
            "width > 0"
        )
        partition_sizes = members.groupBy(*_PARTITION_KEYS).count().filter("count > 1")
        members = checkpoint(join_summary(members, partition_sizes, _PARTITION_KEYS))
        finalized.append(members.filter(~needs_split).drop("count"))
        finalized_count, pending_count = members.agg(
            F.count_if(~needs_split), F.count_if(needs_split)
        ).first()
        total_count += finalized_count
        if not pending_count:
            return union_all(finalized), total_count
        pending = members.filter(needs_split)


def _split_partition() -> Column:
    """Build a word's two child partition keys, one for an edit in each half of its segment."""
    first_width = F.shiftright("width", 1)
    second_width = F.col("width") - first_width
    extended_prefix = F.left("word", F.length("front") + first_width).alias("front")
    extended_suffix = F.right("word", F.length("back") + second_width).alias("back")
    return F.array(
        F.struct("front", extended_suffix, first_width.alias("width")),
        F.struct(extended_prefix, "back", second_width.alias("width")),
    )


def _match_within_partitions(members: pa.Table) -> pa.Table:
    """Find the word pairs at edit distance 1 within each partition in ``members``."""
    members = members.sort_by(
        [(column, "ascending") for column in (*_PARTITION_KEYS, "stretch")]
    )
    key_changes = [
        np.asarray(pc.not_equal(members[column][1:], members[column][:-1]))
        for column in _PARTITION_KEYS
    ]
    segments = members["stretch"].combine_chunks()
    acceptor = Acceptor.of(
        segments, np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
    )
    left, right = (members.take(indices) for indices in one_edit_pairs(acceptor))

    # Avoid duplicate pairs. Two segments of width + 1 are matched in the partition of that width instead,
    # and an insertion after the segment belongs to the next segment, unless the word ends there.
    is_shorter = pc.equal(pc.utf8_length(left["stretch"]), left["width"])
    is_appended = pc.equal(
        pc.utf8_slice_codeunits(right["stretch"], 0, -1), left["stretch"]
    )
    keep_mask = pc.and_not(
        is_shorter, pc.and_(is_appended, pc.not_equal(left["back"], ""))
    )
    pairs = {
        "word": left["word"],
        "n": left["n"],
        "other": right["word"],
        "other_n": right["n"],
    }
    return pa.table(pairs).filter(keep_mask)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form. Pointer jumping doubles the distance covered each step."""
    links = word_forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_links = links.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = checkpoint(links.join(next_links, "root", "left"))
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.dropna().isEmpty():
            return links

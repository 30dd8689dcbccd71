"""Keyword relevance: the ``ai_related`` flag, and an audit of what each keyword matches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, Feed, Snapshots
from trendweave.functions.logic import any_of
from trendweave.functions.text import contains_any, concat_text, whole_word_pattern
from trendweave.operators.relational import union_with_label

KEYWORD_WILDCARD = "*"


def match_text(feed: Feed) -> Column:
    """Concatenate and lowercase a feed's text columns for keyword matching."""
    return F.lower(concat_text(*feed.text_columns))


def flag(
    df: DataFrame,
    feed: Feed,
    keywords: Iterable[str] | None = None,
    whole_words: bool = False,
) -> DataFrame:
    """Add ``ai_related``, true if the row's text contains any keyword. Defaults to the feed's keywords.

    Keywords match as substrings, so "ai" matches "said", unless ``whole_words`` is set.
    """
    search_terms = [
        keyword.lower() for keyword in (feed.keywords if keywords is None else keywords)
    ]
    text = match_text(feed)
    if search_terms and not whole_words:
        # Fast path: most long texts contain the shortest keyword verbatim, so lowercasing can be skipped.
        shortest = min(search_terms, key=len)
        text = F.when(
            any_of(F.col(name).contains(shortest) for name in feed.text_columns),
            shortest,
        ).otherwise(text)
    # Use a temporary column so the text is evaluated once for all keywords.
    has_keyword = contains_any(F.col("_match_text"), search_terms, whole_words)
    return (
        df.withColumn("_match_text", text)
        .withColumn("ai_related", has_keyword)
        .drop("_match_text")
    )


@dataclass(frozen=True)
class KeywordRules:
    """Keyword matching configuration. Feeds not listed in ``keywords`` use their default keywords."""

    keywords: Mapping[str, Sequence[str]] = field(default_factory=dict)
    whole_words: bool = False

    def __post_init__(self):
        for name, feed_keywords in self.keywords.items():
            if isinstance(feed_keywords, str) or all(
                feed.name != name for feed in FEEDS
            ):
                raise ValueError(
                    f"Expected a feed's name and a list of keywords, not {name!r} and {feed_keywords!r}"
                )

    def flag(self, df: DataFrame, feed: Feed) -> DataFrame:
        return flag(df, feed, self.keywords.get(feed.name), self.whole_words)


def flagged(df: DataFrame) -> DataFrame:
    """Return only the AI-related rows."""
    # The explode blocks predicate pushdown into ``flag``, which would re-evaluate the text for every keyword.
    return df.withColumn("ai_related", F.explode(F.array("ai_related"))).filter(
        F.col("ai_related")
    )


def if_flagged(value: Column | str) -> Column:
    """Return ``value`` for AI-related rows and null otherwise, for conditional aggregation."""
    return F.when(
        F.col("ai_related"), F.col(value) if isinstance(value, str) else value
    )


def audit_keywords(snapshots: Snapshots) -> DataFrame:
    """Count the rows that each keyword matches as a substring and as a whole word.

    A large gap between the two indicates mostly false positives. The wildcard ``*`` counts rows
    matching any of the feed's keywords. Each feed is scanned once.
    """
    return union_with_label(
        {feed.name: _audit_feed(df, feed) for feed, df in snapshots.items()}, "feed"
    )


def _audit_feed(df: DataFrame, feed: Feed) -> DataFrame:
    text = F.col("text")
    substring_columns = {
        keyword: f"anywhere_{i}" for i, keyword in enumerate(feed.keywords)
    }
    word_columns = {keyword: f"as_word_{i}" for i, keyword in enumerate(feed.keywords)}
    matches_df = (
        df.select(match_text(feed).alias("text"))
        .withColumns(
            {substring_columns[word]: text.contains(word) for word in substring_columns}
        )
        .withColumns(
            {
                word_columns[word]: F.col(substring_columns[word])
                & text.rlike(whole_word_pattern(word))
                for word in word_columns
            }
        )
    )
    conditions = {
        keyword: (substring_columns[keyword], word_columns[keyword])
        for keyword in feed.keywords
    }
    conditions[KEYWORD_WILDCARD] = tuple(
        any_of(map(F.col, columns.values()))
        for columns in (substring_columns, word_columns)
    )
    counts = [
        F.struct(F.lit(keyword), F.count_if(has_substring), F.count_if(has_word))
        for keyword, (has_substring, has_word) in conditions.items()
    ]
    output_columns = ("keyword", "substring_rows", "whole_word_rows")
    return matches_df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts").alias(*output_columns)
    )

"""Keyword matching, term extraction and number formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.functions.logic import any_of


def concat_text(*columns: str) -> Column:
    """Concatenate columns with a space separator, treating nulls as empty strings."""
    return F.concat_ws(" ", *(F.coalesce(column, F.lit("")) for column in columns))


def whole_word_pattern(keyword: str) -> str:
    """Build a regex that matches a lowercase ``keyword`` with no adjacent ASCII letter or digit."""
    # Put the literal before the lookbehind so that the regex engine can skip ahead to candidate matches.
    literal = re.escape(keyword)
    return f"{literal}(?<![a-z0-9]{literal})(?![a-z0-9])"


def contains_any(
    text: Column, keywords: Sequence[str], whole_words: bool = False
) -> Column:
    """Check whether ``text`` contains any keyword, matched literally. Both inputs must be lowercase."""
    if whole_words:
        return any_of(
            text.contains(keyword) & text.rlike(whole_word_pattern(keyword))
            for keyword in keywords
        )
    return any_of(text.contains(keyword) for keyword in keywords)


def distinct_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the distinct regex matches in the lowercased text, or an empty array for null input."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(pattern), group))


def normalise_tags(tags: Column | str) -> Column:
    """Lowercase and deduplicate tags, dropping nulls and empty strings. Null input returns an empty array."""
    cleaned = F.filter(
        F.transform(tags, lambda tag: F.lower(tag)), lambda tag: tag != ""
    )
    return F.coalesce(F.array_distinct(cleaned), F.array().cast("array<string>"))


def format_fixed_point(
    number: Column | str, places: int, signed: bool = False
) -> Column:
    """Format a number as a fixed-point string, rounded half away from zero. Null is rendered as "missing"."""
    rounded = F.round(number, places).cast("double")
    pattern = f"%{'+' if signed else ''}.{places}f"
    return F.when(rounded.isNull(), "missing").otherwise(
        F.format_string(pattern, rounded)
    )

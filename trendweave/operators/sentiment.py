"""Lexicon-based sentiment scoring, from -1 to 1.

Tokens are sequences of a-z and apostrophes in the lowercased text. Each token of kind
``polarity`` contributes its weight. An immediately preceding ``intensifier`` multiplies that by its
own weight, and a ``negation`` immediately before the token or its intensifier multiplies it by -0.5.
The score is the mean of the contributions, each clipped to [-1, 1], or 0 if there are none.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import POSTS
from trendweave.functions.text import concat_text
from trendweave.tables import LEXICON

NEGATION_FACTOR = -0.5

# The lexicon is broadcast, so its size is capped. The limit allows over a million words.
MAX_LEXICON_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 32

_KINDS = ("polarity", "intensifier", "negation")

# Translation table for UTF-8 bytes: lowercases token characters and maps all other bytes to a space.
_TOKEN_BYTES = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters + "'" else " ")
    for byte in range(256)
)

# The only non-ASCII characters whose lowercase form contains a letter in a-z.
_LOWER_TO_ASCII = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")


class SentimentScorer:
    """Scores texts with a ``lexicon`` that has one row per ``word``, with its ``kind`` and ``weight``."""

    def __init__(self, spark: SparkSession, lexicon: pa.Table):
        self.lexicon = lexicon
        kinds, weights = (lexicon[column].to_numpy() for column in ("kind", "weight"))
        weights_by_kind = [
            np.append(np.where(kinds == kind, weights, np.nan), np.nan)
            for kind in _KINDS
        ]
        broadcast_lexicon = spark.sparkContext.broadcast(
            (lexicon["word"].combine_chunks(), *weights_by_kind)
        )
        self._score = F.arrow_udf(_make_batch_scorer(broadcast_lexicon), "double")

    @classmethod
    def of(
        cls, lexicon_df: DataFrame, max_bytes: int = MAX_LEXICON_BYTES
    ) -> SentimentScorer:
        """Create a scorer from a lexicon DataFrame. A lexicon over ``max_bytes`` is rejected before it is collected."""
        size_bytes = (
            lexicon_df.agg(F.sum(F.octet_length("word") + _BYTES_PER_ENTRY)).first()[0]
            or 0
        )
        if size_bytes > max_bytes:
            raise ValueError(
                f"The lexicon takes {size_bytes} bytes, and at most {max_bytes} can be sent to every task"
            )
        return cls(
            lexicon_df.sparkSession,
            lexicon_df.select(*LEXICON.typed_columns()).dropna().toArrow(),
        )

    def score(
        self,
        df: DataFrame,
        text_columns: Sequence[str] = POSTS.text_columns,
        only: Column | None = None,
    ) -> DataFrame:
        """Add ``sentiment_score`` for the concatenated text columns.

        The score is null only for rows excluded by the ``only`` condition. Their text stays in the JVM.
        """
        text = concat_text(*text_columns)
        score = (
            self._score(text)
            if only is None
            else F.when(only, self._score(F.when(only, text).otherwise("")))
        )
        return df.withColumn("sentiment_score", score)


def _make_batch_scorer(broadcast_lexicon: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """Build a vectorised function that scores one Arrow batch of texts.

    Spark's array functions can express the same logic, but they are interpreted and use linear map
    lookups, which is several times slower. The function is a closure over plain values, so
    executors do not need this package installed.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words, polarity_weights, intensifier_weights, negation_weights = (
            broadcast_lexicon.value
        )
        unknown_id = len(words)
        is_negation = ~np.isnan(negation_weights)
        for character in _LOWER_TO_ASCII:
            texts = pc.replace_substring(texts, character, character.lower())
        validity, offsets, data = texts.buffers()
        normalised_data = pa.py_buffer(data.to_pybytes().translate(_TOKEN_BYTES))
        normalised_texts = pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalised_data]
        )
        tokens = pc.ascii_split_whitespace(normalised_texts)
        text_ids = pc.list_parent_indices(tokens).to_numpy()
        token_ids = (
            pc.index_in(tokens.flatten(), words).fill_null(unknown_id).to_numpy()
        )
        match_positions = np.flatnonzero(~np.isnan(polarity_weights[token_ids]))

        def get_preceding_ids(distance: int) -> np.ndarray:
            preceding_positions = np.maximum(match_positions - distance, 0)
            in_same_text = (match_positions >= distance) & (
                text_ids[preceding_positions] == text_ids[match_positions]
            )
            return np.where(in_same_text, token_ids[preceding_positions], unknown_id)

        preceding_ids = get_preceding_ids(1)
        is_intensified = ~np.isnan(intensifier_weights[preceding_ids])
        is_negated = is_negation[
            np.where(is_intensified, get_preceding_ids(2), preceding_ids)
        ]
        scaled_weights = polarity_weights[token_ids[match_positions]] * np.where(
            is_intensified, intensifier_weights[preceding_ids], 1.0
        )
        contributions = np.clip(
            scaled_weights * np.where(is_negated, NEGATION_FACTOR, 1.0), -1.0, 1.0
        )
        totals = np.bincount(
            text_ids[match_positions], weights=contributions, minlength=len(texts)
        )
        return pa.array(
            totals
            / np.maximum(
                np.bincount(text_ids[match_positions], minlength=len(texts)), 1
            )
        )

    return score_batch

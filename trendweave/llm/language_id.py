"""Compression-based language identification.

Each language is modelled as a Zstandard raw-content dictionary of its common words, which the compressor
can back-reference. A text is assigned the language whose dictionary gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm.sampling import count_labels, sample_per_label
from trendweave.llm.tasks import (
    Batches,
    map_batches,
    offsets_of,
    apply_text_udf,
    concat_ranges,
    chunk_text_batches,
    text_or_empty,
)
from trendweave.llm.words import to_utf8_bytes, plain, split_words

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Compress texts in windows. In one long frame, matches against the text itself would outweigh any dictionary.
_WINDOW_BYTES = 4_096
# Without padding, Zstandard stores very short texts uncompressed, giving the same size for every language.
_PADDING = bytes(32)
_COMPRESSION_LEVEL = 6
# A word that is over this many times as frequent in another language is treated as foreign and excluded.
_FOREIGN_RATIO = 10
_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("score", pa.float64()),
        ("margin", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One dictionary per language, most common language first, and the minimum margin to accept a prediction."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.01

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
        sample_size: int = 512,
        dictionary_bytes: int = 2**16,
        max_languages: int = 512,
        min_margin: float = 0.01,
    ) -> LanguageIdentifier:
        """Build each language's dictionary from the most frequent words in up to ``sample_size`` full documents.

        Ids are used only for sampling. Rows with no language or no letters are ignored, and sampled
        texts are deduplicated. The model size is at most ``max_languages * dictionary_bytes`` bytes.
        """
        valid_df = labelled_df.select(
            F.col(id_column).alias("id"),
            F.col(text_column).alias("text"),
            F.col(language_column).cast("string").alias("label"),
        ).filter(F.col("label").isNotNull() & has_letter("text"))
        label_counts = count_labels(valid_df, max_languages)
        sample_df = sample_per_label(valid_df, label_counts, sample_size).select(
            "label", text_or_empty("text").alias("text")
        )
        word_counts_df = map_batches(
            sample_df.distinct(), _count_words, "label string, word string, n long"
        )
        dictionaries = dict(
            _build_dictionaries(word_counts_df, dictionary_bytes).collect()
        )
        languages = sorted(
            label_counts, key=lambda language: (-label_counts[language], language)
        )
        return cls(
            {
                language: bytes(dictionaries.get(language, b""))
                for language in languages
            },
            min_margin,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``language``, ``score``, ``margin`` and ``rejected``, computed from the full text.

        ``margin`` is the fraction of bytes that the best language saves over the second best, and the
        prediction is ``rejected`` if that is below ``min_margin``. ``score`` is the best language's
        probability, assuming each byte saved doubles the odds. Ties go to the more common language and are
        rejected. Text that is null or has no letters returns ``und`` with score 0 and is rejected, as is
        all text if the model has no languages. With a single language, the margin is 1.
        """
        return apply_text_udf(
            text,
            self.verdicts,
            "language string, score double, margin double, rejected boolean",
        )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        if not self.dictionaries:
            return pa.array(
                [(UNDETERMINED, 0.0, 0.0, True)] * len(texts), _PREDICTION_TYPE
            )
        sizes = _compressed_sizes(
            texts, map(_create_compressor, self.dictionaries.values())
        )
        sorted_sizes = np.sort(sizes, axis=0)
        contains_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        margin = contains_letter * (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1.0
        )
        score = contains_letter / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0)
        language = pc.if_else(
            contains_letter,
            pa.array(list(self.dictionaries)).take(sizes.argmin(axis=0)),
            UNDETERMINED,
        )
        rejected = ~contains_letter | (margin < self.min_margin)
        return pa.StructArray.from_arrays(
            [language, score, margin, rejected], fields=list(_PREDICTION_TYPE)
        )


def has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(_LETTER_PATTERN)


def _count_words(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        for label in chunk["label"].unique():
            words = split_words(
                plain(chunk["text"].filter(pc.equal(chunk["label"], label)))
            )
            word_counts = {
                "word": words.vocabulary.cast(pa.string()),
                "n": np.bincount(words.codes),
            }
            yield pa.record_batch(
                {"label": pa.repeat(label, len(words.vocabulary))} | word_counts
            )


def _build_dictionaries(word_counts_df: DataFrame, max_bytes: int) -> DataFrame:
    """Build a dictionary of up to ``max_bytes`` bytes for each ``label``, excluding foreign words.

    The most frequent words come last, where back-references are cheapest.
    """
    language_window = Window.partitionBy("label")
    entry_bytes = F.octet_length("word") + 1
    joined_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("n", "word")))["word"], " "
    )
    return (
        word_counts_df.groupBy("label", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(language_window))
        .withColumn("highest", F.max("share").over(Window.partitionBy("word")))
        .filter(F.col("share") * _FOREIGN_RATIO >= F.col("highest"))
        .withColumn(
            "before",
            F.sum(entry_bytes).over(
                language_window.orderBy(F.desc("n"), F.desc("word"))
            )
            - entry_bytes,
        )
        .filter(F.col("before") < max_bytes)
        .groupBy("label")
        .agg(
            F.substr(
                F.concat(F.lit(" "), joined_words).cast("binary"), F.lit(-max_bytes)
            )
        )
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the normalised words, each prefixed with one space, and the byte length of each text."""
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    content, lengths = to_utf8_bytes(
        pc.binary_join_element_wise(empty, plain(texts), space)
    )
    starts = offsets_of(lengths)[:-1]
    keep_mask = content != ord(" ")
    keep_mask[1:] |= content[:-1] != ord(" ")
    keep_mask[starts] = True
    return content[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def _compressed_sizes(
    texts: pa.Array, compressors: Iterable[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes (at least 1) per compressor and text, excluding empty-frame overhead."""
    content, lengths = _normalise_texts(texts)
    window_counts = -(-lengths // _WINDOW_BYTES)
    starts = (
        np.repeat(offsets_of(lengths)[:-1], window_counts)
        + concat_ranges(np.zeros_like(window_counts), window_counts) * _WINDOW_BYTES
    )
    windows = [window.tobytes() + _PADDING for window in np.split(content, starts[1:])]
    sizes = np.array(
        [
            list(map(len, map(compressor.compress, [_PADDING, *windows])))
            for compressor in compressors
        ]
    )
    return np.add.reduceat(
        np.maximum(sizes[:, 1:] - sizes[0, 0], 1),
        offsets_of(window_counts)[:-1],
        axis=1,
    )

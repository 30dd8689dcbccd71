"""Batch encoding of texts to token ids, using a serialized ``tokenizers`` definition."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendweave.llm.tasks import offsets_of, concat_ranges, slice_by_size
from trendweave.llm.words import split_words

_MAX_CACHED_WORDS = 750_000
_WORDS_PER_BATCH = 2**16
_BYTES_PER_BATCH = 2**18
_BYTES_PER_ENCODING = 32
_PROBE_TEXT = " It's 42,\tisn't  it?\r\nÉté (2x) \x0b\x0cend "


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, lengths = [np.empty(0, np.uint32)], []
        for span in slice_by_size(
            pc.binary_length(texts).to_numpy() + _BYTES_PER_ENCODING, _BYTES_PER_BATCH
        ):
            batch = texts[span].to_numpy(zero_copy_only=False).tolist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), np.array(lengths, np.int64)


class WordEncoder(Encoder):
    """A much faster equivalent of ``Encoder`` for tokenizers that split on whitespace and discard it.

    Each distinct word is encoded once. Words are cached for later batches until the cache is full;
    frequent words appear early, so the cache covers them.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = super().encode(self._words)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "This tokenizer's ids depend on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.large_string())
        # Build the hash table on the batch vocabulary, which is smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_new = cache_indices < 0
        new_words = vocabulary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        new_ids, new_lengths = super().encode(new_words)
        ids = np.concatenate([self._ids, new_ids])
        lengths = np.concatenate([self._lengths, new_lengths])
        if len(self._words) < _MAX_CACHED_WORDS and len(ids) < 8 * _MAX_CACHED_WORDS:
            self._words, self._ids, self._lengths = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                lengths,
            )

        starts = offsets_of(lengths)[cache_indices]
        counts = lengths[cache_indices]
        code_batches = np.array_split(
            words.codes, len(words.codes) // _WORDS_PER_BATCH + 1
        )
        encoded = np.concatenate(
            [ids[concat_ranges(starts[codes], counts[codes])] for codes in code_batches]
        )
        return encoded, np.diff(
            offsets_of(counts[words.codes])[offsets_of(words.lengths)]
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    # Each task has one core. Extra threads would only contend with other tasks, and each would allocate its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition) if by_word else Encoder(definition)

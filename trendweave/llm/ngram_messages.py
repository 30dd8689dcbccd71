"""Partition the n-grams of a text chunk by shard and serialize them for a shuffle."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from trendweave.llm.sorting import find_runs, count_spare_bits, stable_sort
from trendweave.llm.tasks import offsets_of
from trendweave.llm.words import split_and_hash_words, mix64

START, END = 0, 1

_SIGN_BIT = np.uint64(1 << 63)
_MIN_DIGEST_BITS = 8

# Variable-length integer encoding: the prefix byte is the value itself, a tag for the range of 2**8 or 2**16
# values that contains it, or a marker that the full 64-bit value follows.
_BYTE_RANGES, _WORD_RANGES, _WIDE = 128, 223, 255
_RANGE_SIZES = np.repeat(
    [1, 2**8, 2**16, 1], np.diff([0, _BYTE_RANGES, _WORD_RANGES, _WIDE, 256])
)
_RANGE_STARTS = offsets_of(_RANGE_SIZES)
_RANGE_LOOKUP = np.repeat(np.arange(256, dtype=np.uint8), _RANGE_SIZES)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a negative 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    hashes, lengths = split_and_hash_words(pc.ascii_lower(texts))
    return (hashes | _SIGN_BIT).view(np.int64), lengths


@dataclass(frozen=True)
class ShardLayout:
    """A model's word id mapping and n-gram partitioning scheme.

    The most frequent words use their rank as their id, which encodes compactly. All others use their hash.

    Attributes:
        hashes: Hashes of the frequent words in rank order, after two slots reserved for ``START`` and ``END``.
        counts: Occurrence count of each entry in ``hashes``.
        spread: Number of leading entries treated as hot keys, whose n-grams are spread across all
            shards. All other n-grams are co-located by first word.
        fan_out: Maximum number of messages that a chunk of n-grams is split into; see ``widths``.
    """

    order: int
    shards: int
    hashes: np.ndarray
    counts: np.ndarray
    spread: int
    fan_out: int

    @cached_property
    def widths(self) -> list[int]:
        """The number of adjacent shards that share a destination at each routing hop. The last width is 1.

        With many shards, splitting a chunk into one message per shard would leave only a few n-grams in each.
        Messages are routed to shard ranges instead, where relays merge those of many chunks and split them again.
        """
        num_hops = next(hops for hops in count(1) if self.fan_out**hops >= self.shards)
        branching_factor = math.ceil(self.shards ** (1 / num_hops))
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    def word_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids of all texts, and the word count of each text."""
        hashes, lengths = hash_tokens(texts)
        ranks = self._ranks.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks), lengths

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one n-gram per column, starting at each text's ``START`` and at each word, padded with ``END``."""
        windows = np.empty((self.order, len(ids) + len(lengths)), np.int64)
        windows[0] = np.insert(ids, offsets_of(lengths)[:-1], START)
        last_indices = np.cumsum(lengths + 1) - 1
        for prev_row, row in pairwise(windows):
            row[:-1] = prev_row[1:]
            row[last_indices] = END
        return windows

    def route(self, windows: np.ndarray, width: int = 1) -> RoutedNgrams:
        """Sort the n-grams deterministically by range of ``width`` shards, then by first word.

        The sort key also includes some digest bits, so duplicates become adjacent and are deduplicated. A collision
        on those bits may leave a duplicate in the output, which costs space but does not affect counts.
        """
        first_ids, second_ids, *remaining_rows = windows.view(np.uint64)
        first_hashes = mix64(first_ids)
        digests = first_hashes + second_ids
        shard_ids = mix64(
            np.where(first_ids < self.spread, digests, first_hashes)
        ) % np.uint64(self.shards)
        rank_bits = len(self.hashes).bit_length()
        keys = shard_ids.view(np.int64) // width << rank_bits | np.minimum(
            first_ids, len(self.hashes)
        ).view(np.int64)
        for ids in remaining_rows:
            digests = mix64(digests) + ids
        digest_bits = max(_MIN_DIGEST_BITS, count_spare_bits(keys))
        keys, sort_order = stable_sort(
            keys << digest_bits | digests.view(np.int64) & (2**digest_bits - 1)
        )
        starts, inverse = find_runs(digests.take(sort_order), sort_order)
        return RoutedNgrams(
            windows,
            sort_order.take(starts),
            keys.take(starts) >> (rank_bits + digest_bits),
            inverse,
        )


@dataclass(frozen=True)
class RoutedNgrams:
    """Deduplicated n-grams and their destination shards.

    ``listed`` indexes the retained columns of ``windows``, ``shards`` holds their destinations, and ``places``
    maps each window to the position of its n-gram in ``listed``.
    """

    windows: np.ndarray
    listed: np.ndarray
    shards: np.ndarray
    places: np.ndarray

    @cached_property
    def ngrams(self) -> np.ndarray:
        return self.windows.take(self.listed, axis=1)

    def by_shard(self) -> Iterator[tuple[int, slice]]:
        bounds = [
            0,
            *(np.flatnonzero(np.diff(self.shards)) + 1).tolist(),
            len(self.shards),
        ]
        return (
            (int(self.shards[start]), slice(start, stop))
            for start, stop in zip(bounds, bounds[1:])
        )


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns in order of first occurrence, and each input column's index among them."""
    digests = np.zeros(ngrams.shape[1], np.uint64)
    for ids in ngrams:
        digests = mix64(digests) + ids.view(np.uint64)
    inverse, unique_digests = pd.factorize(digests)
    unique_indices = np.empty(len(unique_digests), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def pack_ngrams(rows: np.ndarray) -> bytes:
    """Serialize routed n-grams with ``pack``, delta-encoding the ascending ids of their frequent first words."""
    deltas = rows.copy()
    num_frequent = np.count_nonzero(rows[0] >= 0)
    deltas[0, :num_frequent] = np.diff(rows[0, :num_frequent], prepend=0)
    return pack(deltas)


def unpack_ngrams(packed: bytes) -> np.ndarray:
    rows = unpack(packed)
    num_frequent = np.count_nonzero(rows[0] >= 0)
    rows[0, :num_frequent] = np.cumsum(rows[0, :num_frequent])
    return rows


def pack(rows: np.ndarray) -> bytes:
    """Variable-length encode a matrix of mostly small integers, compressing each kind of byte as its own stream."""
    values = rows.ravel()
    prefixes = values.astype(np.uint8)
    large_idx = np.flatnonzero(values.view(np.uint64) >= _BYTE_RANGES)
    large_values = values.take(large_idx)
    prefixes[large_idx] = tags = _RANGE_LOOKUP.take(
        np.minimum(large_values.view(np.uint64), len(_RANGE_LOOKUP) - 1).view(np.int64)
    )
    residuals = large_values - _RANGE_STARTS.take(tags)
    is_narrow = tags < _WIDE
    low_bytes = residuals.astype(np.uint8).compress(is_narrow)
    high_bytes = (residuals.compress(is_narrow & (tags >= _WORD_RANGES)) >> 8).astype(
        np.uint8
    )
    wide_values = large_values.compress(~is_narrow).astype("<i8")
    streams = (
        np.array(rows.shape, "<i8"),
        *prefixes.reshape(rows.shape),
        low_bytes,
        high_bytes,
        wide_values,
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(stream.nbytes for stream in streams)
    )
    # Flush a block after each stream so that it gets its own entropy coding.
    blocks = [
        compressor.compress(stream)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for stream in streams
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    buffer = io.BytesIO(zstandard.decompress(packed))

    def read_array(length: int, dtype: str) -> np.ndarray:
        return np.frombuffer(buffer.read(length * np.dtype(dtype).itemsize), dtype)

    shape = read_array(2, "<i8")
    prefixes = read_array(shape.prod(), "u1")
    values = prefixes.astype(np.int64)
    large_idx = np.flatnonzero(prefixes >= _BYTE_RANGES)
    tags = prefixes.take(large_idx)
    is_narrow = tags < _WIDE
    wide_idx = large_idx.compress(~is_narrow)
    large_idx = large_idx.compress(is_narrow)
    tags = tags.compress(is_narrow)
    large_values = _RANGE_STARTS.take(tags) + read_array(len(tags), "u1")
    three_byte_idx = np.flatnonzero(tags >= _WORD_RANGES)
    large_values[three_byte_idx] += np.int64(256) * read_array(
        len(three_byte_idx), "u1"
    )
    values[large_idx], values[wide_idx] = large_values, read_array(len(wide_idx), "<i8")
    return values.reshape(shape)

"""Elias-Fano encoding of non-decreasing sequences, with vectorised random access to the encoded buffer."""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER = np.dtype([("length", "<i8"), ("low_bits", "<i8")])
_WORD_BYTES = 8
# A value's low bits, plus an offset of up to 7 bits within the first byte, must fit in one 64-bit read.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode in about ``2 + log2(last / length)`` bits per value: low bits packed, high bits as unary gaps."""
    values = np.ascontiguousarray(values, "<i8")
    length = len(values)
    low_bits = (
        min(_MAX_LOW_BITS, (int(values[-1]) // length >> 1).bit_length())
        if length
        else 0
    )
    lows = np.unpackbits(
        values.view(np.uint8).reshape(-1, _WORD_BYTES),
        axis=1,
        count=low_bits,
        bitorder="little",
    )
    one_positions = (values >> low_bits) + np.arange(length)
    highs = np.zeros(one_positions.max(initial=0) + 1, bool)
    highs[one_positions] = True
    parts = np.array((length, low_bits), _HEADER), *(
        np.packbits(bits, bitorder="little") for bits in (lows, highs)
    )
    return b"".join(part.tobytes() for part in parts) + bytes(_WORD_BYTES)


class EliasFano:
    """A view over a buffer produced by ``encode``. Only the select indexes over the high bits are built in memory."""

    def __init__(self, buffer):
        self._length, self._low_bits = np.frombuffer(buffer, _HEADER, count=1)[0].item()
        low_bytes = -(-self._length * self._low_bits // 8)
        self._words = np.ndarray(
            low_bytes + 1, "<i8", buffer, offset=_HEADER.itemsize, strides=1
        )
        highs = np.frombuffer(buffer, np.uint8, offset=_HEADER.itemsize + low_bytes)
        self._unary = np.unpackbits(highs, bitorder="little").view(bool)
        self._index_type = np.min_scalar_type(-len(self._unary))
        self._ones = np.flatnonzero(self._unary).astype(self._index_type)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = self._ones.take(positions) - positions
        return (
            highs << self._low_bits | self._lows(positions) if self._low_bits else highs
        )

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (self._words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._low_bits) - 1
        )

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(~self._unary)
        return np.concatenate(
            ([0], zero_positions - np.arange(len(zero_positions))),
            dtype=self._index_type,
        )

    def successors(
        self, targets: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the first position in each range whose value is at least the target, or the range's stop if none."""
        # Zeros in the unary code delimit the values sharing the target's high bits, so binary search only the low bits.
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        positions, stops = (
            self._bucket_starts[offset:].take(buckets).clip(starts, stops)
            for offset in (0, 1)
        )
        active_queries = np.flatnonzero(positions < stops)
        targets, starts, stops = (
            targets.take(active_queries) & ((1 << self._low_bits) - 1),
            positions.take(active_queries),
            stops.take(active_queries),
        )
        while len(active_queries):
            midpoints = (starts + stops) >> 1
            below_target = self._lows(midpoints) < targets
            starts, stops = np.where(below_target, midpoints + 1, starts), np.where(
                below_target, stops, midpoints
            )
            positions[active_queries] = starts
            unresolved = np.flatnonzero(starts < stops)
            active_queries, targets, starts, stops = (
                array.take(unresolved)
                for array in (active_queries, targets, starts, stops)
            )
        return positions

"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). If no shingle repeats, probability Jaccard equals the ordinary Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendweave.llm.tasks import offsets_of, concat_ranges, segment_sums
from trendweave.llm.words import hash_words, mix64, split_words

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive counters far apart.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_STEP = 64


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` lowercased words, sorted per text, and each text's shingle count.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_starts = offsets_of(words.lengths + width)
    padded_hashes = np.zeros(padded_starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_starts[:-1], words.lengths)] = hash_words(
        words.vocabulary
    )[words.codes]
    rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= _STRIDE
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_starts[:-1], counts)]).view(
        np.int64
    )
    for start, stop in pairwise(offsets_of(counts).tolist()):
        hashes[start:stop].sort()
    return hashes, counts


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets in flat arrays. Set i holds ``sizes[i]`` consecutive ``elements``, in ascending order."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def counting(cls, shingles: np.ndarray, counts: np.ndarray) -> WeightedSets:
        """Build sets from the output of ``hash_shingles``, weighting each shingle by its occurrence count."""
        bounds = offsets_of(counts)
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.diff(np.searchsorted(run_starts, bounds)),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        return offsets_of(self.sizes)

    def span(self, set_id: int) -> slice:
        return slice(self.bounds[set_id], self.bounds[set_id + 1])

    @cached_property
    def totals(self) -> np.ndarray:
        return segment_sums(self.weights, self.sizes)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the probability Jaccard similarity of each set in ``left`` to the corresponding set in ``right``.

        This is the sum over shared elements i of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``.
        """
        pair_ids, left_idx, right_idx = self._shared(left, right)
        x = self.weights[left_idx]
        y = self.weights[right_idx]
        # When sorted by descending x / y, the maximum is the x term up to i and the y term after it.
        sort_order = np.lexsort((y / x, pair_ids))
        x, y = x[sort_order], y[sort_order]
        bounds, x_cumsum, y_cumsum = map(
            offsets_of, (np.bincount(pair_ids, minlength=len(left)), x, y)
        )
        x_terms = self.totals[left][pair_ids] - (
            x_cumsum[bounds[pair_ids + 1]] - x_cumsum[1:]
        )
        y_terms = self.totals[right][pair_ids] - (
            y_cumsum[1:] - y_cumsum[bounds[pair_ids]]
        )
        return np.bincount(
            pair_ids, 1 / (x_terms / x + y_terms / y), minlength=len(left)
        )

    def _shared(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each pair of sets, returning the pair id and both indices into ``elements`` for every match."""
        pair_bits = len(left).bit_length() + 1

        def build_join_keys(
            set_ids: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            # Put the pair id in the high bits so that the keys of all pairs form one sorted array.
            pair_ids = np.arange(len(set_ids)).repeat(self.sizes[set_ids])
            indices = concat_ranges(self.bounds[set_ids], self.sizes[set_ids])
            return (
                pair_ids,
                indices,
                (pair_ids << 64 - pair_bits) + (self.elements[indices] >> pair_bits),
            )

        (pair_ids, left_idx, left_keys), (_, right_idx, right_keys) = build_join_keys(
            left
        ), build_join_keys(right)
        positions = np.searchsorted(right_keys[:-1], left_keys)
        is_shared = (right_keys[positions] == left_keys) & (
            self.elements[right_idx[positions]] == self.elements[left_idx]
        )
        return pair_ids[is_shared], left_idx[is_shared], right_idx[positions[is_shared]]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return one signature row per set. Two rows match in a register with probability equal to the sets' similarity.

        Each element emits arrivals as a Poisson process whose rate is its weight, each to a random
        register, and a register keeps the element that arrives first. An element stops once its arrival time
        reaches the maximum over its set's registers, so a large set costs about one arrival per element.
        """
        min_times = np.full(len(self.sizes) * num_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        elements = self.elements.view(np.uint64)
        weights = self.weights
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        last_times = np.zeros(len(elements))
        num_emitted = 0
        while len(elements):
            batch_size = min(max(1, num_emitted // 2), _MAX_ARRIVALS_PER_STEP)
            random_bits = mix64(
                elements
                + np.arange(num_emitted, num_emitted + batch_size, dtype=np.uint64)[
                    :, None
                ]
                * _STRIDE
            )
            uniforms = (
                random_bits.view(np.uint32).reshape(batch_size, -1, 2) + 0.5
            ) / 2**32
            times = last_times - np.log(uniforms[..., 0]).cumsum(axis=0) / weights
            slots = set_ids * num_registers + (uniforms[..., 1] * num_registers).astype(
                np.int64
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            arrival_idx, element_idx = np.nonzero(min_times[slots] == times)
            registers[slots[arrival_idx, element_idx]] = elements[element_idx]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[set_ids]
            )
            elements = elements[active]
            weights = weights[active]
            set_ids = set_ids[active]
            last_times = times[-1, active]
            num_emitted += batch_size
        return registers.reshape(-1, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band. Two sets share a key if all registers in that band match."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * _STRIDE
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


class SimilarityBounds:
    """Upper bounds on the similarity of one set to many others, exact if no shingle repeats. Sets must be non-empty."""

    def __init__(self, weighted_sets: WeightedSets):
        self._bags = weighted_sets
        unique_elements, self._codes = np.unique(
            weighted_sets.elements, return_inverse=True
        )
        self._shares = weighted_sets.weights / weighted_sets.totals.repeat(
            weighted_sets.sizes
        )
        self._probe = np.zeros(len(unique_elements))

    def against(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return ``1 / (1/a + 1/b - 1)``, where a and b are the fractions of each set's weight on shared elements."""
        query_span = self._bags.span(query_id)
        sizes = self._bags.sizes[candidate_ids]
        element_idx = concat_ranges(self._bags.bounds[candidate_ids], sizes)
        starts = offsets_of(sizes)[:-1]
        self._probe[self._codes[query_span]] = self._shares[query_span]
        query_weights = self._probe[self._codes[element_idx]]
        self._probe[self._codes[query_span]] = 0
        a = np.add.reduceat(query_weights, starts)
        b = np.add.reduceat(self._shares[element_idx] * (query_weights > 0), starts)
        return np.divide(
            a * b, a + b - a * b, out=np.zeros(len(candidate_ids)), where=a > 0
        )

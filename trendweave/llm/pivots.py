"""Select the pivots of a pivot-permutation index and calibrate its parameters on a sample."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from trendweave.llm.vectors import rescale_rows

# Candidate pivot spacings, as multiples of the distance within which two vectors count as near duplicates.
_PIVOT_SPACING_FACTORS = (3, 2, 1.5)
_MIN_SIGNATURE_LENGTH = 12
_SIMILARITY_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class Pivots:
    """Pivots stored as unit ``directions`` from the data's ``centre``. Centring spreads out similarly oriented vectors.

    Attributes:
        described: Signature length, the number of nearest pivots that represent a vector.
        indexed: Number of leading signature pivots under which a vector is indexed.
        min_shared: Minimum number of pivots that two signatures must share to form a candidate pair.
    """

    centre: np.ndarray
    directions: np.ndarray
    described: int = 1
    indexed: int = 1
    min_shared: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_pivots: int,
        threshold: float,
        recall: float,
        num_pairs: int,
    ) -> Pivots:
        """Select pivots from the first ``max_pivots`` vectors and calibrate on the rest.

        Calibration pairs each of ``num_pairs`` sampled vectors with a synthetic neighbour at exactly the threshold,
        then picks the cheapest parameters that achieve the target ``recall`` on these worst-case pairs.
        """
        points = _l2_normalize(rescale_rows(sample))
        rng = np.random.default_rng(0)
        pivot_points = _select_spaced_pivots(
            points[:max_pivots].astype(np.float32), math.sqrt(2 - 2 * threshold)
        )
        pivots = cls(
            pivot_points.mean(axis=0),
            _l2_normalize(pivot_points - pivot_points.mean(axis=0)),
        )

        anchors = rng.choice(
            points[max_pivots:] if len(points) > max_pivots else points, num_pairs
        )
        # Real near duplicates differ along the directions in which the data varies, which are those that reorder pivots.
        noise = (
            rng.choice(pivot_points, num_pairs)
            - rng.choice(pivot_points, num_pairs)
            + 1e-6 * rng.normal(size=anchors.shape)
        )
        noise = _l2_normalize(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        return pivots._calibrated(
            anchors,
            threshold * anchors + math.sqrt(1 - threshold**2) * noise,
            (1 - recall) / 2,
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, in order of increasing distance."""
        signatures = []
        for batch in np.array_split(
            vectors, 1 + len(vectors) * len(self.directions) // _SIMILARITY_BATCH_SIZE
        ):
            distances = (self.centre - _l2_normalize(rescale_rows(batch))).astype(
                np.float32
            ) @ self.directions.T
            nearest = np.argpartition(distances, self.described - 1, axis=1)[
                :, : self.described
            ]
            sort_order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            signatures.append(np.take_along_axis(nearest, sort_order, axis=1))
        return np.vstack(signatures)

    def _calibrated(
        self, left: np.ndarray, right: np.ndarray, miss_rate: float
    ) -> Pivots:
        """Double the signature length until enough pairs share a pivot. Using all pivots guarantees termination."""
        signature_length = _MIN_SIGNATURE_LENGTH
        while True:
            candidate = replace(
                self, described=min(signature_length, len(self.directions))
            )
            left_signatures, right_signatures = (
                candidate.nearest(side) for side in (left, right)
            )
            pair_offsets = np.arange(len(left))[:, None] * len(self.directions)
            _, *indices = np.intersect1d(
                left_signatures + pair_offsets,
                right_signatures + pair_offsets,
                return_indices=True,
            )
            (pair_ids, _), ranks = np.divmod(indices, candidate.described)
            min_prefix_lengths = np.full(len(left), candidate.described + 1)
            np.minimum.at(min_prefix_lengths, pair_ids, ranks.max(axis=0) + 1)
            if (
                prefix_length := np.quantile(
                    min_prefix_lengths, 1 - miss_rate, method="higher"
                )
            ) <= candidate.described:
                min_shared = np.quantile(
                    np.bincount(pair_ids, minlength=len(left)),
                    miss_rate,
                    method="lower",
                )
                return replace(
                    candidate,
                    indexed=int(prefix_length),
                    min_shared=max(1, int(min_shared)),
                )
            signature_length *= 2


def _select_spaced_pivots(points: np.ndarray, duplicate_distance: float) -> np.ndarray:
    """Remove near duplicates, then apply the widest spacing that retains at least 75% of the remaining points.

    Pivots within one near-duplicate cluster would be ranked by noise, which would split the cluster.
    """
    deduplicated = _filter_by_min_distance(points, duplicate_distance)
    subsets = (
        _filter_by_min_distance(deduplicated, factor * duplicate_distance)
        for factor in _PIVOT_SPACING_FACTORS
    )
    return next(
        (subset for subset in subsets if 4 * len(subset) >= 3 * len(deduplicated)),
        deduplicated,
    )


def _filter_by_min_distance(points: np.ndarray, min_distance: float) -> np.ndarray:
    is_selected = np.ones(len(points), bool)
    for i, point in enumerate(points):
        if is_selected[i]:
            is_selected[i + 1 :] &= points[i + 1 :] @ point < 1 - min_distance**2 / 2
    return points[is_selected]


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)

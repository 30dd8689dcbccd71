"""Sort and group non-negative integer keys within a task, using a single sort."""

from __future__ import annotations

import numpy as np


def count_spare_bits(keys: np.ndarray) -> int:
    """Count the bits left in an int64 after packing a key and its index. Negative if they do not fit."""
    return 63 - int(keys.max(initial=0)).bit_length() - len(keys).bit_length()


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order and their original indices. Equal keys keep their input order."""
    if count_spare_bits(keys) < 0:
        sort_indices = np.argsort(keys, kind="stable")
        return keys[sort_indices], sort_indices
    # Packing the index into the low bits makes a plain sort stable, and is much faster than a stable argsort.
    index_bits = len(keys).bit_length()
    packed_keys = keys << index_bits | np.arange(len(keys))
    packed_keys.sort()
    return packed_keys >> index_bits, packed_keys & (2**index_bits - 1)


def find_runs(
    sorted_values: np.ndarray, sort_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and each element's run id in the original order."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_ids = np.empty_like(sort_indices)
    run_ids[sort_indices] = np.cumsum(is_run_start) - 1
    return np.flatnonzero(is_run_start), run_ids

"""Tiled all-pairs comparison within a list, without materializing the list or its pairs in a single task.

A list is partitioned into blocks of bounded size, and each pair of blocks is a tile processed by one task.
Each tile returns a spanning forest of its matches, so its output is never larger than its input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ["low_block", "high_block"]


def replicate_to_tiles(
    members: DataFrame, block_id: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that pairs its block with one of the first ``num_blocks`` blocks."""
    replicated = members.withColumn("block", block_id).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots

"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is its nearest reference points (pivots), nearest first. The vector is added to the
inverted lists of the first few. Two vectors in the same list are candidates if their signatures share
enough pivots, and are linked if their exact cosine similarity meets the threshold. See Tellez, Chavez
and Navarro, "Succinct Nearest Neighbor Search" (2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.llm.pivots import Pivots
from trendweave.llm.tasks import (
    Batches,
    broadcast_if_small,
    flatten,
    map_batches,
    map_groups,
    matrix_to_list_array,
    shuffles_released,
)
from trendweave.llm.tiles import TILE_KEYS, replicate_to_tiles, find_local_roots
from trendweave.llm.vectors import as_matrix, is_finite, rescale_rows
from trendweave.operators.components import find_connected_components
from trendweave.operators.relational import join_summary
from trendweave.runtime import checkpoint

_LIST_KEYS = ["group", "dimensions", "pivot"]
_SUBLIST_KEYS = [*_LIST_KEYS, "second"]
# Sentinel used as the secondary pivot of a list that is not split.
_UNSPLIT = -1


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. The index is fitted on a sample of at most ``max_pivots + probes`` vectors.

    Attributes:
        max_pivots: At most 32,767. Up to this cap, the pivot count grows with the square root of the vector count.
        recall: Target recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
        probes: Number of pairs used to estimate recall; see ``Pivots.fit``.
        block_size: Mean number of vectors per block when a long list is hash-partitioned.
    """

    max_pivots: int = 16_384
    recall: float = 0.99
    probes: int = 4_096
    block_size: int = 1_024


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link vectors within each group whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per integer ID: the ID, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest ID in its connected component) and ``kept`` (whether the two IDs are equal).
    There are no false positives and very few false negatives. Exact duplicates are indexed once.

    A vector gets no links if it is null, empty or zero, has a null or non-finite component, or
    has a null group. Vectors of different lengths are never linked. Duplicate IDs count once, and rows
    with a null ID are dropped. Empty input gives an empty result.
    """
    if index.max_pivots >= 2**15 or not -1 <= threshold <= 1:
        raise ValueError(
            "A pivot's number must fit 16 bits, and the threshold must be a cosine"
        )
    group = F.col(group_column) if group_column else F.lit(0)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        group.alias("group"),
    ).filter(F.col("id").isNotNull())
    is_valid = (
        is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
        & F.col("group").isNotNull()
    )
    hash_parts = [
        F.xxhash64(F.lit(part), "group", "vector").alias(part)
        for part in ("high", "low")
    ]
    rows = rows.withColumn("fingerprint", F.when(is_valid, F.struct(*hash_parts)))

    with shuffles_released(vectors.sparkSession):
        fingerprints = checkpoint(
            rows.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
        )
        valid_fingerprints = fingerprints.filter(F.col("fingerprint").isNotNull())
        pivots = vectors.sparkSession.sparkContext.broadcast(
            _fit(rows, valid_fingerprints, threshold, index)
        )
        copy_counts = valid_fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        unique_vectors = _described(
            rows.drop("id")
            .dropDuplicates(["fingerprint"])
            .join(copy_counts, "fingerprint"),
            pivots,
        )
        tiles = _tiles(
            unique_vectors.drop("fingerprint"), pivots.value, index.block_size
        )
        link_tile = partial(_link_tile, threshold=threshold, pivots=pivots)
        # The join co-locates all tiles of a list. Repartition, or Spark would process them in a single task.
        partitioned_tiles = tiles.repartition(*_SUBLIST_KEYS, *TILE_KEYS)
        tile_links = checkpoint(
            map_groups(
                partitioned_tiles,
                _SUBLIST_KEYS + TILE_KEYS,
                link_tile,
                "id long, links long, root long",
            )
        )

    roots = find_connected_components(
        tile_links.select("id", "root")
    ).withColumnRenamed("node", "id")
    link_summary = (
        unique_vectors.join(
            tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    invalid_rows = fingerprints.filter(F.col("fingerprint").isNull()).withColumns(
        {"n_links": F.lit(0), "component_id": F.col("id")}
    )
    return (
        join_summary(valid_fingerprints, link_summary, ["fingerprint"])
        .unionByName(invalid_rows)
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .select(F.col("id").alias(id_column), "n_links", "component_id", "kept")
    )


def _fit(
    rows: DataFrame,
    valid_fingerprints: DataFrame,
    threshold: float,
    index: PivotIndexConfig,
) -> Pivots:
    if not (num_vectors := valid_fingerprints.count()):
        return Pivots(np.zeros(1), np.zeros((1, 1)))
    num_pivots = min(index.max_pivots, math.ceil(2 * math.sqrt(num_vectors)))
    sampled_rows = (
        rows.dropna(subset="fingerprint")
        .orderBy(F.xxhash64("id"), "id")
        .limit(num_pivots + index.probes)
    )
    sample = as_matrix(sampled_rows.select("vector").toArrow()["vector"])
    return Pivots.fit(sample, num_pivots, threshold, index.recall, index.probes)


def _described(unique_vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    """Add a ``nearest`` column holding each vector's pivot signature."""

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            signatures = pivots.value.nearest(
                as_matrix(batch["vector"], len(pivots.value.centre))
            )
            yield batch.append_column(
                "nearest", matrix_to_list_array(signatures.astype(np.int16))
            )

    return checkpoint(
        map_batches(
            unique_vectors,
            add_signatures,
            f"{unique_vectors.schema.toDDL()}, nearest array<short>",
        )
    )


def _tiles(described: DataFrame, pivots: Pivots, block_size: int) -> DataFrame:
    """Replicate each vector to its tiles in every inverted list that it shares with another vector.

    A long list is split by a secondary pivot when that yields fewer tile rows. This loses no candidates:
    two signatures with enough pivots in common also share one of their few lowest-numbered pivots.
    """
    entries = described.withColumn("dimensions", F.size("vector")).withColumn(
        "pivot", F.explode(F.slice("nearest", 1, pivots.indexed))
    )
    other_pivots = F.sort_array(F.array_remove("nearest", F.col("pivot")))
    secondary_pivots = F.slice(
        other_pivots, 1, pivots.described - pivots.min_shared + 1
    )

    def compute_list_stats(list_entries: DataFrame, keys: list[str]) -> DataFrame:
        """Return the number of ``blocks`` and the ``cost`` in tile rows for each list with multiple entries."""
        list_sizes = list_entries.groupBy(*keys).count().filter("count > 1")
        num_blocks = F.ceil(F.col("count") / block_size)
        return list_sizes.select(
            *keys,
            num_blocks.alias("blocks"),
            (num_blocks * F.col("count")).alias("cost"),
        )

    list_stats = checkpoint(compute_list_stats(entries, _LIST_KEYS))
    long_lists = list_stats.filter("blocks > 1").select(
        *_LIST_KEYS, F.col("cost").alias("unsplit_cost")
    )
    if pivots.min_shared < 2 or long_lists.isEmpty():
        entries, list_stats = (
            rows.withColumn("second", F.lit(_UNSPLIT)) for rows in (entries, list_stats)
        )
    else:
        split_entries = entries.join(
            broadcast_if_small(long_lists), _LIST_KEYS
        ).withColumn("second", F.explode(secondary_pivots))
        split_costs = compute_list_stats(
            split_entries, [*_SUBLIST_KEYS, "unsplit_cost"]
        ).groupBy(*_LIST_KEYS)
        split_flags = checkpoint(
            split_costs.agg((F.sum("cost") < F.max("unsplit_cost")).alias("is_split"))
        )
        secondary_pivot = F.explode(
            F.when(F.col("is_split"), secondary_pivots).otherwise(F.lit([_UNSPLIT]))
        )
        entries = (
            entries.join(broadcast_if_small(split_flags), _LIST_KEYS, "left")
            .withColumn("second", secondary_pivot)
            .drop("is_split")
        )
        list_stats = checkpoint(compute_list_stats(entries, _SUBLIST_KEYS))
    entries_with_blocks = entries.join(
        broadcast_if_small(list_stats.drop("cost")), _SUBLIST_KEYS
    )
    return replicate_to_tiles(
        entries_with_blocks, F.pmod(F.xxhash64("id"), "blocks"), F.col("blocks")
    ).drop("blocks")


def _link_tile(tile: pa.Table, threshold: float, pivots: Broadcast) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in TILE_KEYS
    )
    signatures = flatten(tile["nearest"])[0].reshape(len(tile), -1)
    pivot = tile["pivot"][0].as_py()
    secondary_pivot = tile["second"][0].as_py()

    candidates = (
        _count_shared_pivots(signatures[left], signatures[right])
        >= pivots.value.min_shared
    )
    # Deduplicate pairs that occur in several lists: count each only under its lowest pivot and secondary pivot.
    indexed_pivots = signatures[:, : pivots.value.indexed]
    candidates &= (
        _count_shared_pivots(indexed_pivots[left], indexed_pivots[right], below=pivot)
        == 0
    )
    if secondary_pivot != _UNSPLIT:
        candidates &= _count_shared_pivots(
            signatures[left], signatures[right], below=secondary_pivot
        ) == (pivot < secondary_pivot)
    if np.array_equal(left, right):
        candidates = np.triu(candidates, 1)

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[np.ix_(rows, columns)]
    vectors = rescale_rows(as_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    rows, columns = np.nonzero(candidates & (similarities >= threshold))
    left, right = left[rows], right[columns]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    return pa.table(
        {
            "id": ids,
            "links": link_counts,
            "root": ids[find_local_roots(len(tile), left, right)],
        }
    ).filter(link_counts > 0)


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures by summing inverted lists."""
    pivots, codes = np.unique(np.vstack([left, right]), return_inverse=True)
    inverted_index = np.zeros(
        (len(pivots), len(right)), np.min_scalar_type(left.shape[1])
    )
    inverted_index[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    inverted_index[pivots >= below] = 0
    return sum(inverted_index[column] for column in codes[: len(left)].T)

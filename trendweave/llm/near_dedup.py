"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket. Buckets are never exploded into pairs:

1. Documents with identical shingles are set aside as exact duplicates of the first occurrence.
2. Each remaining document is verified against one hub, the first document across all its buckets. This
   resolves a cluster of highly similar documents in linear time, regardless of its size.
3. Buckets whose members still span multiple groups are compared exhaustively, in tiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trendweave.llm.prob_minhash import (
    WeightedSets,
    SimilarityBounds,
    band_keys,
    hash_shingles,
)
from trendweave.llm.tasks import (
    Batches,
    broadcast_if_small,
    flatten,
    to_list_array,
    map_batches,
    map_groups,
    offsets_of,
    matrix_to_list_array,
    slice_by_size,
    chunk_text_batches,
    text_or_empty,
)
from trendweave.llm.tiles import TILE_KEYS, replicate_to_tiles
from trendweave.operators.components import find_connected_components
from trendweave.operators.relational import join_summary
from trendweave.runtime import checkpoint

_ROUNDING_TOLERANCE = 1e-9
_SKETCH_BATCH_BYTES = 2**20
_WORKING_BYTES_PER_SKETCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity, with shingles weighted by their counts.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. Each document is assigned to one bucket per band.
        band_width: Registers per band. The defaults miss 7 in 100,000 pairs at a similarity of exactly 0.8.
        block_documents: Approximate maximum number of documents per block when splitting a large bucket.
        block_shingles: Approximate maximum number of shingles per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_width: int = 5
    block_documents: int = 2_048
    block_shingles: int = 2**20


def cluster_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's integer id, its cluster's ``class_id``, and ``kept``, which is true when the two are equal.

    A cluster is a connected component of near-duplicate pairs, identified by its smallest id. Every link
    is verified on the full texts, ignoring case and whitespace differences. Text shorter than a shingle
    only matches text with the same words, and null or blank text matches nothing. Rows with the same id
    share a cluster and are kept or dropped together; duplicating a row does not change any cluster. Rows
    with a null id are kept, with a null ``class_id``. Empty input returns no rows.
    """
    ids = documents.select(F.col(id_column).cast("long").alias("id"))
    clustered = ids.join(
        _find_duplicates(documents, id_column, text_column, similarity), "id", "left"
    )
    return clustered.select(
        F.col("id").alias(id_column),
        F.coalesce("root", "id").alias("class_id"),
        F.col("root").isNull().alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = _find_duplicates(
        documents, id_column, text_column, similarity
    ).select(F.col("id").alias(id_column))
    duplicate_ids = broadcast_if_small(checkpoint(duplicate_ids))
    return documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )


def _find_duplicates(
    documents: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return every ``id`` except the smallest in its cluster, with that smallest id as ``root``.

    Ids may not be unique, so they are never the sole join key. Each row gets a surrogate key, ``node``,
    and is joined back to its text on its id and the text's ``checksum``.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.filter(F.col("id").isNotNull()).withColumn(
        "checksum", F.xxhash64("text")
    )
    sketch_fn = partial(_compute_sketches, similarity=similarity)
    sketches = map_batches(
        texts,
        sketch_fn,
        "id long, checksum long, high long, low long, buckets array<long>",
    )
    sketches = checkpoint(sketches.withColumn("node", F.monotonically_increasing_id()))

    fingerprints = sketches.groupBy("high", "low").agg(
        F.min("node").alias("first"), F.count("*").alias("rows")
    )
    exact_matches = join_summary(
        sketches.drop("buckets"),
        fingerprints.filter(F.col("rows") > 1),
        ["high", "low"],
    )
    exact_duplicates = checkpoint(
        exact_matches.filter(F.col("node") != F.col("first")).select("node", "first")
    )
    unique_sketches = sketches.join(
        broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
    )

    members = checkpoint(_find_shared_buckets(unique_sketches))
    node_lookup = sketches.select("node", "id", "checksum").hint("merge")
    hubs = checkpoint(
        members.groupBy("node").agg(F.min("hub").alias("hub")).join(node_lookup, "node")
    )
    candidates = texts.join(broadcast_if_small(hubs), ["id", "checksum"]).select(
        "node", "hub", "text"
    )
    shingle_fn = partial(_add_shingles, width=similarity.shingle_words)
    unique_candidates = candidates.dropDuplicates(["node"])
    shingled = checkpoint(
        map_batches(
            unique_candidates, shingle_fn, "node long, hub long, shingles array<long>"
        )
    )

    groups = checkpoint(_assign_hub_groups(shingled, similarity))
    links = (
        groups.select("node", "group")
        .union(_find_cross_group_links(members, groups, shingled, similarity))
        .union(exact_duplicates)
    )
    links_with_id = links.join(node_lookup, "node").select(
        F.col("id").alias("other_id"), F.col("group").alias("node")
    )
    return find_connected_components(
        links_with_id.join(node_lookup, "node").select("id", "other_id")
    ).withColumnRenamed("node", "id")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` of each ``bucket`` with multiple members, with the bucket's smallest node as ``hub``."""
    entries = sketches.select("node", F.explode("buckets").alias("bucket"))
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return join_summary(
        entries,
        node_ranges.filter(F.col("hub") < F.col("last")).drop("last"),
        ["bucket"],
    )


def _assign_hub_groups(shingled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with its ``size`` and ``group``: its hub if they are near duplicates, otherwise itself."""
    is_own_hub = F.col("node") == F.col("hub")
    spokes = shingled.filter(~is_own_hub)
    hubs = shingled.select(
        F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")
    )
    verify_fn = partial(
        _verify_hubs, threshold=similarity.threshold - _ROUNDING_TOLERANCE
    )
    verified = map_batches(
        spokes.join(hubs.hint("merge"), "hub"),
        verify_fn,
        "node long, group long, size int",
    )
    return verified.union(
        shingled.filter(is_own_hub).select("node", "hub", F.size("shingles"))
    )


def _find_cross_group_links(
    members: DataFrame,
    groups: DataFrame,
    shingled: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough links to connect all near duplicates that share a bucket but belong to different groups."""
    grouped = members.drop("hub").join(groups.hint("merge"), "node")
    unresolved = checkpoint(
        join_summary(
            grouped,
            _find_multi_group_buckets(grouped, similarity).select("bucket"),
            ["bucket"],
        )
    )
    unresolved_docs = shingled.drop("hub").join(
        broadcast_if_small(unresolved.select("node", "group").distinct()), "node"
    )
    candidates = checkpoint(
        unresolved.join(
            _filter_link_candidates(unresolved_docs, similarity), "node", "left_semi"
        )
    )

    with_block_counts = join_summary(
        candidates, _find_multi_group_buckets(candidates, similarity), ["bucket"]
    )
    # The blocks of a bucket's largest group come last and are not compared with each other.
    is_main = F.col("group") == F.col("main")
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    tiles = replicate_to_tiles(
        with_block_counts,
        block,
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks),
    )
    tile_shingles = tiles.select("node", "bucket", *TILE_KEYS, "block", "group").join(
        shingled.drop("hub").hint("merge"), "node"
    )
    link_fn = partial(_link_tile, threshold=similarity.threshold - _ROUNDING_TOLERANCE)
    return map_groups(
        tile_shingles, ["bucket", *TILE_KEYS], link_fn, "node long, other long"
    )


def _find_multi_group_buckets(
    grouped: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return buckets with multiple groups, each with its largest group (``main``) and block counts for it and the rest.

    Buckets with identical members are deduplicated.
    """
    load = F.greatest(
        F.count("*") / similarity.block_documents,
        F.sum("size") / similarity.block_shingles,
    )
    digest = F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("digest")
    group_stats = grouped.groupBy("bucket", "group").agg(load.alias("load"), digest)
    buckets = group_stats.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.sum("digest").alias("digest"),
        F.max(F.struct("load", "group"))["group"].alias("main"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    by_membership = buckets.filter(F.col("groups") > 1).groupBy(
        "digest", "main", "main_blocks", "other_blocks"
    )
    return by_membership.agg(F.min("bucket").alias("bucket")).drop("digest")


def _filter_link_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other groups to potentially reach the threshold.

    This filter has no false negatives, and avoids tiling the many documents that only share a passage.
    """
    occurrences = documents.select(
        "node", "group", F.explode("shingles").alias("shingle")
    )
    shared = (
        occurrences.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("shared"))
        .filter("shared")
    )
    shared_counts = (
        join_summary(occurrences.drop("group"), shared, ["shingle"])
        .groupBy("node")
        .count()
    )
    sizes = documents.select("node", F.size("shingles").alias("size"))
    return shared_counts.join(sizes, "node").filter(
        F.col("count") >= F.col("size") * (similarity.threshold - _ROUNDING_TOLERANCE)
    )


def _compute_sketches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute a 128-bit shingle fingerprint and the LSH buckets for each text with at least one word."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _WORKING_BYTES_PER_SKETCH
        for chunk in (
            batch[span] for span in slice_by_size(sizes, _SKETCH_BATCH_BYTES)
        ):
            shingles, counts = hash_shingles(chunk["text"], similarity.shingle_words)
            digests = b"".join(
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets_of(counts).tolist())
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            signatures = WeightedSets.counting(shingles, counts).signatures(
                similarity.bands * similarity.band_width
            )
            buckets = matrix_to_list_array(band_keys(signatures, similarity.bands))
            key_columns = {"id": chunk["id"], "checksum": chunk["checksum"]}
            yield pa.record_batch(
                key_columns | {"high": high, "low": low, "buckets": buckets}
            ).filter(counts > 0)


def _add_shingles(batches: Batches, width: int) -> Batches:
    for chunk in chunk_text_batches(batches):
        shingles, counts = hash_shingles(chunk["text"], width)
        yield chunk.drop_columns("text").append_column(
            "shingles", to_list_array(shingles, counts)
        ).filter(counts > 0)


def _verify_hubs(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        sizes, hub_sizes = (
            pc.list_value_length(batch[column]).to_numpy()
            for column in ("shingles", "hub_shingles")
        )
        for span in slice_by_size(sizes + hub_sizes, _SKETCH_BATCH_BYTES):
            pairs = batch[span]
            weighted_sets = WeightedSets.counting(
                *flatten(pa.concat_arrays([pairs["shingles"], pairs["hub_shingles"]]))
            )
            is_match = (
                weighted_sets.similarities(*np.arange(2 * len(pairs)).reshape(2, -1))
                >= threshold
            )
            group = pc.if_else(is_match, pairs["hub"], pairs["node"])
            yield pa.record_batch(
                {"node": pairs["node"], "group": group, "size": sizes[span]}
            )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the links between the tile's groups, skipping pairs that are already connected."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy()
    left, right = (np.flatnonzero(blocks == tile[key][0].as_py()) for key in TILE_KEYS)
    weighted_sets = WeightedSets.counting(*flatten(tile["shingles"]))
    bounds = SimilarityBounds(weighted_sets)
    roots = groups.copy()
    for probe in left:
        candidates = right[(right > probe) & (roots[right] != roots[probe])]
        if not len(candidates):
            continue
        if len(
            candidates := candidates[bounds.against(probe, candidates) >= threshold]
        ):
            matches = candidates[
                weighted_sets.similarities(np.full(len(candidates), probe), candidates)
                >= threshold
            ]
            roots_to_merge = roots[[probe, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": groups, "other": roots}).filter(groups != roots)

"""Exact top-k inner product search, using branch-and-bound over vectors in columnar layout.

Scores are accumulated one block of dimensions at a time. The contribution of the remaining dimensions
is bounded by the product of the two remaining norms, so candidates that cannot reach the k-th best score
are pruned and the rest are compacted. See de Vries et al., "Efficient k-NN Search on Vertically
Decomposed Data" (SIGMOD 2002).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.llm.tasks import map_groups
from trendweave.llm.vectors import as_matrix, is_finite
from trendweave.operators.relational import top_per_group

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
# Compact once the fraction of unpruned pairs drops below this. Until then, a dense product is faster than a gather.
_COMPACTION_THRESHOLD = 1 / 8
# Relative tolerance for the floating-point bounds, so that rounding error never prunes a tie.
_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_size: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, the id column and ``score``.

    Each component x is quantized to the integer ``floor(scale * x)``, and the score is the exact inner
    product of the quantized vectors. Both inputs are hash-partitioned into blocks of about ``block_size``
    rows and each pair of blocks is searched by one task, so neither input has to fit in memory.

    Ties are broken by ascending id. If there are fewer than ``k`` candidates, all are returned. Rows with
    a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded
    and duplicate rows count once. Scores are clamped to 64 bits. If either input is empty, so is the result.
    """
    valid_dfs = [
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    query_blocks, candidate_blocks = (
        max(1, math.ceil(df.count() / block_size)) for df in (queries, candidates)
    )
    query_df = _assign_tiles(
        valid_dfs[0], "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_df = _assign_tiles(
        valid_dfs[1], "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    tiles = query_df.withColumn("is_query", F.lit(True)).unionByName(
        candidate_df.withColumn("is_query", F.lit(False))
    )
    search = partial(_search_tile, k=k, scale=scale, skip_own_id=skip_own_id)
    tile_results = map_groups(
        tiles,
        ["query_block", "candidate_block"],
        search,
        "query_id long, id long, score long",
    )
    ranked = top_per_group(tile_results, ["query_id"], [F.desc("score"), "id"], k)
    return ranked.select(
        "query_id",
        F.col("position").alias("rank"),
        F.col("id").alias(id_column),
        "score",
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.filter(F.col("id").isNotNull() & is_finite("vector"))


def _assign_tiles(
    df: DataFrame,
    block_key: str,
    num_blocks: int,
    other_key: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, then replicate it for every block of the other input."""
    bucketed = df.withColumn(
        block_key, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed.withColumn(
        other_key, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


@dataclass(frozen=True)
class ColumnarVectors:
    """Integer-valued vectors stored as ``blocks`` of shape (dimensions, vectors).

    ``remaining[b]`` holds each vector's norm over block b and all later blocks.
    """

    blocks: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, use_bigint: bool = False) -> ColumnarVectors:
        """Build from row vectors. ``use_bigint`` stores Python ints, as doubles are only exact up to 2**53."""
        blocks = np.array_split(
            np.ascontiguousarray(vectors.T), min(_DIMENSION_BLOCKS, vectors.shape[1])
        )
        squared_norms = np.array(
            [(block**2).sum(axis=0) for block in blocks] + [np.zeros(len(vectors))]
        )
        remaining_norms = np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1])
        return cls(
            (
                [np.frompyfunc(int, 1, 1)(block) for block in blocks]
                if use_bigint
                else blocks
            ),
            remaining_norms,
        )

    def products(
        self,
        other: ColumnarVectors,
        block: int,
        self_idx: np.ndarray,
        other_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the partial inner products over one block for the pairs ``self_idx[i], other_idx[i]``."""
        return (
            self.blocks[block][:, self_idx] * other.blocks[block][:, other_idx]
        ).sum(axis=0)


def find_top_k_candidates(
    queries: ColumnarVectors, candidates: ColumnarVectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and exact scores for a superset of each query's top ``k``."""
    num_blocks = len(queries.blocks)
    slack = _TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    scores = 0
    threshold = np.full(len(slack), -np.inf)
    for num_scored in range(1, num_blocks + 1):
        scores = (
            scores
            + queries.blocks[num_scored - 1].T @ candidates.blocks[num_scored - 1]
        )
        if num_scored.bit_count() == 1:
            threshold = np.maximum(
                threshold,
                _kth_score_lower_bound(queries, candidates, scores, num_scored, k)
                - slack,
            )
        mask = (
            scores
            + np.outer(queries.remaining[num_scored], candidates.remaining[num_scored])
            >= threshold[:, None]
        )
        if mask.mean() < _COMPACTION_THRESHOLD:
            break
    rows, columns = np.nonzero(mask)
    scores = scores[mask]
    for block in range(num_scored, num_blocks):
        scores = scores + queries.products(candidates, block, rows, columns)
        mask = (
            scores
            + queries.remaining[block + 1, rows]
            * candidates.remaining[block + 1, columns]
            >= threshold[rows]
        )
        rows = rows[mask]
        columns = columns[mask]
        scores = scores[mask]
    return rows, columns, scores


def _kth_score_lower_bound(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    scores: np.ndarray,
    start_block: int,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score by fully scoring its current top candidates."""
    count = min(4 * k, scores.shape[1])
    top_idx = np.argpartition(scores, -count, axis=1)[:, -count:]
    rows = np.arange(len(scores))[:, None]
    remainder = sum(
        queries.products(candidates, b, rows, top_idx)
        for b in range(start_block, len(queries.blocks))
    )
    return np.sort((scores[rows, top_idx] + remainder).astype(float), axis=1)[
        :, -min(k, count)
    ]


def _search_tile(tile: pa.Table, k: int, scale: float, skip_own_id: bool) -> pa.Table:
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    float32_max = float(np.finfo(np.float32).max)
    vectors = np.floor(
        as_matrix(tile["vector"]).clip(-float32_max, float32_max) * scale
    )
    query_idx, candidate_idx = (
        idx[np.unique(ids[idx], return_index=True)[1]]
        for idx in map(np.flatnonzero, (is_query, ~is_query))
    )
    if not len(query_idx) or not len(candidate_idx):
        return _RESULT_SCHEMA.empty_table()
    norms = np.linalg.norm(vectors, axis=1)
    use_bigint = norms[query_idx].max() * norms[candidate_idx].max() >= 2**52
    candidates = ColumnarVectors.of(vectors[candidate_idx], use_bigint)
    results = []
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch = query_idx[start : start + _QUERY_BATCH_SIZE]
        rows, cols, scores = find_top_k_candidates(
            ColumnarVectors.of(vectors[batch], use_bigint), candidates, k + skip_own_id
        )
        pairs = np.stack(
            [
                ids[batch[rows]],
                ids[candidate_idx[cols]],
                scores.clip(-_LONG.max, _LONG.max).astype(np.int64),
            ]
        )
        results.append(
            _top_k_per_query(
                pairs[:, pairs[0] != pairs[1]] if skip_own_id else pairs, k
            )
        )
    return pa.table(
        list(np.ascontiguousarray(np.hstack(results))), schema=_RESULT_SCHEMA
    )


def _top_k_per_query(pairs: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` pairs per query. Each column of ``pairs`` is (query id, candidate id, score)."""
    pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
    return pairs[:, np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < k]

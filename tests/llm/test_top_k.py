import math

import numpy as np
import pytest

from tests.comparing import collect_sorted_tuples
from tests.llm.making import create_test_df
from trendweave.llm.top_k import (
    ColumnarVectors,
    find_top_k_candidates,
    top_inner_products,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(
                math.floor(1024 * x) * math.floor(1024 * y)
                for x, y in zip(query, vector)
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "spread", [1, 0.001, 100_000], ids=["plain", "full of ties", "beyond doubles"]
)
def test_matches_brute_force_across_blocks(spark, spread):
    rows = list(
        enumerate((spread * np.random.default_rng(0).normal(size=(300, 19))).tolist())
    )
    top_k_df = top_inner_products(
        create_test_df(spark, rows[::3], SCHEMA),
        create_test_df(spark, rows, SCHEMA),
        k=5,
        block_size=90,
    )
    assert collect_sorted_tuples(top_k_df) == brute_force_top_k(rows[::3], rows, 5)


def test_bounds_prune_most_candidates_without_dropping_top_k():
    vectors = np.floor(1024 * np.random.default_rng(1).normal(size=(3_000, 64)))
    rows, columns, scores = find_top_k_candidates(
        ColumnarVectors.of(vectors[:20]), ColumnarVectors.of(vectors), 10
    )
    exact_scores = vectors[:20] @ vectors.T
    assert (
        len(rows) < 0.02 * exact_scores.size
        and (scores == exact_scores[rows, columns]).all()
    )
    assert all(
        set(np.argsort(-exact_scores[query])[:10]) <= set(columns[rows == query])
        for query in range(20)
    )


def test_handles_edge_case_vectors_and_ignores_duplicate_and_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.0, 0.0]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_test_df(spark, valid_rows + valid_rows[:2] + invalid_rows, SCHEMA)
    assert collect_sorted_tuples(top_inner_products(df, df)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_scores_are_clamped_on_int64_overflow(spark):
    df = create_test_df(spark, [(0, [1e30]), (1, [1e30])], SCHEMA)
    assert (
        collect_sorted_tuples(top_inner_products(df, df), "score") == [(2**63 - 1,)] * 2
    )


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = create_test_df(spark, [(0, [1.0])], SCHEMA)
    empty_df = create_test_df(spark, [], SCHEMA)
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]

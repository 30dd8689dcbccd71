import numpy as np
import pytest

from tests.comparing import collect_sorted_tuples
from tests.llm.making import create_test_df, reference_connected_components
from trendweave.llm import embedding_dedup
from trendweave.llm.embedding_dedup import PivotIndexConfig, near_duplicate_vectors
from trendweave.llm.pivots import Pivots
from trendweave.llm.tiles import find_local_roots

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalise(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def test_no_false_positives_and_high_recall_on_skewed_data(spark):
    rng = np.random.default_rng(0)
    base_points = l2_normalise(rng.normal(size=(500, 64)))
    orthogonal = rng.normal(size=base_points.shape)
    orthogonal = l2_normalise(
        orthogonal - base_points * (orthogonal * base_points).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(500) < 400, 0.9801, 0.9799)[:, None]
    cluster = base_points[0] + 0.14 * l2_normalise(rng.normal(size=(450, 64)))
    points = np.vstack(
        [
            base_points,
            cosines * base_points + np.sqrt(1 - cosines**2) * orthogonal,
            cluster,
            cluster[:50],
        ]
    )
    rows = [(vec_id, point.tolist(), 1) for vec_id, point in enumerate(points)]

    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            create_test_df(spark, rows, SCHEMA), index=PivotIndexConfig(block_size=128)
        )
    )

    adjacency = (l2_normalise(points) @ l2_normalise(points).T >= 0.98) & ~np.eye(
        len(points), dtype=bool
    )
    link_counts = np.array([row[1] for row in actual])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts[1:400].mean() >= 0.98
    assert link_counts[1000:].sum() >= 0.99 * adjacency[1000:].sum()
    roots = reference_connected_components(
        range(len(points)), zip(*np.nonzero(adjacency))
    )
    assert all(roots[vec_id] == roots[component] for vec_id, _, component, _ in actual)
    assert (
        np.mean([roots[vec_id] == component for vec_id, _, component, _ in actual])
        >= 0.99
    )


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tile assignment DataFrame returned by each call to ``_tiles``."""
    captured = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[-1],
    )
    return captured


def get_link_counts(spark, points, **options):
    df = create_test_df(
        spark,
        [(vec_id, point, 1) for vec_id, point in enumerate(points.tolist())],
        SCHEMA,
    )
    return np.array(collect_sorted_tuples(near_duplicate_vectors(df, **options)))[:, 1]


def brute_force_link_counts(points, threshold):
    return np.concatenate(
        [
            (block @ points.T >= threshold).sum(axis=1) - 1
            for block in np.array_split(points, 20)
        ]
    )


@pytest.mark.parametrize("size", [3_000, 12_000])
def test_index_stays_selective_for_anisotropic_vectors(spark, tiles, size):
    rng = np.random.default_rng(0)
    base_points = l2_normalise(
        3 * np.eye(64)[0] + l2_normalise(rng.normal(size=(size - 500, 64)))
    )
    orthogonal = rng.normal(size=(500, 64))
    orthogonal = l2_normalise(
        orthogonal
        - base_points[:500]
        * (orthogonal * base_points[:500]).sum(axis=1, keepdims=True)
    )
    points = np.vstack(
        [base_points, 0.9801 * base_points[:500] + np.sqrt(1 - 0.9801**2) * orthogonal]
    )
    actual = get_link_counts(spark, points)
    expected = brute_force_link_counts(points, 0.98)
    assert (base_points @ base_points[0]).mean() == pytest.approx(0.9, abs=0.02)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    posting_list_sizes = [
        count
        for (count,) in collect_sorted_tuples(
            tiles[0].groupBy("pivot").count(), "count"
        )
    ]
    assert sum(posting_list_sizes) <= 12 * size and max(
        posting_list_sizes
    ) < 8 * np.sqrt(size)


def test_splitting_long_posting_lists_by_second_pivot_reduces_rows_and_preserves_links(
    spark, tiles, monkeypatch
):
    rng = np.random.default_rng(0)
    pivots = Pivots(
        np.zeros(12),
        l2_normalise(rng.normal(size=(12, 12))),
        described=4,
        indexed=2,
        min_shared=3,
    )
    monkeypatch.setattr(embedding_dedup, "_fit", lambda *_: pivots)
    points = l2_normalise(rng.normal(size=(2_400, 12)))
    unsplit_counts, split_counts = (
        get_link_counts(
            spark, points, threshold=0.8, index=PivotIndexConfig(block_size=n)
        )
        for n in (2_400, 64)
    )
    assert unsplit_counts.sum() > 1_000 and np.array_equal(unsplit_counts, split_counts)
    assert (
        tiles[1].filter("second >= 0").count() > 0
        and tiles[1].count() < tiles[0].count() * 400 / 64
    )


def test_handles_transitive_links_label_groups_and_invalid_vectors(spark):
    by_angle = {
        degrees: [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]
        for degrees in (0, 10, 20)
    }
    rows = [
        (3, by_angle[0], 1),
        (2, by_angle[10], 1),
        (1, by_angle[20], 1),
        (1, by_angle[20], 1),
        (4, [1e200, 0.0], 1),
        (None, by_angle[0], 1),
    ]
    singletons = [
        (by_angle[0], 2),
        (by_angle[0], None),
        (by_angle[0], None),
        ([1.0, 0.0, 0.0], 1),
        (None, 1),
        ([], 1),
    ]
    singletons += [
        (vector, 1)
        for vector in ([0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0])
        for _ in range(2)
    ]
    rows += [(10 + i, *row) for i, row in enumerate(singletons)]
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            create_test_df(spark, rows, SCHEMA), group_column="label"
        )
    )
    assert actual[:4] == [
        (1, 1, 1, True),
        (2, 3, 1, False),
        (3, 2, 1, False),
        (4, 2, 1, False),
    ]
    assert actual[4:] == [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))
    ]


def test_returns_no_rows_for_empty_input(spark):
    assert near_duplicate_vectors(create_test_df(spark, [], SCHEMA)).collect() == []


def test_find_local_roots_resolves_long_chains():
    order = np.random.default_rng(1).permutation(200)
    assert find_local_roots(201, order[:-1], order[1:]).tolist() == [0] * 200 + [200]

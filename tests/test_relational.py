"""Tests for relational operators and graph algorithms against Python reference implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.building import create_table_df, jan, create_df
from tests.comparing import collect_sorted_tuples
from trendweave.feeds import REPOS
from trendweave.operators.components import find_connected_components
from trendweave.operators.relational import as_of_join, exact_median, with_running_total
from trendweave.operators.set_join import generate_candidate_pairs, with_member_stats
from trendweave.operators.tag_graph import propagate_relevance, cluster_tags
from trendweave.runtime import checkpoint


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(3)
    counts = [
        (group, value, rng.randrange(5))
        for group in "ab"
        for value in rng.sample(range(-60, 60), 40)
    ]
    df = create_df(spark, counts, group="string", value="int", weight="bigint")
    for group, value, _, preceding_total, total in collect_sorted_tuples(
        with_running_total(df, ["group"], "value", "weight", block_width=7),
        *df.columns,
        "below",
        "total",
    ):
        assert preceding_total == sum(
            weight for g, v, weight in counts if g == group and v < value
        )
        assert total == sum(weight for g, _, weight in counts if g == group)


def test_medians_are_exact(spark):
    groups = {
        "single": [4],
        "even": [1, 2, 2, 5, 9, 9],
        "tied": [3] * 1000 + [1, 100_000],
        "extreme": [2**31 - 1, 2**31 - 2, -(2**31), 2**31 - 1],
    }
    counts = [
        (name, value, n)
        for name, values in groups.items()
        for value, n in Counter(values).items()
    ]
    result_df = exact_median(
        create_df(spark, counts, name="string", value="int", n="bigint"),
        ["name"],
        "value",
        "n",
    )
    assert dict(result_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_as_of_join_returns_latest_value_per_window(spark):
    history = [
        ("a", jan(1), 10),
        ("a", jan(5), 50),
        ("a", jan(8), 80),
        ("a", jan(9), 90),
        ("b", jan(5), 7),
    ]
    probe_df = create_df(
        spark,
        [("a", jan(0)), ("a", jan(4)), ("a", jan(5)), ("c", jan(5))],
        id="string",
        day="date",
    )
    history_df = create_df(spark, history, id="string", day="date", value="int")
    assert collect_sorted_tuples(
        as_of_join(
            probe_df,
            history_df,
            "id",
            "day",
            "value",
            {"before": (None, 0), "after": (1, 3)},
        )
    ) == [
        ("a", jan(0), None, 10),
        ("a", jan(4), 10, 50),
        ("a", jan(5), 50, 80),
        ("c", jan(5), None, None),
    ]


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def test_connected_components_of_long_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(999, leaf) for leaf in range(300, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)] + [
        (700, 700)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = find_connected_components(create_df(spark, edges, a="int", b="int"))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.fixture(scope="module")
def tag_lists():
    """Return loosely clustered tag lists, with a hot tag on about a third of repos and two heavily tagged repos."""
    rng = random.Random(5)
    repo_tags = [
        [f"t{n}" for n in range(0, 330, 2)],
        [f"t{n}" for n in range(0, 330, 3)],
        [],
        ["alone"],
    ]
    for _ in range(250):
        centre = int(rng.triangular(0, 300, 0))
        repo_tags.append(
            [f"t{centre + rng.randrange(5)}" for _ in range(3)]
            + ["hot"] * (rng.random() < 0.33)
        )
    return repo_tags


def create_tagged_repos(spark, tag_lists):
    rows = [
        {"id": n, "run_date": jan(1), "topics": ["outdated"], "ai_related": True}
        for n in range(len(tag_lists))
    ]
    rows += [
        {
            "id": n,
            "run_date": jan(2),
            "topics": [*tags, *map(str.upper, tags), "", None],
            "ai_related": n % 4 == 0,
        }
        for n, tags in enumerate(tag_lists)
    ]
    return create_table_df(spark, REPOS.table, rows)


def build_tag_index(tag_lists):
    return {
        tag: {n for n, tags in enumerate(tag_lists) if tag in tags}
        for tags in tag_lists
        for tag in tags
    }


@pytest.mark.parametrize("min_overlap", [0.25, 0.5])
def test_tag_clusters_match_all_pairs_reference(spark, tag_lists, min_overlap):
    repos_by_tag = build_tag_index(tag_lists)
    edges = [
        (left, right)
        for left, right in combinations(repos_by_tag, 2)
        if len(repos_by_tag[left] & repos_by_tag[right])
        >= min_overlap * len(repos_by_tag[left] | repos_by_tag[right])
    ]
    cluster_by_tag = reference_connected_components(repos_by_tag, edges)
    cluster_sizes = Counter(cluster_by_tag.values())
    assert 10 < len(cluster_sizes) < len(repos_by_tag) - 10
    assert collect_sorted_tuples(
        cluster_tags(create_tagged_repos(spark, tag_lists), min_overlap)
    ) == sorted(
        (tag, len(repos), cluster_by_tag[tag], cluster_sizes[cluster_by_tag[tag]])
        for tag, repos in repos_by_tag.items()
    )


def test_duplicate_heavily_tagged_repos_avoid_pair_explosion(spark):
    many_tags = [f"t{n}" for n in range(30_000)]
    result_df = cluster_tags(
        create_tagged_repos(spark, [many_tags, many_tags, many_tags[::2], ["other"]])
    )
    assert collect_sorted_tuples(
        result_df.select("family", "family_size").distinct()
    ) == [("other", 1), ("t0", 30_000)]


def test_distinct_heavily_tagged_repos_generate_few_candidate_pairs(spark):
    rng = random.Random(6)
    tag_repo_pairs = [
        (tag, repo) for repo in range(200) for tag in rng.sample(range(2_000), 350)
    ]
    matrix = np.zeros((2_000, 200))
    matrix[tuple(zip(*tag_repo_pairs, strict=True))] = 1
    intersection_sizes = np.triu(matrix @ matrix.T, 1)
    set_sizes = matrix.sum(axis=1)
    similar_pairs = set(
        map(
            frozenset,
            np.argwhere(
                5 * intersection_sizes >= set_sizes + set_sizes[:, None]
            ).tolist(),
        )
    )

    entries_df = checkpoint(
        with_member_stats(create_df(spark, tag_repo_pairs, tag="int", repo="int"))
    )
    candidates = set(
        map(
            frozenset,
            collect_sorted_tuples(
                generate_candidate_pairs(entries_df, 0.25), "left", "right"
            ),
        )
    )
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < np.count_nonzero(intersection_sizes) / 100
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_relevance_propagation_matches_python_reference(
    spark, tag_lists, max_broadcast_bytes
):
    repos_by_tag = build_tag_index(tag_lists)
    scores = base_scores = [float(n % 4 == 0) for n in range(len(tag_lists))]
    for _ in range(3):
        tag_scores = {
            tag: statistics.fmean(scores[n] for n in repos)
            for tag, repos in repos_by_tag.items()
        }
        scores = [
            (
                (base_score + statistics.fmean(tag_scores[tag] for tag in set(tags)))
                / 2
                if tags
                else base_score
            )
            for base_score, tags in zip(base_scores, tag_lists, strict=True)
        ]
    result_df = propagate_relevance(
        create_tagged_repos(spark, tag_lists),
        steps=3,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert dict(collect_sorted_tuples(result_df, "id", "relevance")) == pytest.approx(
        dict(enumerate(scores))
    )

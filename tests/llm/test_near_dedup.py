import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_sorted_tuples
from tests.llm.making import (
    documents,
    create_test_df,
    prose,
    reference_connected_components,
)
from trendweave.llm import near_dedup
from trendweave.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from trendweave.llm.prob_minhash import WeightedSets, SimilarityBounds
from trendweave.llm.words import mix64


def shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[element], y[element]) for element in x | y)
    return sum(
        count
        / sum(
            other_count * max(p / a, q / b)
            for (p, q), other_count in weight_pair_counts.items()
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def make_bags(*multisets):
    hashes = [
        np.sort(mix64(np.array(multiset, np.uint64) + np.uint64(1)).view(np.int64))
        for multiset in multisets
    ]
    return WeightedSets.counting(
        np.concatenate(hashes), np.array(list(map(len, hashes)))
    )


def edited(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1, "bb")
    return " ".join(words)


@given(st.lists(st.lists(st.integers(0, 8), min_size=1), min_size=1, max_size=4))
def test_similarities_match_probability_jaccard_and_respect_upper_bounds(multisets):
    bags, (left, right) = make_bags(*multisets), np.indices(
        [len(multisets)] * 2
    ).reshape(2, -1)
    actual = bags.similarities(left, right)
    assert actual == pytest.approx(
        [
            probability_jaccard(Counter(x), Counter(y))
            for x in multisets
            for y in multisets
        ]
    )
    assert (
        actual[left == 0] <= SimilarityBounds(bags).against(0, right[left == 0]) + 1e-12
    ).all()


@pytest.mark.parametrize(
    ("x", "y"),
    [
        ([1] * 9 + [2], [1, 2]),
        ([*range(900)], [*range(100, 1_000)]),
        ([*range(50)] + [7] * 60, [7, 8]),
    ],
)
def test_signature_collision_rate_approximates_weighted_similarity(x, y):
    pair = make_bags(x, y)
    signatures = pair.signatures(8_000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        pair.similarities([0], [1])[0], abs=0.02
    )
    assert np.array_equal(signatures[1], make_bags(y).signatures(8_000)[0])


def test_clusters_match_brute_force_with_sparse_clusters_chains_shared_passage_and_duplicate_rows(
    spark,
):
    rng = random.Random(0)
    base = prose(rng, 120)
    passage = prose(rng, 100)
    chain = [prose(rng, 100)]
    for _ in range(15):
        chain.append(edited(rng, chain[-1], 2))
    texts = (
        chain
        + [edited(rng, base, rng.randint(1, 4)) for _ in range(90)]
        + [edited(rng, base, 5)] * 40
    )
    texts += [f"{passage} {prose(rng, rng.randint(5, 40))}" for _ in range(60)] + [
        prose(rng, 50) for _ in range(30)
    ]
    texts += [
        (long_text := prose(rng, 30_000)),
        edited(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    shingle_counts = list(map(shingles, texts))
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if len(shingle_counts[a].keys() & shingle_counts[b].keys()) > 30
    ]
    roots = reference_connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in candidates
            if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9
        ],
    )
    for repeats in ([1], [2, 2, 3]):
        ids = [
            doc_id
            for doc_id in sorted(roots)
            for _ in range(repeats[doc_id % len(repeats)])
        ]
        df = create_test_df(
            spark,
            [(doc_id, texts[doc_id]) for doc_id in ids],
            "doc_id long, text string",
        )
        clusters_df = cluster_near_duplicates(
            df, similarity=SimilarityConfig(block_documents=16)
        )
        assert collect_sorted_tuples(clusters_df) == [
            (doc_id, roots[doc_id], doc_id == roots[doc_id]) for doc_id in ids
        ]


def test_duplicate_ids_do_not_cause_row_explosion(spark, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    original_map_batches = near_dedup.map_batches
    text = prose(rng, 300)
    rows = (
        [(1, text)] * 1_000
        + [(2, edited(rng, text, 1)) for _ in range(1_000)]
        + [(3, prose(rng, 300))]
    )

    def spy_map_batches(df, *args):
        row_counts.append(df.count())
        return original_map_batches(df, *args)

    monkeypatch.setattr(near_dedup, "map_batches", spy_map_batches)
    actual = Counter(
        collect_sorted_tuples(
            cluster_near_duplicates(
                create_test_df(spark, rows, "doc_id long, text string")
            )
        )
    )
    assert actual == {(1, 1, True): 1_000, (2, 1, False): 1_000, (3, 3, True): 1}
    assert row_counts[0] == len(rows) and max(row_counts[1:]) <= 1_001


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Été là"),
        (6, "éTÉ\nLÀ "),
        *[(7, "là été")] * 2,
    ]
    rows += [
        (None, "Été là"),
        (8, " ".join(words)),
        (9, " ".join(words[:12])),
        (10, " ".join(words[3:])),
    ]
    df = create_test_df(spark, rows, "doc_id long, text string")
    deduplicated_df = remove_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 1, 2, 3, 4, 5, 7, 7, 8, 10]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_tuples
from tests.llm.making import documents, create_test_df
from trendweave.llm import spelling
from trendweave.llm.automata import Acceptor, one_edit_pairs
from trendweave.llm.spelling import (
    group_variants,
    find_similar_word_pairs,
    extract_words,
)

word_lists = st.lists(
    st.sets(st.text("ab\0é😀", max_size=4), min_size=1).map(sorted),
    min_size=1,
    max_size=3,
)


def is_one_edit_apart(word, other):
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and shorter in (
        longer[:i] + longer[i + 1 :] for i in range(len(longer))
    )


def brute_force_variants(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word in sorted(counts)
    ]


def build_acceptor(vocabularies):
    offsets = np.cumsum([0, *map(len, vocabularies)])[:-1]
    return (
        Acceptor.of(
            pa.array([word for words in vocabularies for word in words]), offsets
        ),
        offsets,
    )


@settings(deadline=None)
@given(word_lists)
def test_acceptor_has_one_state_per_suffix_set(vocabularies):
    suffix_sets = {
        frozenset(
            other[prefix_length:]
            for other in words
            if other.startswith(word[:prefix_length])
        )
        for words in vocabularies
        for word in words
        for prefix_length in range(len(word) + 1)
    }
    assert len(build_acceptor(vocabularies)[0]) == len(suffix_sets) + 1


@settings(deadline=None)
@given(word_lists)
def test_one_edit_pairs_returns_each_pair_within_a_vocabulary_once(vocabularies):
    acceptor, offsets = build_acceptor(vocabularies)
    expected = [
        [left, right]
        for offset, words in zip(offsets, vocabularies)
        for (left, word), (right, other) in combinations(enumerate(words, offset), 2)
        if is_one_edit_apart(word, other)
    ]
    assert sorted(map(sorted, one_edit_pairs(acceptor).T.tolist())) == expected


@pytest.mark.parametrize("partition_words", [4_096, 3])
def test_variant_groups_match_brute_force(spark, partition_words):
    rng = random.Random(0)
    word_counts = {
        "".join(rng.choices("abÿ", k=rng.randint(1, 9))): rng.choice(
            [1, 2, 2, 4, 9, 20]
        )
        for _ in range(1_200)
    }
    words_df = create_test_df(
        spark, [(word,) for word in Counter(word_counts).elements()], "word string"
    )
    variants_df = group_variants(
        words_df, min_length=1, min_count=2, partition_words=partition_words
    )
    assert collect_sorted_tuples(variants_df) == brute_force_variants(
        {word: n for word, n in word_counts.items() if n >= 2}
    )


def test_words_with_common_prefix_are_split_into_bounded_partitions(spark):
    words = ["commonstem" + "".join(suffix) for suffix in product("abcd", repeat=5)]
    vocabulary_df = create_test_df(
        spark, [(word, 1) for word in words], "word string, n long"
    )
    partitioned_df, _ = spelling._partition_vocabulary(vocabulary_df, 64)
    assert (
        max(
            size
            for (size,) in collect_sorted_tuples(
                partitioned_df.groupBy("front", "back", "width").count(), "count"
            )
        )
        <= 64
    )
    assert find_similar_word_pairs(vocabulary_df, 64).count() == len(words) * 5 * 3 // 2


def test_handles_chains_ties_casing_and_edge_case_rows(spark):
    long_word = "".join(random.Random(1).choices("xyz", k=700))
    text = (
        "COLOR " * 12
        + "colour, " * 6
        + "Colours! " * 3
        + "cater later water " * 6
        + "hater " * 3
    )
    text += (
        "ÉCOLE école " * 3
        + "four rarer " * 2
        + f"{long_word} " * 6
        + f"{long_word[:99]}{long_word[100:]} " * 3
    )
    rows = [(1, text), (2, None), (3, ""), (4, "12 語"), *[(None, "again")] * 3]
    assert set(
        collect_sorted_tuples(
            group_variants(
                extract_words(create_test_df(spark, rows, "doc_id long, text string"))
            )
        )
    ) == {
        ("color", None, "color", 12, 1, None),
        ("colour", "color", "color", 6, 2, 12),
        ("colours", "colour", "color", 3, 1, 6),
        *((word, None, word, 6, 3, None) for word in ("cater", "later", "water")),
        ("hater", "cater", "cater", 3, 3, 6),
        *((word, None, word, 3, 1, None) for word in ("École", "école")),
        ("again", None, "again", 3, 0, None),
        (long_word, None, long_word, 6, 1, None),
        (long_word[:99] + long_word[100:], long_word, long_word, 3, 1, 6),
    }


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    words_df = extract_words(documents(spark, []))
    assert group_variants(words_df).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        group_variants(words_df, min_ratio=1)

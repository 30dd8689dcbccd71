import math
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_sorted_tuples
from tests.llm.making import documents, create_test_df, prose
from trendweave.llm import elias_fano, ngram_trie
from trendweave.llm.language_model import LanguageModel
from trendweave.llm.ngram_messages import (
    ShardLayout,
    pack,
    pack_ngrams,
    hash_tokens,
    unpack,
)
from trendweave.llm.ngram_trie import PROBABILITIES, quantise
from trendweave.llm.sorting import stable_sort

DISCOUNTS = (0.9, 1.4, 1.9)
START, END = " start", " end"
TWO_RELAY_OPTIONS = {"tokens_per_shard": 150, "fan_out": 4}


def tokens(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END,
    ]


class ReferenceModel:
    """Dictionary-based reference for ``LanguageModel`` smoothing. ``stored`` simulates the trie's quantisation."""

    def __init__(self, texts, order, stored=float):
        self.order = order
        self.stored = stored
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        self.words = self.followers.pop((), Counter())
        self.total = self.words.total()
        self.sums = {
            context: (counts.total(), sum(map(self.discount, counts.values())))
            for context, counts in self.followers.items()
        }

    def events(self, text):
        sequence = [START, *tokens(text)]
        return [
            (tuple(sequence[max(0, i - self.order + 1) : i]), sequence[i])
            for i in range(1, len(sequence))
        ]

    def discount(self, count):
        return DISCOUNTS[min(count, 3) - 1] if count else 0

    def probability(self, context, token):
        if not context:
            return (
                max(self.words[token] - 0.9, 0)
                + 0.9 * len(self.words) / (len(self.words) + 1)
            ) / self.total
        if context not in self.sums:
            return self.probability(context[1:], token)
        (total, total_discount), count = (
            self.sums[context],
            self.followers[context][token],
        )
        discounted_prob = self.stored((count - self.discount(count)) / total)
        backoff = self.stored(total_discount / total)
        return discounted_prob + backoff * self.probability(context[1:], token)


@cache
def as_byte(probability):
    return PROBABILITIES[quantise(np.array(probability))]


def test_smoothed_probabilities_sum_to_one_and_log_quantisation_error_is_within_two_percent():
    reference = ReferenceModel(["a b a c", "a b b", "a b"], order=3)
    assert sum(
        reference.probability(("a", "b"), word) for word in [*reference.words, "unseen"]
    ) == pytest.approx(1)
    assert all(
        math.log10(as_byte(10**power)) == pytest.approx(power, rel=0.02)
        for power in np.linspace(-16, -1, 999)
    )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, {}),
        (2, {"max_frequent_words": 0}),
        (4, {"tokens_per_shard": 900}),
        (3, TWO_RELAY_OPTIONS),
    ],
    ids=str,
)
def test_scores_match_reference_model(spark, order, layout):
    rng = random.Random(0)
    train_texts = [
        prose(rng, rng.randint(0, 60)).replace(" k", " the k") for _ in range(200)
    ] + ["the the x"] * 100
    train_texts += [None, "", "ÉA éa\x0bEa\xa0b"]
    texts = train_texts[::5] + [
        None,
        " ",
        "Éa ea\xa0B new",
        "the " * 3_000,
        prose(rng, 30_000),
        prose(rng, 9, "bb"),
    ]
    reference = ReferenceModel(train_texts, order, as_byte)
    model = LanguageModel.train(documents(spark, train_texts), order=order, **layout)
    assert (model.tokens, model.vocabulary) == (reference.total, len(reference.words))

    for text, row in zip(
        texts, collect_sorted_tuples(model.score(documents(spark, texts))), strict=True
    ):
        counts = [reference.words[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10(
                (count + 0.1) / (reference.total + 0.1 * (len(reference.words) + 1))
            )
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(*event))
            for event in reference.events(text)
        )
        assert row[1:] == (
            len(counts),
            np.count_nonzero(counts),
            pytest.approx(unigram_score),
            pytest.approx(score),
        )


def test_frequent_word_does_not_skew_shards(spark):
    texts = [" ".join(f"the w{doc_id}x{i}" for i in range(50)) for doc_id in range(40)]
    layout = LanguageModel.train(documents(spark, texts), tokens_per_shard=500).layout
    table = documents(spark, texts).toArrow()
    sizes = np.bincount(
        layout.route(
            layout.windows(*layout.word_ids(table["text"].combine_chunks()))
        ).shards.view(int)
    )
    assert len(sizes) == 9 and sizes.max() < 1.25 * sizes.mean()


def test_message_count_and_bytes_per_chunk_stay_bounded_as_shard_count_grows():
    word_ids = np.random.default_rng(0).zipf(1.15, 1_000_000)
    word_ids = word_ids[word_ids < 2**20] + 1

    def get_message_sizes(num_shards):
        layout = ShardLayout(
            3,
            num_shards,
            np.arange(2**20 + 1),
            np.ones(2**20 + 1),
            spread=100,
            fan_out=2_048,
        )
        routed = layout.route(
            layout.windows(word_ids, np.array([len(word_ids)])), layout.widths[0]
        )
        return [
            len(pack_ngrams(routed.ngrams[:, span])) for _, span in routed.by_shard()
        ]

    baseline_sizes = get_message_sizes(100)
    scaled_sizes = get_message_sizes(200_000)
    assert len(scaled_sizes) < 450 and sum(scaled_sizes) < 1.25 * sum(baseline_sizes)


def test_trie_searches_shared_prefix_of_adjacent_ngrams_once(tmp_path, monkeypatch):
    ngrams = np.indices((2, 5, 100)).reshape(3, -1) + 2
    ngram_trie.write(
        ngram_trie.build_trie(ngrams, np.ones(1_000), 200, np.ones(2), DISCOUNTS),
        f"{tmp_path}/shard",
    )
    search_counts = []
    original_successors = elias_fano.EliasFano.successors

    def spy_successors(sequence, targets, starts, stops):
        search_counts.append(len(targets))
        return original_successors(sequence, targets, starts, stops)

    monkeypatch.setattr(elias_fano.EliasFano, "successors", spy_successors)
    results = ngram_trie.Trie(f"{tmp_path}/shard").look_up(ngrams)
    assert search_counts == [2, 10, 1_000]
    assert (
        results.T
        == [0, *quantise(np.array([5 * 1.9 / 500, 98.1 / 500, 0.9, 0.1 / 100]))]
    ).all()


@pytest.mark.parametrize("shards", [1, 2**30])
def test_routing_preserves_all_windows_even_with_few_ngram_key_bits(shards):
    word_ids = np.random.default_rng(0).zipf(1.3, 50_000) + 1
    layout = ShardLayout(
        3, shards, np.arange(2**20), np.ones(2**20), spread=4, fan_out=shards
    )
    windows = layout.windows(
        np.where(word_ids < 2**20, word_ids, -word_ids), np.array([0, 49_999, 0, 1])
    )
    routed = layout.route(windows)
    assert (
        np.array_equal(routed.ngrams[:, routed.places], windows)
        and (np.diff(routed.shards) >= 0).all()
    )
    assert len(routed.shards) < 1.1 * np.unique(windows, axis=1).shape[1]


@given(
    st.lists(
        st.text("aA\x00\x08\t\r\x0e é\xa0") | st.text("aAb", min_size=14, max_size=18),
        min_size=1,
    )
)
def test_token_hashes_match_only_for_equal_tokens(texts):
    similar_words = " ".join(
        "a" * size + suffix
        for size in range(20)
        for suffix in ("", "b", "\x00", "\x0f")
    )
    for batch in (texts, [*texts, similar_words]):
        hashes, lengths = hash_tokens(pa.array(["skipped", *batch])[1:])
        words = [word for text in batch for word in tokens(text)[:-1]]
        assert lengths.tolist() == [len(tokens(text)) - 1 for text in batch]
        assert (
            len(set(words))
            == len(set(hashes))
            == len(set(zip(words, hashes, strict=True)))
        )


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_stable_sort_handles_keys_of_any_bit_width(keys):
    sorted_keys, order = stable_sort(np.array(keys, np.int64))
    assert list(zip(sorted_keys.tolist(), order.tolist())) == sorted(
        (key, index) for index, key in enumerate(keys)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    model = LanguageModel.train(documents(spark, []))
    df = create_test_df(
        spark, [(1, "a b"), (None, None)] * 2, "doc_id long, text string"
    )
    assert (
        collect_sorted_tuples(model.score(df))
        == [(None, 1, 0, 0, 0)] * 2 + [(1, 3, 0, 0, 0)] * 2
    )
    assert model.score(documents(spark, [])).collect() == []


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**50), min_size=1).map(sorted),
    st.data(),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, data):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    targets = np.array([0, 2**60, *values, *(value + 1 for value in values)])
    actual = sequence.successors(
        targets, np.full(len(targets), start), np.full(len(targets), stop)
    )
    assert sequence[np.arange(len(values))].tolist() == values
    assert actual.tolist() == [
        bisect_left(values, target, start, stop) for target in targets
    ]


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert 8 * len(elias_fano.encode(np.arange(10_000) * 33)) / 10_000 < 7.1


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(2**24 - 2, 2**24 + 1)))
def test_pack_unpack_round_trip(values):
    rows = np.array([values, values[::-1]], np.int64)
    assert np.array_equal(unpack(pack(rows)), rows)

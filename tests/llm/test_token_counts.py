import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.comparing import collect_sorted_tuples
from tests.llm.making import documents, create_test_df, get_physical_plan, prose
from trendweave.llm import queries
from trendweave.llm.token_counts import Merges, TokenCounter, _pre_tokenize

EDGE_CASE_FRAGMENTS = [
    *"aAs1é語'. \t\n\r\x0b\x1c\x00\x85\xa0 　́😀",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "|>",
]
# Regex that byte-level tokenizers use to split text into pieces before applying BPE merges.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoded_length(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def reference_bpe_count(pairs, piece):
    symbols = list(piece)
    while candidates := [
        (pairs.index(pair), i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in pairs
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return len(symbols)


@given(
    st.lists(st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2), unique=True),
    st.text("ab", max_size=30),
)
def test_heap_based_merging_matches_reference_bpe(pairs, piece):
    assert Merges(pairs).count(piece) == reference_bpe_count(pairs, piece)


@settings(max_examples=1_000)
@given(
    st.lists(
        st.tuples(*[st.text("ab", min_size=1, max_size=3)] * 2), min_size=4, unique=True
    ),
    st.text("ab", min_size=20, max_size=80),
    st.integers(1, 9),
)
def test_windowed_merging_matches_reference_bpe(pairs, piece, window_size):
    assert Merges(pairs).count(piece, window_size) == reference_bpe_count(pairs, piece)


def test_last_character_can_change_merges_across_all_window_boundaries():
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = Merges([*zip(letters, letters[1:])][::-1] + [("a", "bc")])
    assert [merges.count(piece, window=4) for piece in (letters, letters[:-1])] == [
        13,
        12,
    ]


@settings(deadline=None, max_examples=1_500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS),
            st.sampled_from([1, 1, 1, 2, 5, 11, 30]),
        )
    ),
    st.integers(10, 20),
)
def test_windowed_pre_tokenization_matches_byte_level_pre_tokenizer(runs, window_size):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    expected = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    assert list(_pre_tokenize(text, window_size)) == [piece for piece, _ in expected]


def test_leftmost_pair_merges_first_on_ties():
    assert Merges([("a", "a"), ("a", "b")]).count("aaab") == 2


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_tokenizer(counter, encoded_length, texts):
    assert counter.token_counts(pa.array(texts)).to_pylist() == list(
        map(encoded_length, texts)
    )


def test_trailing_whitespace_is_tokenized_independently_of_next_text(
    counter, encoded_length
):
    texts = ["One.\n\n", "Two.\n\n", "", "Three.\n\n<|endoftext|>Four"]
    assert (
        counter.token_counts(pa.array(texts)).to_pylist()
        == list(map(encoded_length, texts))
        == [3, 3, 0, 5]
    )


def test_unregistered_special_tokens_are_treated_as_plain_text(counter):
    texts = pa.array(["a<|endoftext|>"])
    assert [
        c.token_counts(texts)[0].as_py()
        for c in (counter, TokenCounter(counter.merges))
    ] == [2, 8]


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, counter, encoded_length
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        prose(rng, 300_000, "cc"),
        prose(rng, 30_000).replace(" ", ""),
        "=" * 100_000,
    ]
    rows = [*enumerate(texts), *[(None, "twice over")] * 2]
    counts_df = create_test_df(spark, rows, "doc_id long, text string").select(
        "doc_id", counter.count("text")
    )
    assert counts_df.collect() == [
        (doc_id, encoded_length(text)) for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert documents(spark, []).select(counter.count("text")).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(tokenizer_file.with_name("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_counts_from_rank_file_match_tiktoken(tokenizer_file, data_root, name):
    lines = map(
        bytes.split,
        (rank_file := tokenizer_file.with_name(name)).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": 60_000}
    encoding = tiktoken.Encoding(
        name,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    rng = random.Random(1)
    sample_texts = pd.read_parquet(
        data_root / "sf0.001" / "documents.parquet"
    ).text.dropna()
    texts = [
        *sample_texts,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for size in range(300)),
        "a" * 999,
        "=" * 999,
    ]
    counts = TokenCounter.from_ranks(rank_file, list(special_tokens)).token_counts(
        pa.array(texts)
    )
    assert counts.to_pylist() == [
        len(encoding.encode(text, allowed_special="all")) for text in texts
    ]


def test_rejects_rank_file_with_token_unreachable_by_merges(tmp_path):
    lines = (
        b"%s %d" % (b64encode(token), rank)
        for rank, token in enumerate([b"a", b"b", b"aba"])
    )
    (rank_file := tmp_path / "ranks.tiktoken").write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="no merges"):
        TokenCounter.from_ranks(rank_file)


def test_query_matches_tokenizer_on_sample_data(spark, data_root, encoded_length):
    sample_pdf = pd.read_parquet(
        data_root / "sf0.01" / "documents.parquet"
    ).sort_values("doc_id")
    lengths = sample_pdf.text.map(encoded_length)
    expected = zip(
        sample_pdf.doc_id,
        sample_pdf.text.map(lambda text: len((text or "").encode())),
        lengths,
        lengths > 512,
    )
    assert collect_sorted_tuples(
        queries.token_counts(spark, data_root / "sf0.01")
    ) == list(expected)

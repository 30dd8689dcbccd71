import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.making import documents, create_test_df, get_physical_plan, prose
from trendweave.llm import queries
from trendweave.llm.packing import (
    MAX_OPEN_BINS,
    BestFit,
    assemble_sequences,
    pack_documents,
)
from trendweave.llm.tokenizing import WordEncoder


@pytest.fixture(scope="module")
def word_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders(word_file):
    return WordEncoder(word_file.read_text()), Tokenizer.from_file(str(word_file))


def reference_best_fit(sizes, capacity, open_bins):
    """Return each item's offset in its bin and the number of bins closed before they were full."""
    free_spaces, offsets, num_closed = [], [], 0
    for size in sizes:
        free_space = min(
            (free_space for free_space in free_spaces if free_space >= size),
            default=capacity,
        )
        if free_space < capacity or len(free_spaces) == open_bins:
            free_spaces.remove(
                free_space if free_space < capacity else min(free_spaces)
            )
            num_closed += free_space == capacity
        free_spaces += [free_space - size] * (free_space > size)
        offsets.append(capacity - free_space)
    return offsets, num_closed


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_reference(sizes, open_bins):
    bins = BestFit(20, open_bins)
    assert [bins.place(size)[1] for size in sizes] == reference_best_fit(
        sizes, 20, open_bins
    )[0]


def test_query_packs_pieces_in_input_order_and_closes_bins(spark, data_root, encoders):
    sample_pdf = pd.read_parquet(data_root / "sf0.01" / "documents.parquet")
    encodings = encoders[1].encode_batch(
        sample_pdf.text.fillna("").tolist(), add_special_tokens=False
    )
    doc_token_ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    pieces = [
        ids[start : start + 2_048]
        for ids in doc_token_ids
        for start in range(0, len(ids), 2_048)
    ]
    offsets, num_closed = reference_best_fit(map(len, pieces), 2_048, MAX_OPEN_BINS)
    packed_pdf = queries.packed_pieces(spark, data_root / "sf0.01").toPandas()
    assert packed_pdf.ids_crc32.tolist() == list(map(zlib.crc32, pieces))
    assert packed_pdf.offset.tolist() == offsets and num_closed > 0


def test_closes_fullest_bin_first():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(size) for size in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aΣİe'st1 \t\n\x1c\x85\xa0\u0301<|>"),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_ids_match_tokenizer(encoders, texts):
    ids, lengths = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer(word_file):
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(word_file.with_name("byte_bpe_50k.json").read_text())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_densely_packed_sequences(
    spark, word_file, name, by_word
):
    rng = random.Random(0)
    path = word_file.with_name(name)
    texts = [None, "", " \n", "a <|endoftext|> b", "a " * 63, prose(rng, 20_000)]
    texts += [prose(rng, rng.randint(1, 40)) for _ in range(400)]
    packed_df = pack_documents(
        documents(spark, texts), path, capacity=64, open_bins=128, by_word=by_word
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    unpacked_ids = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(unpacked_ids[row.doc_id]) == 64 * row.piece
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(path))
    assert list(unpacked_ids.values()) == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 64 and sum(lengths) == sum(
        map(len, unpacked_ids.values())
    ) > 0.99 * 64 * len(lengths)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, word_file):
    df = create_test_df(
        spark,
        [(1, "a"), (1, "a"), (None, "b")],
        "doc_id long, text string",
        partitions=1,
    )
    placements = (
        pack_documents(df, word_file)
        .select("doc_id", "sequence_id", "offset")
        .collect()
    )
    assert placements == [(1, 0, 0), (1, 0, 2), (None, 0, 4)]
    assert pack_documents(documents(spark, []), word_file).collect() == []

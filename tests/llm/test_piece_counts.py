import os
import random
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.making import documents, create_test_df, get_physical_plan, prose
from trendweave.llm.piece_counts import PieceCounter

EDGE_CASE_FRAGMENTS = [
    *"aAs1é語𓀀'. \t\n\r\x00\xa0▁😀",
    "  ",
    " " * 17,
    "the",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter(model_file):
    return PieceCounter.from_file(model_file)


@pytest.fixture(scope="module")
def encoded_length(model_file):
    model = SentencePieceProcessor(model_file=str(model_file))
    return lambda text: len(model.encode(text or ""))


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_sentencepiece(counter, encoded_length, texts):
    assert counter.token_counts(pa.array(texts)).to_pylist() == list(
        map(encoded_length, texts)
    )


def test_counts_tokens_in_sample_and_edge_case_rows_without_shuffle(
    spark, data_root, counter, encoded_length
):
    sample_texts = pd.read_parquet(
        data_root / "sf0.001" / "documents.parquet"
    ).text.dropna()
    texts = [
        *sample_texts,
        None,
        "",
        " " * 20_001,
        prose(random.Random(0), 20_000).replace(" ", ""),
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


def test_rejects_model_not_reproducible_by_bpe_merges(model_file, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "get_score", lambda model, piece_id: float(piece_id)
    )
    with pytest.raises(ValueError, match="plain BPE"):
        PieceCounter.from_file(model_file)

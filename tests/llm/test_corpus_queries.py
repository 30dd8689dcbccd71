"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.making import create_test_df, reference_connected_components
from trendweave.llm import queries
from trendweave.llm.expected import expected_sql
from trendweave.runtime import checkpoint

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def samples(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.nearest_embeddings])
def test_query_matches_reference_sql(spark, samples, query):
    assert_same_rows(
        collect_dicts(query(spark, samples)),
        run_sql(expected_sql(query.__name__), samples),
    )


def test_identifies_languages_of_held_out_documents(spark, samples):
    result = (
        queries.document_languages(spark, samples)
        .toPandas()
        .merge(pd.read_parquet(samples / "documents.parquet"))
    )
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.rejected.mean() < 0.02


def test_detects_held_out_toxic_documents(spark, samples):
    result = (
        queries.toxicity_scores(spark, samples)
        .toPandas()
        .merge(pd.read_parquet(samples / "labels.parquet"))
    )
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.75


def test_page_texts_match_article_content(spark, samples):
    result = (
        queries.page_texts(spark, samples)
        .toPandas()
        .merge(pd.read_parquet(samples / "pages.parquet"))
    )
    articles = (
        re.search(r"(?s)<article>(.*)</article>", page)[1] for page in result.html
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert result.text.tolist() == expected and result.n_chars.tolist() == list(
        map(len, expected)
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, samples):
    result = queries.language_model_scores(spark, samples).toPandas()
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (result.score > result.base_score)[result.held_out].mean() > 0.9
    assert result.score_per_token.tolist() == pytest.approx(
        (result.score / result.n_tokens).tolist()
    )


def test_embedding_duplicates_match_brute_force_within_each_label(
    spark, samples, tmp_path
):
    originals = pd.read_parquet(samples / "embeddings.parquet")
    shifted = originals[:100].assign(
        embedding=lambda df: df.embedding + np.float32(0.01), label=originals.label[0]
    )
    vectors = pd.concat([originals, shifted], ignore_index=True).assign(
        vec_id=lambda df: df.index
    )
    vectors.to_parquet(tmp_path / "embeddings.parquet")
    points = np.stack(vectors.embedding).astype(float)
    labels = vectors.label.to_numpy()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_connected_components(vectors.index, zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in sorted(roots.items())
    ]
    assert (
        adjacency.sum() > len(adjacency)
        and collect_sorted_tuples(queries.embedding_duplicates(spark, tmp_path))
        == expected
    )


def test_text_duplicates_clusters_exact_copies_and_keeps_one_per_cluster(
    spark, samples
):
    result = (
        queries.text_duplicates(spark, samples)
        .toPandas()
        .merge(pd.read_parquet(samples / "documents.parquet"))
    )
    assert (
        result[result.text.str.strip() != ""].groupby("text").class_id.nunique().max()
        == 1
    )
    assert (
        set(result.doc_id[result.kept])
        == set(result.class_id)
        == set(result.groupby("class_id").doc_id.min())
    )
    assert 0.8 * len(result) < result.kept.sum() < result.text.nunique()


def test_source_mix_meets_targets_within_tolerance(spark, samples):
    result = queries.source_mix(spark, samples).toPandas()
    sources = result.groupby("source", dropna=False).agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert (
        sources.target.sum() == pytest.approx(result["size"].sum())
        and (result.taken <= 3 * result["size"]).all()
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.02)


def test_pipeline_applies_every_stage(spark, samples, tmp_path):
    docs = pd.read_parquet(samples / "documents.parquet").merge(
        pd.read_parquet(samples / "labels.parquet")
    )
    clean_docs = docs[
        (docs.toxic == 0) & (docs.quality == 1) & (docs.n_chars > 500)
    ].drop_duplicates("text")
    rows = [(row.doc_id, row.text, row.lang, "only") for row in docs.itertuples()]
    injected_texts = [
        None,
        "",
        "12 34 56",
        clean_docs.text.iloc[0],
        clean_docs.text.iloc[1] + " more",
    ]
    rows += [(10_000 + i, text, None, "only") for i, text in enumerate(injected_texts)]
    create_test_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    copy_counts = Counter(chunks.doc_id[chunks.piece == 0])
    assert max(copy_counts) < 10_000 and set(copy_counts.values()) == {1}
    assert (
        docs.doc_id[docs.toxic == 1].isin(copy_counts).mean() < 0.1
        and clean_docs.doc_id.isin(copy_counts).mean() > 0.97
    )
    assert chunks.groupby("sequence_id").length.sum().max() == 2_048


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    create_test_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_test_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_handle_duplicates_nulls_and_very_long_text(spark, samples):
    docs = pd.read_parquet(samples / "documents.parquet").merge(
        pd.read_parquet(samples / "labels.parquet")
    )
    first, second, third = docs.text[
        (docs.toxic == 0) & (docs.quality == 1) & (docs.n_chars > 1_000)
    ][:3]
    rows = [
        *[(1, first, "en", "s")] * 2,
        (2, first, None, "s"),
        (None, second, None, "s"),
        (3, None, None, None),
    ]
    df = create_test_df(
        spark,
        [*rows, (4, "", None, None), (5, f"{third} " * 500, None, "s")],
        DOCUMENTS_SCHEMA,
    )
    ids_with_letters = [None, 1, 1, 2, 5]
    deduped_ids = [None, 1, 1, 5]
    expected = [
        [None, 1, 1, 2, 3, 4, 5],
        ids_with_letters,
        deduped_ids,
        deduped_ids,
        deduped_ids,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        input_columns = df.columns
        df = checkpoint(stage(spark, df, str(samples)))
        per_doc_df = df.where("piece = 0") if name == "packing" else df
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(per_doc_df, "doc_id")
        ] == expected_ids
        assert name == "packing" or df.columns == input_columns


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_unidentified]
)
def test_filter_without_training_data_warns_and_keeps_documents(spark, tmp_path, stage):
    df = create_test_df(spark, [(1, "some text", None, None)], DOCUMENTS_SCHEMA)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    create_test_df(spark, [(1, 0)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.warns(corpus_pipeline.NothingLearned):
        assert stage(spark, df, str(tmp_path)).count() == 1

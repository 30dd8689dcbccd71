"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm import recipe
from trendweave.llm.embedding_dedup import near_duplicate_vectors
from trendweave.llm.html_extraction import Extractor
from trendweave.llm.language_id import LanguageIdentifier
from trendweave.llm.language_model import LanguageModel
from trendweave.llm.mixing import word_sizes
from trendweave.llm.near_dedup import cluster_near_duplicates
from trendweave.llm.recipe import read_table
from trendweave.llm.token_counts import TokenCounter
from trendweave.llm.top_k import top_inner_products
from trendweave.llm.toxicity import ToxicityModel
from trendweave.llm.url_filter import extract_aliases, classify_urls, build_rule_table


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors (cosine similarity >= 0.98) within each label and flag the first of each group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, group_column="label"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rules that match its URL or the aliases declared by pages."""
    pages = read_table(spark, data_dir, "pages")
    rules = build_rule_table(
        spark,
        allow=["com/", "www.example.com/en/"],
        block=["example.com/en/", "net/es/", "net/fr/"],
    )
    return classify_urls(pages, rules, extract_aliases(pages))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in characters."""
    text = Extractor.starter().main_text("html").alias("text")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    prediction = LanguageIdentifier.fit(documents.filter(~is_held_out)).identify("text")
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.language").alias("lang_pred"),
        "verdict.score",
        "verdict.margin",
        "verdict.rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A quarter of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model and a unigram baseline, with 10% held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=10)
    model = LanguageModel.train(documents.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    score_per_token = (F.col("score") / F.col("n_tokens")).alias("score_per_token")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        score_per_token,
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard source mix samples from each document."""
    sizes_df = word_sizes(read_table(spark, data_dir, "documents"))
    allocations_df = recipe.build_standard_mix(sizes_df).allocate(sizes_df)
    return allocations_df.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    return recipe.with_checksums(
        recipe.pack_corpus(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents with more than ``limit`` tokens."""
    counter = TokenCounter.from_file(
        recipe.get_tokenizer_path(recipe.COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", n_bytes, counter.count("text").alias("n_tokens")
    )
    return sizes_df.withColumn("over_limit", F.col("n_tokens") > limit)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

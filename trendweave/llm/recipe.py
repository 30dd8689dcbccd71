"""Configuration and helpers shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm.mixing import Mix, plan_mix
from trendweave.llm.packing import pack_documents
from trendweave.operators.relational import with_running_total
from trendweave.runtime import checkpoint

TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_standard_mix(sizes: DataFrame) -> Mix:
    """Plan a data mix the same size as the corpus, capped at three epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 1, 2, 3, 1, ...
    """
    sorted_sources = (
        sizes.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = checkpoint(
        sorted_sources.withColumns(
            {"place": F.monotonically_increasing_id(), "one": F.lit(1)}
        )
    )
    weights = with_running_total(indexed_sources, [], "place", "one").withColumn(
        "weight", F.col("below") % 3 + 1
    )
    return plan_mix(sizes, weights, budget=1.0, max_epochs=3)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def pack_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2,048 tokens."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        documents, tokenizer_path, capacity=2_048, end_id=0, by_word=True
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so that readers can verify each piece's ``ids``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )

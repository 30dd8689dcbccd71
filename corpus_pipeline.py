"""Pipeline from raw documents to packed training sequences: two filters, deduplication, mixing and packing.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory holds ``documents.parquet``
and ``labels.parquet``. Each stage's output is written to shared storage and read back by the next stage,
so losing an executor never causes more than one stage to be recomputed.

Every stage processes texts of any length without truncation, returns no rows for empty input, and ignores
columns it does not use, regardless of their names. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
import logging
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendweave.llm import recipe
from trendweave.llm.language_id import LanguageIdentifier, has_letter
from trendweave.llm.mixing import word_sizes
from trendweave.llm.near_dedup import remove_near_duplicates
from trendweave.llm.recipe import read_table
from trendweave.llm.toxicity import ToxicityModel
from trendweave.runtime import build_session, scratch_folder

logger = logging.getLogger("corpus_pipeline")


class NothingLearned(UserWarning):
    """A filter received documents to classify but has no usable training data."""


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    The model is trained on the labelled documents in ``sf_dir``. Scores depend only on the text, so
    duplicate rows get the same result. Null and empty texts are kept. If the training data lacks
    either class, all documents are kept and a ``NothingLearned`` warning is issued.
    """
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    if model.classifier is None and not docs.isEmpty():
        warnings.warn(
            "No document is checked for toxicity: examples of both labels are needed",
            NothingLearned,
        )
    return docs.filter(model.score("text") < recipe.TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the document languages in ``sf_dir``.

    This includes null texts, texts without letters, and ties between two languages. The result depends
    only on the text, so duplicate rows are treated the same. If no training document has a language
    label, all documents containing a letter are kept and a ``NothingLearned`` warning is issued.
    """
    identifier = LanguageIdentifier.fit(read_table(spark, sf_dir, "documents"))
    if identifier.dictionaries:
        return docs.filter(~identifier.identify("text")["rejected"])
    if not docs.isEmpty():
        warnings.warn(
            "No document is checked for its language: none names one to learn from",
            NothingLearned,
        )
    return docs.filter(has_letter("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. The threshold is inclusive.

    Documents are keyed by id, so rows that share an id are kept or dropped together. Rows with a null
    id, or with null or blank text, are kept.
    """
    return remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to reach each source's target share. Copies keep the original id.

    A null source is treated as its own source, and null or empty text counts as zero words. Duplicate
    rows and rows with a null id are sampled independently.
    """
    return recipe.build_standard_mix(word_sizes(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Null or empty text yields one chunk holding only the end-of-document token. Duplicate rows are
    packed separately, and null ids are passed through. Ties between equally full sequences go to the
    one most recently appended to.
    """
    return recipe.with_checksums(recipe.pack_corpus(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    df = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        metrics = Observation()
        stage(spark, df, sf_dir).observe(
            metrics, F.count("*").alias("rows")
        ).write.parquet(f"{scratch_dir}/{name}")
        logger.info(
            "%s wrote %d rows to %s/%s", name, metrics.get["rows"], scratch_dir, name
        )
        df = spark.read.parquet(f"{scratch_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the pieces")
    parser.add_argument(
        "--allow-unfiltered",
        action="store_true",
        help="go on if a filter has nothing to learn from",
    )
    args = parser.parse_args()
    warnings.simplefilter(
        "default" if args.allow_unfiltered else "error", NothingLearned
    )
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

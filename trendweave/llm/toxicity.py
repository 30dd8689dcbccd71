"""Document-level toxicity scoring with a recurrent network trained on a bounded sample of labelled documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm.gru import sigmoid
from trendweave.llm.sampling import count_labels, sample_per_label
from trendweave.llm.tasks import apply_text_udf, text_or_empty
from trendweave.llm.window_classifier import TrainingConfig, WindowClassifier
from trendweave.runtime import checkpoint

_HAS_WORD = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class ToxicityModel:
    """A ``classifier`` (None if the training data was insufficient) and the prior log odds of the toxic class."""

    classifier: WindowClassifier | None
    prior: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        sample_size: int = 2_500,
        sample_bytes: int = 8 * 2**20,
        max_text_bytes: int = 2**19,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on at most ``sample_size`` whole documents and ``sample_bytes`` of text per label.

        Any nonzero label means toxic. Null labels, labels with no matching document, and texts with no
        words are ignored, and texts are deduplicated. If either class is missing, all scores are 0.

        Args:
            max_text_bytes: Longer documents are excluded from the sample so that a few cannot exhaust
                the byte budget. They are still scored normally.
        """
        texts = documents.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        targets = labels.select(
            F.col(id_column).alias("id"),
            (F.col(label_column).cast("int") != 0).alias("label"),
        )
        targets = checkpoint(targets.dropna().join(texts, "id", "left_semi"))
        label_counts = count_labels(targets, max_labels=2)
        sampled_texts = texts.join(
            F.broadcast(sample_per_label(targets, label_counts, sample_size)), "id"
        )
        sample = _limit_to_byte_budget(
            sampled_texts, sample_bytes, max_text_bytes
        ).toArrow()
        sample = sample.sort_by([("position", "ascending"), ("label", "ascending")])
        is_toxic = sample["label"].to_numpy()
        if is_toxic.all() or not is_toxic.any():
            return cls(None)
        classifier = WindowClassifier.fit(
            sample["text"].combine_chunks(), is_toxic, training
        )
        return cls(classifier, math.log(label_counts[True] / label_counts[False]))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based on its most toxic window, or 0 if it has no words."""
        return apply_text_udf(text, self.toxicities, "double")

    def toxicities(self, texts: pa.Array) -> pa.Array:
        logits = (
            self.classifier.logits(texts)
            if self.classifier
            else np.full(len(texts), -np.inf)
        )
        return pa.array(sigmoid(logits + self.prior))


def _limit_to_byte_budget(
    sample: DataFrame, byte_budget: int, max_text_bytes: int
) -> DataFrame:
    """Filter and deduplicate texts, then keep up to ``byte_budget`` bytes per label in ``position`` order."""
    # Checkpoint to prevent predicate pushdown, which would run these filters on all texts instead of the sample.
    is_valid = F.col("text").rlike(_HAS_WORD) & (
        F.octet_length("text") <= max_text_bytes
    )
    valid_df = checkpoint(sample).filter(is_valid)
    texts = valid_df.groupBy("label", text_or_empty("text").alias("text")).agg(
        F.min("position").alias("position")
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("position")
    )
    return texts.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= byte_budget
    )

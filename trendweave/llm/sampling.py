"""Deterministic, size-bounded sampling of labelled rows for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.operators.relational import top_per_group
from trendweave.runtime import collect_if_within_limit


def count_labels(df: DataFrame, max_labels: int) -> dict:
    """Return the row count per ``label``. Raise ``ValueError`` if there are more than ``max_labels`` labels."""
    label_counts = collect_if_within_limit(df.groupBy("label").count(), max_labels)
    if label_counts is None:
        raise ValueError(f"There are more than {max_labels} different labels")
    return dict(label_counts)


def sample_per_label(df: DataFrame, label_counts: dict, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per ``label`` by lowest ``id`` hash, with their rank in ``position``.

    ``label_counts`` determines a hash threshold for each label, so rows that are very unlikely to be
    selected are filtered out during the scan.
    """
    normalized_hash = F.xxhash64("id") / 2.0**64 + 0.5
    threshold_entries = [
        F.lit(item)
        for label, count in label_counts.items()
        for item in (label, (1.25 * sample_size + 50) / count)
    ]
    candidates = (
        df.filter(normalized_hash <= F.create_map(*threshold_entries)[F.col("label")])
        if label_counts
        else df
    )
    return top_per_group(
        candidates, ["label"], [F.xxhash64("id"), F.xxhash64(*df.columns)], sample_size
    )

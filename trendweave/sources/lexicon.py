"""A small general-purpose English lexicon, used when the data folder does not provide one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendweave.operators.sentiment import NEGATION_FACTOR
from trendweave.tables import LEXICON

# Space-separated words of each kind, keyed by weight.
_DEFAULT_POLARITY = {
    1.0: "amazing awesome brilliant excellent fantastic outstanding perfect superb wonderful",
    0.75: "beautiful best delightful elegant exciting great happy impressive love powerful",
    0.5: "better clean clever easy fast good helpful nice promising reliable robust solid useful",
    0.25: "decent fair fine interesting okay simple stable",
    -0.25: "confusing difficult expensive noisy odd slow unclear",
    -0.5: "annoying bad boring buggy flaky fragile poor sad unreliable worse wrong",
    -0.75: "broken dangerous disappointing frustrating hate painful ugly useless",
    -1.0: "awful disastrous horrible terrible worst",
}
_DEFAULT_INTENSIFIERS = {
    0.5: "barely slightly",
    0.75: "fairly somewhat",
    1.5: "really very",
    2.0: "extremely",
}
_DEFAULT_NEGATIONS = {
    NEGATION_FACTOR: "aren't doesn't don't isn't never no not wasn't weren't"
}


def default_lexicon(spark: SparkSession) -> DataFrame:
    """The built-in lexicon, with the columns ``word``, ``kind`` and ``weight``."""
    words_by_kind = {
        "polarity": _DEFAULT_POLARITY,
        "intensifier": _DEFAULT_INTENSIFIERS,
        "negation": _DEFAULT_NEGATIONS,
    }
    entries = [
        (word, kind, weight)
        for kind, words_by_weight in words_by_kind.items()
        for weight, words in words_by_weight.items()
        for word in words.split()
    ]
    return spark.createDataFrame(entries, LEXICON.schema)

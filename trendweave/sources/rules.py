"""Persist the keyword rules and sentiment lexicon used to flag and score a warehouse's rows.

Every load uses the stored rules instead of those in its source folder, since scoring new data differently
from the history would look like a sentiment shift. Each version is a small file, and the latest one applies.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

import pyarrow as pa

from trendweave.feeds import FEEDS, Feed
from trendweave.operators.relevance import KeywordRules
from trendweave.operators.sentiment import SentimentScorer
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import Warehouse

_LEXICON_SCHEMA = pa.schema(
    {"word": pa.string(), "kind": pa.string(), "weight": pa.float64()}
)


def store_rules(
    warehouse: Warehouse, scorer: SentimentScorer, keywords: KeywordRules
) -> None:
    warehouse.files.write_next(
        _folder(warehouse), asdict(keywords) | {"lexicon": scorer.lexicon.to_pydict()}
    )


def load_stored_rules(
    warehouse: Warehouse,
) -> tuple[SentimentScorer, KeywordRules] | None:
    if not (content := warehouse.files.read_latest(_folder(warehouse))):
        return None
    lexicon = pa.table(content.pop("lexicon"), schema=_LEXICON_SCHEMA)
    return SentimentScorer(warehouse.spark, lexicon), KeywordRules(**content)


def rules_version(warehouse: Warehouse) -> int:
    """Return the number of rule versions stored so far."""
    return warehouse.files.count_matching(_folder(warehouse), "*.json")


def apply_warehouse_rules(
    warehouse: Warehouse, source: Dataset, feeds: Iterable[Feed] = FEEDS
) -> Dataset:
    """Return ``source`` with the warehouse's rules. The first source loaded with a scored feed initializes them."""
    if rules := load_stored_rules(warehouse):
        return source.with_rules(*rules)
    if any(feed.scored for feed in feeds):
        store_rules(warehouse, source.scorer, source.keywords)
    return source


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_rules"

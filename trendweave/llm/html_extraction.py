"""Main text extraction from web pages, using a conditional random field (CRF) over each page's element tree.

Each element and text block is classified as content or boilerplate. Potentials depend on a node's features
and its parent's label, so context can keep a short line and drop a long reader comment.
Markup names can be misleading, so a smaller model first filters out unreliable boilerplate hints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.llm.html_features import (
    NUM_EDGE_TYPES,
    NUM_FEATURES,
    extract_node_features,
    extract_hint_features,
)
from trendweave.llm.html_tree import Kind, Pages, parse
from trendweave.llm.starter_pages import generate_starter_pages
from trendweave.llm.tasks import apply_text_udf, text_or_empty
from trendweave.llm.tree_crf import TreeCRF, fit_log_odds

_TRAINING_STEPS = 80
_RIDGE, _HINT_RIDGE = 5.0, 1.0


@dataclass(frozen=True)
class Extractor:
    """A trained extractor: per-feature log odds that a boilerplate hint is correct (``belief``) and a CRF (``field``)."""

    belief: np.ndarray
    field: TreeCRF

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        html_column: str = "html",
        sample_size: int = 500,
        max_page_bytes: int = 2**18,
    ) -> Extractor:
        """Train on the starter pages plus up to ``sample_size`` pages of at most ``max_page_bytes`` each.

        Label a page by setting ``data-main="true"`` on the elements that contain its main text, and
        ``data-main="false"`` on any descendants to exclude. Unlabelled rows are ignored.
        """
        html = F.col("html")
        pages_df = labelled_df.select(text_or_empty(html_column).alias("html"))
        valid_df = pages_df.filter(
            html.contains("data-main") & (F.octet_length(html) <= max_page_bytes)
        )
        sample = valid_df.orderBy(F.xxhash64(html)).limit(sample_size).toArrow()
        return cls.of_pages(generate_starter_pages() + sample["html"].to_pylist())

    @classmethod
    @cache
    def starter(cls) -> Extractor:
        """Return a model trained only on the built-in labelled pages."""
        return cls.of_pages(generate_starter_pages())

    @classmethod
    def of_pages(cls, labelled_pages: Sequence[str]) -> Extractor:
        pages = parse(labelled_pages)
        crf = TreeCRF(np.zeros(NUM_FEATURES), np.zeros((NUM_EDGE_TYPES, 2, 2)))
        is_boilerplate = (
            pages.forest.subtree_sums(pages.marks * pages.characters)[pages.hints > 0]
            == 0
        )
        hint_weights = fit_log_odds(
            extract_hint_features(pages),
            is_boilerplate,
            NUM_FEATURES,
            _TRAINING_STEPS,
            _HINT_RIDGE,
        )
        extractor = cls(hint_weights, crf)
        crf.fit(
            pages.forest,
            *extractor._described(pages),
            pages.marks,
            _TRAINING_STEPS,
            _RIDGE,
        )
        return extractor

    def main_text(self, html: Column | str) -> Column:
        """Return the text blocks with a content probability above 0.5, in document order, joined by single spaces.

        Character references are decoded and whitespace within a block is collapsed. There is no limit on
        page length or depth, and truncated pages are parsed as far as they go. Null or empty HTML and
        pages without content return an empty string. A block with a probability of exactly 0.5 is dropped.
        Rows are processed independently, so duplicates get the same text and empty input gives empty output.
        """
        return apply_text_udf(html, self.main_texts, "string")

    def main_texts(self, html_pages: pa.Array) -> pa.Array:
        return pa.array(self.extract(html_pages.to_pylist()), pa.string())

    def extract(self, html_pages: Sequence[str]) -> list[str]:
        pages = parse(html_pages)
        text_nodes = np.flatnonzero(pages.kinds == Kind.TEXT)
        selected = np.flatnonzero(self.marginals(pages)[text_nodes] > 0.5)
        needs_space = np.diff(pages.runs[selected], prepend=0) > 0
        parts_by_page = [[] for _ in html_pages]
        for block, page, add_space in zip(
            selected.tolist(),
            pages.forest.trees[text_nodes[selected]].tolist(),
            needs_space.tolist(),
        ):
            parts_by_page[page] += " " * add_space, pages.texts[block]
        return ["".join(parts[1:]) for parts in parts_by_page]

    def marginals(self, pages: Pages) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return self.field.marginals(pages.forest, *self._described(pages))[0]

    def _described(self, pages: Pages) -> tuple[np.ndarray, np.ndarray]:
        accepted_hints = pages.hints.copy()
        accepted_hints[accepted_hints > 0] *= (
            self.belief[extract_hint_features(pages)].sum(axis=0) > 0
        )
        return extract_node_features(pages, accepted_hints)

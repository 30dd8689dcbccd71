"""Node features for the extraction models: markup, text statistics and position on the page.

No feature depends on the words of the text, so one model works for all languages.
"""

from __future__ import annotations

import numpy as np

from trendweave.llm.html_hints import NUM_EVIDENCE_KINDS, Hint
from trendweave.llm.html_tree import Kind, Pages

# Features are grouped into categorical families; a node has exactly one value per family.
_VALUES_PER_FAMILY = 512
NUM_FEATURES = 20 * _VALUES_PER_FAMILY
NUM_EDGE_TYPES = 3 * len(Kind)

_LENGTH_BINS = (1, 16, 48, 128, 384, 1_536)
_SENTENCE_LENGTH = 48
_LINK_DENSITY_BINS = (0.01, 0.3, 0.6, 0.9)
_SHARE_BINS = (0.05, 0.25, 0.5, 0.9, 0.999)
_HEADINGS = (Kind.HEADLINE, Kind.HEADING)
_FLOW_KINDS = (
    Kind.TEXT,
    *_HEADINGS,
    Kind.PARAGRAPH,
    Kind.LIST,
    Kind.ITEM,
    Kind.FIGURE,
    Kind.INLINE,
)


def extract_hint_features(pages: Pages) -> np.ndarray:
    """Return feature indices for the hint classifier, one column per node with a boilerplate hint."""
    forest, kinds = pages.forest, pages.kinds
    total_chars = forest.subtree_sums(pages.characters)
    link_chars = forest.subtree_sums(pages.link_characters)
    non_link_chars = pages.characters - pages.link_characters

    def has_descendant(mask: np.ndarray) -> np.ndarray:
        return forest.subtree_sums(mask) - mask > 0

    def has_ancestor(mask: np.ndarray) -> np.ndarray:
        return forest.inherited(mask)[forest.parents]

    has_h1 = has_descendant(kinds == Kind.HEADLINE)
    has_heading = has_descendant(np.isin(kinds, _HEADINGS))
    in_article, in_content, in_hinted = map(
        has_ancestor, (kinds == Kind.ARTICLE, pages.is_content, pages.hints > 0)
    )
    is_titled_content = pages.is_content & has_heading & (total_chars > 2 * link_chars)
    has_all_content = forest.subtree_sums(is_titled_content) == np.maximum(
        forest.tree_sums(is_titled_content), 1
    )
    unhinted_chars = forest.tree_sums(
        non_link_chars * (forest.inherited(pages.hints) == 0)
    )
    link_bin = np.digitize(link_chars / np.maximum(total_chars, 1), _LINK_DENSITY_BINS)
    share_bin = np.digitize(
        (total_chars - link_chars) / np.maximum(forest.tree_sums(non_link_chars), 1),
        _SHARE_BINS,
    )
    subtree_flags = (
        8 * has_descendant(kinds == Kind.MAIN)
        + 4 * has_all_content
        + 2 * has_descendant(pages.is_content)
        + has_h1
    )
    context_flags = 8 * in_hinted + 4 * in_article + 2 * in_content + has_heading
    surrounding_chars, starts_body = _measure_surrounding_text(pages)
    removal_impact = 2 * np.digitize(surrounding_chars, _LENGTH_BINS) + starts_body
    paragraph_bin = np.digitize(
        forest.subtree_sums(non_link_chars >= _SENTENCE_LENGTH), (1, 2, 3)
    )

    crossed_with_evidence = [
        kinds,
        subtree_flags,
        context_flags,
        2 * share_bin + has_h1,
        2 * link_bin + pages.is_content,
        pages.hints,
        removal_impact,
    ]
    families = [
        *(
            NUM_EVIDENCE_KINDS * values + pages.evidence
            for values in crossed_with_evidence
        ),
        32 * pages.hints + 2 * context_flags + has_h1,
        32 * (pages.hints == Hint.HEADER) + 16 * pages.is_content + subtree_flags,
        16 * np.digitize(unhinted_chars, _LENGTH_BINS) + 2 * share_bin + has_h1,
        2 * kinds + (link_bin > 1),
        16 * removal_impact + 4 * paragraph_bin + 2 * has_heading + pages.is_content,
    ]
    return _to_feature_indices(families)[:, pages.hints > 0]


def extract_node_features(
    pages: Pages, hints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of feature indices for each node, and the type of the edge to its parent.

    ``hints`` holds the accepted hints; everything within a hinted node counts as boilerplate. The story is
    the smallest element that contains both the headline and some body text. The top container has the most
    text in its own paragraphs. Similar siblings are nodes with the same parent, tag and classes.
    """
    forest, kinds = pages.forest, pages.kinds
    total_chars = forest.subtree_sums(pages.characters)
    link_chars = forest.subtree_sums(pages.link_characters)
    inherited_hints = forest.inherited(hints)

    candidate_chars = (pages.characters - pages.link_characters) * (
        inherited_hints == Hint.NONE
    )
    subtree_candidate_chars = forest.subtree_sums(candidate_chars)
    body_chars = forest.subtree_sums(
        candidate_chars
        * ~forest.inherited(np.isin(kinds, _HEADINGS) | (pages.hints == Hint.HEADER))
    )
    has_body_text = body_chars > np.minimum(
        0.05 * forest.tree_sums(candidate_chars), 200
    )
    containers = _find_nearest_containers(pages)
    is_top_container = forest.best(
        np.bincount(containers, candidate_chars, len(candidate_chars))
    )
    is_headline = _find_headlines(
        pages,
        inherited_hints,
        total_chars > link_chars,
        has_body_text,
        is_top_container,
    )
    is_story = forest.best(
        (forest.subtree_sums(is_headline) > 0) * has_body_text * (1 + forest.depths)
    )
    has_content_hint = pages.is_content & (inherited_hints == Hint.NONE)
    is_article = has_content_hint & (kinds == Kind.ARTICLE)
    is_main_article = forest.best(
        is_article
        * (1 + subtree_candidate_chars)
        * (1 + 100 * forest.subtree_sums(is_headline))
    )

    def encode_position(anchors: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the anchors: 0 none on the page, 1 outside, 2 ancestor, 3 inside."""
        in_anchor = forest.inherited(anchors)
        contains_anchor = forest.subtree_sums(anchors) > 0
        return np.select(
            [in_anchor, contains_anchor, forest.tree_sums(anchors) > 0], [3, 2, 1]
        )

    def find_similar_siblings(anchor: np.ndarray) -> np.ndarray:
        same_signature = (pages.makes > 0) & (
            pages.makes == forest.tree_sums(anchor * pages.makes)
        )
        return (
            same_signature
            & (forest.parents == forest.tree_sums(anchor * forest.parents))
            & ~anchor
        )

    story_pos, top_container_pos, content_pos, article_pos = map(
        encode_position, (is_story, is_top_container, has_content_hint, is_main_article)
    )
    in_other_article = (
        forest.inherited(is_article + is_article * ~is_main_article * 1) == 2
    )
    is_similar_sibling = find_similar_siblings(
        is_top_container
    ) | find_similar_siblings(is_story)
    sibling_context = forest.inherited(
        is_similar_sibling
        * (1 + (forest.subtree_sums(np.isin(kinds, _HEADINGS) * link_chars) > 0))
    )
    after_headline = np.arange(len(kinds)) > forest.tree_sums(
        is_headline * np.arange(len(kinds))
    )
    headline_pos = 2 * encode_position(is_headline) + after_headline
    length_bin = np.digitize(total_chars, _LENGTH_BINS)
    link_bin = np.digitize(link_chars / np.maximum(total_chars, 1), _LINK_DENSITY_BINS)
    share_bin = np.digitize(
        subtree_candidate_chars / np.maximum(forest.tree_sums(candidate_chars), 1),
        _SHARE_BINS,
    )
    is_flow = np.isin(kinds, _FLOW_KINDS)
    is_boilerplate = inherited_hints > Hint.NONE
    has_h1 = forest.tree_sums(is_headline & (kinds == Kind.HEADLINE)) > 0
    combined_pos = np.where(
        is_boilerplate, 64, 16 * content_pos + 4 * story_pos + top_container_pos
    )
    is_boilerplate_wrapper = (
        (body_chars == 0)
        & (forest.subtree_sums(hints) > 0)
        & (forest.subtree_sums(is_headline) == 0)
    )

    families = [
        8 * kinds + length_bin,
        8 * kinds + link_bin,
        16 * kinds + kinds[forest.parents] * (forest.depths > 0),
        4 * inherited_hints + article_pos,
        4 * is_boilerplate + encode_position(is_headline),
        combined_pos,
        8 * story_pos + headline_pos,
        4 * top_container_pos + article_pos,
        2 * article_pos + in_other_article,
        8 * link_bin + length_bin,
        2 * share_bin + is_flow,
        32 * link_bin[containers]
        + 4 * share_bin[containers]
        + 2 * is_top_container[containers]
        + is_story[containers],
        8 * content_pos + headline_pos,
        np.where(is_boilerplate, 16, 4 * story_pos + 2 * is_story[containers] + has_h1),
        4 * has_content_hint[containers] + 2 * (link_bin > 1) + is_boilerplate,
        8 * top_container_pos
        + 2 * (link_bin > 1)
        + is_boilerplate
        + 4 * (story_pos == 0),
        np.where(is_boilerplate, 8, 2 * sibling_context + (link_bin[containers] > 1)),
        2 * is_boilerplate_wrapper[containers] + is_boilerplate,
        2 * forest.inherited(pages.evidence) + is_boilerplate,
    ]
    return _to_feature_indices(families), 3 * kinds + np.select(
        [hints > 0, is_story | is_top_container | is_main_article | is_similar_sibling],
        [2, 1],
    )


def _to_feature_indices(families: list[np.ndarray]) -> np.ndarray:
    return np.stack(families) + _VALUES_PER_FAMILY * np.arange(len(families))[:, None]


def _measure_surrounding_text(pages: Pages) -> tuple[np.ndarray, np.ndarray]:
    """Measure how much of the article would remain if each node's hint were accepted.

    Return the length of the unhinted body text in the node's region (its nearest hinted ancestor, or else
    the page), and whether the node contains the first body text after a heading in that region.
    """
    forest = pages.forest
    node_ids = np.arange(len(pages.kinds))
    is_heading = np.isin(pages.kinds, _HEADINGS)
    body_chars = (pages.characters - pages.link_characters) * ~forest.inherited(
        is_heading
    )
    region = (
        forest.inherited((node_ids + 1) * ((pages.hints > 0) | (forest.depths == 0)))
        - 1
    )
    parent_region = region[forest.parents]
    body_offsets = np.cumsum(body_chars) - body_chars
    last_heading = np.maximum.accumulate(node_ids * is_heading)
    starts_body = (
        is_heading[last_heading]
        & (region[last_heading] == parent_region)
        & (body_offsets == body_offsets[last_heading])
    )
    return np.bincount(region, body_chars, len(node_ids))[parent_region], starts_body


def _find_headlines(
    pages: Pages,
    inherited_hints: np.ndarray,
    has_non_link_text: np.ndarray,
    has_body_text: np.ndarray,
    is_top_container: np.ndarray,
) -> np.ndarray:
    """Find each page's most likely title: a heading that is not just a link, preferably an ``h1`` above body text."""
    parents = pages.forest.parents
    is_h1 = pages.kinds == Kind.HEADLINE
    in_content = pages.forest.inherited(pages.is_content)
    in_allowed_region = (inherited_hints == Hint.NONE) | (
        (inherited_hints == Hint.HEADER) & in_content
    )
    above_text = is_top_container[parents] | (
        is_h1 & (has_body_text[parents] | in_content)
    )
    score = 1 + 2 * is_h1 + 3 * above_text + in_content
    is_candidate = is_h1 | ((pages.kinds == Kind.HEADING) & (above_text | in_content))
    return pages.forest.best(
        is_candidate * in_allowed_region * (has_non_link_text | in_content) * score
    )


def _find_nearest_containers(pages: Pages) -> np.ndarray:
    """Find the nearest container at or above each node.

    An element with a single text block and no content hint counts as a paragraph, not a container.
    """
    forest = pages.forest
    is_text_wrapper = (
        forest.subtree_sums(pages.kinds == Kind.TEXT) == 1
    ) & ~pages.is_content
    is_paragraph = np.isin(pages.kinds, _FLOW_KINDS) | is_text_wrapper
    return (
        forest.inherited(
            np.arange(1, len(pages.kinds) + 1) * (~is_paragraph | (forest.depths == 0))
        )
        - 1
    )

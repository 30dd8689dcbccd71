"""Parse HTML into flat arrays of block elements and text blocks. Malformed markup is repaired roughly as in browsers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np

from trendweave.llm.html_hints import Form, Hint, encode_evidence, extract_hints
from trendweave.llm.tree_crf import Forest

Kind = IntEnum(
    "Kind",
    "PAGE TEXT ARTICLE MAIN HEADLINE HEADING PARAGRAPH LIST ITEM TABLE CELL FIGURE BOX SECTION INLINE",
    start=0,
)
Kind.__doc__ = "What a node is, by its tag. An inline element is a node only if it has a hint of furniture."

# HTML tags by node kind. Any other non-inline tag maps to Kind.BOX.
_TAGS = {
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.SECTION: "section",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.PARAGRAPH: "p pre blockquote",
    Kind.LIST: "ul ol dl",
    Kind.ITEM: "li dt dd",
    Kind.TABLE: "table caption thead tbody tfoot tr",
    Kind.CELL: "td th",
    Kind.FIGURE: "figure figcaption",
}
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
# Tags that produce no node: void elements and the top-level document structure.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_TO_KIND = {tag: kind for kind, tags in _TAGS.items() for tag in tags.split()}
# Every alternative can also stop at the end of the input, so unclosed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_CACHED_ATTRIBUTES_LENGTH = 200


@dataclass(frozen=True)
class Pages:
    """The nodes of a batch of pages, in document order.

    Attributes:
        is_content: Whether a node has a content hint. It may also have a boilerplate hint.
        hints: The node's boilerplate hint, or 0 if it has none.
        evidence: The encoded evidence for that hint; see ``html_hints``.
        makes: A hash of an element's tag and classes, or 0 if it has no class.
        texts: The text of each ``TEXT`` node, in order.
        runs: A run id for each text. Consecutive texts share an id if no whitespace or break separates them.
    """

    forest: Forest
    kinds: np.ndarray
    is_content: np.ndarray
    hints: np.ndarray
    evidence: np.ndarray
    makes: np.ndarray
    characters: np.ndarray
    link_characters: np.ndarray
    marks: np.ndarray
    texts: list[str]
    runs: np.ndarray


def parse(html_pages: Iterable[str]) -> Pages:
    """Parse pages, dropping scripts, styles, comments and hidden elements, and collapsing whitespace within blocks.

    For labelled pages, ``marks`` holds the labels: ``data-main="true"`` or ``"false"`` on an element
    is inherited by its descendants.
    """
    nodes, texts = [], []
    for html in html_pages:
        _TreeBuilder(nodes, texts).read(html)
    parents, depths, kinds, is_content, *columns = (
        np.array(nodes, np.int64).reshape(-1, 10).T.copy()
    )
    run_ids = np.cumsum([starts_run for _, starts_run in texts])
    return Pages(
        Forest(parents, depths),
        kinds,
        is_content > 0,
        *columns,
        [text for text, _ in texts],
        run_ids,
    )


@dataclass(frozen=True, slots=True)
class _Element:
    kind: int
    is_content: bool = False
    hint: int = 0
    evidence: int = 0
    make: int = 0
    hidden: bool = False
    mark: bool | None = None

    def node(self, parent_id: int, depth: int) -> tuple:
        return (
            parent_id,
            depth,
            self.kind,
            self.is_content,
            self.hint,
            self.evidence,
            self.make,
            0,
            0,
            bool(self.mark),
        )


def _parse_element(tag: str, attributes: str) -> _Element:
    parsed_attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    kind = _TAG_TO_KIND.get(tag, Kind.INLINE if tag in _INLINE_TAGS else Kind.BOX)
    if kind in (Kind.HEADLINE, Kind.HEADING):
        # A heading's id is generated from its text, so it does not indicate the heading's role in the page.
        parsed_attrs.pop("id", None)
    is_content, evidence, hint = extract_hints(tag, parsed_attrs)
    signature = (
        crc32(f"{tag} {parsed_attrs['class']}".encode())
        if parsed_attrs.get("class")
        else 0
    )
    is_hidden = (
        tag in _UNRENDERED_TAGS
        or "hidden" in parsed_attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", "")))
    )
    label = (
        parsed_attrs["data-main"] != "false" if "data-main" in parsed_attrs else None
    )
    return _Element(
        int(kind), is_content, int(hint), evidence, signature, is_hidden, label
    )


_parse_element_cached = lru_cache(maxsize=8_192)(_parse_element)


class _TreeBuilder:
    """Appends one page's nodes and texts to shared lists. Each node holds its parent, depth and ``Pages`` columns."""

    def __init__(self, nodes: list[tuple], texts: list[tuple[str, bool]]):
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes), _Element(Kind.PAGE))]
        self._open_tags = Counter()
        self._run = []
        self._link_characters = 0
        self._link_depth = 0
        self._is_parted = True
        nodes.append(_Element(Kind.PAGE).node(-1, 0))

    def read(self, html: str) -> None:
        tokens = iter(_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._text(next(tokens))
        for _, slash, tag, attributes, text in zip(*[tokens] * 5):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "body" and _parse_element(tag, attributes).mark:
            root_id = self._open[0][1]
            self._nodes[root_id] = (*self._nodes[root_id][:-1], True)
            self._open[0] = ("", root_id, _Element(Kind.PAGE, mark=True))
        if tag in _IGNORED_TAGS or (
            tag in _INLINE_TAGS and not attributes and not self._open_tags[tag]
        ):
            return
        if tag in ("br", "hr"):
            return self._text(" ")
        element = (
            _parse_element_cached
            if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
            else _parse_element
        )(tag, attributes)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if not element.hidden and not self._open[-1][2].hidden:
            # Inside <pre>, classes such as "comment" come from syntax highlighting.
            if (
                tag in _INLINE_TAGS
                and not self._open_tags[tag]
                and (not element.hint or self._open_tags["pre"])
            ):
                return
            self._end_block(is_break=tag not in _INLINE_TAGS)
            while tag not in _INLINE_TAGS and (
                self._open[-1][0] == "p"
                or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        if tag == "article" and self._open_tags[tag] and not element.hint:
            # Nested <article> elements are the HTML convention for reader comments.
            element = replace(
                element, hint=Hint.COMMENTS, evidence=encode_evidence(Form.NESTED)
            )
        if not attributes.endswith(("'/", '"/', " /")) and attributes != "/":
            self._push(tag, element)

    def _push(self, tag: str, element: _Element) -> None:
        _, parent_id, parent = self._open[-1]
        if parent.hidden or (parent.mark and element.mark is None):
            element = replace(
                element, hidden=element.hidden or parent.hidden, mark=parent.mark
            )
        self._nodes.append(element.node(parent_id, len(self._open)))
        self._open.append((tag, len(self._nodes) - 1, element))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._text(" ")

    def _close(self) -> str:
        if not self._open[-1][2].hidden:
            self._end_block(is_break=self._open[-1][0] not in _INLINE_TAGS)
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _text(self, text: str) -> None:
        if not self._open[-1][2].hidden and (
            self._run or not self._is_parted or not text.isspace()
        ):
            self._run.append(_decode_entities(text) if "&" in text else text)
            if self._link_depth:
                self._link_characters += len(text.strip())

    def _end_block(self, is_break: bool = True) -> None:
        if self._run:
            raw_text = "".join(self._run)
            if text := " ".join(raw_text.split()):
                _, parent_id, parent = self._open[-1]
                char_counts = len(text), min(self._link_characters, len(text))
                self._nodes.append(
                    (
                        parent_id,
                        len(self._open),
                        Kind.TEXT,
                        False,
                        0,
                        0,
                        0,
                        *char_counts,
                        bool(parent.mark),
                    )
                )
                self._texts.append((text, self._is_parted or raw_text[0].isspace()))
            self._run, self._link_characters, self._is_parted = (
                [],
                0,
                not raw_text[-1:].strip(),
            )
        self._is_parted |= is_break


def _decode_entities(text: str) -> str:
    # Python cannot convert a numeric reference with thousands of digits; map it to U+FFFD like any out-of-range one.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))

"""Synthetic labelled pages for training a content extractor when no training data is available.

Pages are built from common layouts and filled with placeholder text, since the model uses only structural
features. Each page has one of three styles: HTML5 sectioning tags, containers with descriptive class
names, or containers without descriptive names. As on real sites, some names are misleading.
"""

from __future__ import annotations

import re
from random import Random

from trendweave.llm.html_hints import (
    AMBIGUOUS_WORDS,
    HINT_WORDS,
    LAYOUT_WORDS,
    QUALIFIERS,
    Hint,
)

_SECTIONING_TAGS = {
    Hint.HEADER: "header",
    Hint.MENU: "nav",
    Hint.FOOTER: "footer",
    Hint.SIDEBAR: "aside",
    Hint.FORM: "form",
}
_BOILERPLATE_WORDS = [
    word for hint in Hint if hint > Hint.CONTENT for word in HINT_WORDS[hint].split()
]
_EVERYDAY, _LAYOUT, _QUALIFIERS = map(
    sorted, (AMBIGUOUS_WORDS, LAYOUT_WORDS, QUALIFIERS)
)
# Multi-column wrappers, which may even be named after one of the columns they contain.
_WRAPPERS = ("layout", "wrap")
_PLAIN_ELEMENT = re.compile(r"\A<(p|div)>([^<]*)</\1>\Z")


def generate_starter_pages(count: int = 1_800, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [
        _PageGenerator(rng, ("semantic", "named", "anonymous")[index % 3]).page()
        for index in range(count)
    ]


def _render_tag(name: str, *content: str, attributes: str = "") -> str:
    return f"<{name}{attributes}>{''.join(content)}</{name}>"


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._paragraph_tag = (
            "div" if self._chance(0.1 if style == "semantic" else 0.25) else "p"
        )
        self._clutter = rng.choice((0.0, 0.3, 0.3, 0.6, 0.6, 1.0, 1.0, 1.0))
        self._unnamed_share = 0.2

    def page(self) -> str:
        if not self._clutter and self._chance(0.4):
            return _label_element(
                _render_tag("body", self._words(1, self._random.choice((3, 30, 300)))),
                "true",
            )
        before_article = self._some(
            {self._notice: 0.4, self._header: 0.7, self._menu: 1.5, self._advert: 0.6}
        )
        after_article = self._some(
            {
                self._comments: 0.7,
                self._promotion: 0.4,
                self._form: 0.3,
                self._advert: 0.3,
            }
        )
        trailing_blocks = self._some({self._footer: 1.5, self._notice: 0.2})
        sidebars = self._some({self._sidebar: 0.7})
        # Inside an article, text in an unnamed container is treated as main content.
        self._unnamed_share = 0.0
        main_column = [
            self._article() if self._style == "anonymous" or self._chance(0.96) else "",
            *after_article,
        ]
        if self._chance(0.35):
            main_column = [
                (
                    _render_tag("main", *main_column)
                    if self._style == "semantic"
                    else self._box(Hint.CONTENT, *main_column)
                )
            ]
        columns = ["".join(main_column), *sidebars]
        self._random.shuffle(columns)
        if self._style == "anonymous" and self._chance(0.25):
            rows = [
                *([block] for block in before_article),
                columns,
                *([block] for block in trailing_blocks),
            ]
            return _render_tag(
                "table",
                *(
                    _render_tag(
                        "tr", *(_render_tag("td", self._bare(cell)) for cell in row)
                    )
                    for row in rows
                ),
            )
        wrapper = _render_tag(
            "div", *columns, attributes=self._misleading("layout", 0.5)
        )
        body = "".join(
            [
                *before_article,
                *([wrapper] if self._chance(0.35) else columns),
                *trailing_blocks,
            ]
        )
        if self._chance(0.04):
            return _render_tag("form", body)
        return (
            _render_tag("div", body, attributes=self._misleading("wrap", 0.3))
            if self._chance(0.25)
            else body
        )

    def _article(self) -> str:
        title = (
            _render_tag("h1" if self._chance(0.8) else "h2", self._words(1, 12))
            if self._chance(0.8)
            else ""
        )
        blocks = [
            self._block()
            for _ in range(self._random.choice((0, 0, 0, 1, 1, 2, 3, 5, 8, 20)))
        ]
        blocks.insert(self._random.randint(0, len(blocks)), self._paragraph())
        inline_boilerplate, trailing_blocks = self._some({self._promotion: 0.2}), []
        if self._style != "anonymous":
            blocks = blocks if self._chance(0.85) else blocks[1:]
            inline_boilerplate += self._some(
                {
                    self._advert: 0.4,
                    self._banner: 0.2,
                    self._form: 0.1,
                    self._sidebar: 0.1,
                }
            )
            trailing_blocks = self._some(
                {
                    self._footer: 0.15,
                    self._comments: 0.2,
                    self._notice: 0.1,
                    self._menu: 0.1,
                }
            )
        for element in inline_boilerplate:
            blocks.insert(
                self._random.randint(0, len(blocks)), _label_element(element, "false")
            )
        is_unwrapped = self._chance(0.12)
        if not is_unwrapped and self._chance(0.35):
            groups = [
                "".join(blocks[start : start + 3]) for start in range(0, len(blocks), 3)
            ]
            blocks = [
                self._section(group) if self._chance(0.7) else group for group in groups
            ]
        if is_unwrapped:
            return "".join(_label_element(part, "true") for part in [title, *blocks])
        body = (
            self._body(blocks)
            if self._chance(0.4)
            else "".join(map(self._bare, blocks))
        )
        if self._style == "semantic" and self._chance(0.15):
            trailing_blocks.append(self._nested_comments())
        body += "".join(_label_element(block, "false") for block in trailing_blocks)
        if self._style != "anonymous" and self._chance(0.15):
            return self._split(title, body)
        if self._chance(0.12):
            return _label_element(title, "true") + self._content(body)
        return self._content(
            self._opening(title) if title and self._chance(0.3) else title, body
        )

    def _body(self, blocks: list[str]) -> str:
        """Wrap the article body in its own container, which may have misleading classes meant for scripts or CSS."""
        if attributes := self._misleading(
            self._random.choice(("lorem", self._name(Hint.CONTENT))), 0.4
        ):
            return _render_tag("div", self._paragraph(), *blocks, attributes=attributes)
        return self._box(Hint.CONTENT, *blocks)

    def _content(self, *parts: str) -> str:
        if self._style == "semantic":
            tag = "article" if self._chance(0.85) or "<article" in parts[-1] else "main"
            return _label_element(
                _render_tag(tag, *parts, attributes=self._misleading("post", 0.3)),
                "true",
            )
        if attributes := self._misleading("post", 0.2):
            return _label_element(
                _render_tag("div", *parts, attributes=attributes), "true"
            )
        return _label_element(self._box(Hint.CONTENT, *parts), "true")

    def _split(self, title: str, body: str) -> str:
        """Render an article as two containers with the same class, separated by an advert or a form."""
        class_attribute = (
            f' class="{self._random.choice(("lorem", self._name(Hint.CONTENT)))}"'
        )
        outer_title, inner_title = (title, "") if self._chance(0.4) else ("", title)
        continuation = "".join(self._several(self._paragraph)[1:])
        first, second = (
            _label_element(_render_tag("div", part, attributes=class_attribute), "true")
            for part in (inner_title + body, continuation)
        )
        return (
            _label_element(outer_title, "true")
            + first
            + self._random.choice((self._advert, self._form))()
            + second
        )

    def _opening(self, title: str) -> str:
        """Wrap the title in its own container, often with an introductory summary."""
        summary = self._blurb(5, 40) if self._chance(0.6) else ""
        if self._style == "named":
            return _render_tag(
                "div",
                title,
                summary,
                attributes=f' class="{self._random.choice(("", "post-"))}header"',
            )
        return _render_tag(
            "header" if self._style == "semantic" else "div", title, summary
        )

    def _section(self, content: str) -> str:
        """Render a section, often with a heading slug as its id. Such slugs can contain any word."""
        if self._style == "anonymous" or self._chance(0.4):
            return _render_tag("section", content)
        words = [
            self._random.choice(_EVERYDAY),
            *["lorem"] * self._random.choice((0, 1, 1, 1, 2)),
        ]
        slug = "-".join(self._random.sample(words, len(words)))
        tag = self._random.choice(("section", "section", "div"))
        heading = self._heading() * self._chance(0.8)
        return _render_tag(
            tag, heading, self._paragraph(), content, attributes=f' id="{slug}"'
        )

    def _misleading(self, class_name: str, probability: float) -> str:
        """Randomly return a class attribute that uses boilerplate keywords for a container's topic or context."""
        if self._style == "anonymous" or not self._chance(probability):
            return ""
        templates = [
            *[f"{self._random.choice(_QUALIFIERS)}-{{}}"] * 2,
            "{}-lorem",
            "lorem-{}",
        ]
        if class_name in _WRAPPERS:
            templates.append(f"{{}}-{self._random.choice(_LAYOUT)}")
        words = self._random.choices(
            (*_BOILERPLATE_WORDS, *["sidebar", "comments"] * 20),
            k=self._random.randint(1, 2),
        )
        return f' class="{class_name} {" ".join(self._random.choice(templates).format(word) for word in words)}"'

    def _bare(self, element: str) -> str:
        """Randomly replace a plain ``<p>`` or ``<div>`` with its text and a line break."""
        return _PLAIN_ELEMENT.sub(r"\2<br>", element) if self._chance(0.2) else element

    def _block(self) -> str:
        factory_weights = {
            self._paragraph: 14,
            lambda: _render_tag(self._paragraph_tag, self._words(1, 6)): 3,
            lambda: _render_tag(
                self._random.choice(("h2", "h3")), self._words(1, 8)
            ): 2,
            lambda: _render_tag(
                "ul", *self._several(lambda: _render_tag("li", self._words(1, 20)))
            ): 1.5,
            lambda: _render_tag(
                "blockquote",
                self._paragraph() if self._chance(0.5) else self._words(5, 40),
            ): 1,
            lambda: _render_tag(
                "figure", _render_tag("figcaption", self._words(3, 15))
            ): 0.5,
            lambda: _render_tag("table", *self._several(self._table_row)): 0.7,
            lambda: _render_tag("div", *self._several(self._paragraph)[1:]): 0.7,
        }
        return self._random.choices(list(factory_weights), factory_weights.values())[
            0
        ]()

    def _paragraph(self) -> str:
        inline_element = self._link(1, 5) if self._chance(0.25) else ""
        if self._style != "anonymous" and self._chance(0.05):
            advert = _render_tag(
                "span",
                self._words(2, 12),
                attributes=f' class="{self._name(Hint.ADVERT)}"',
            )
            inline_element = _label_element(advert, "false")
            if self._chance(0.3):
                return _render_tag(self._paragraph_tag, inline_element)
        elif self._style != "anonymous" and self._chance(0.05):
            inline_element = _render_tag(
                "span",
                self._words(1, 6),
                attributes=f' class="{self._random.choice(_EVERYDAY)}"',
            )
        max_words = self._random.choice((10, 60, 60, 200))
        return _render_tag(
            self._paragraph_tag,
            self._words(1, 20),
            inline_element,
            self._words(0, max_words),
        )

    def _table_row(self) -> str:
        return _render_tag(
            "tr",
            _render_tag("td", self._words(1, 3)),
            _render_tag("td", self._words(1, 8)),
        )

    def _header(self) -> str:
        site_name = _render_tag(
            self._random.choice(("h1", "div")),
            self._random.choice((self._link, self._words))(1, 3),
        )
        return self._box(
            Hint.HEADER,
            site_name,
            *self._some(
                {self._menu: 0.4, lambda: _render_tag("p", self._words(3, 15)): 0.4}
            ),
        )

    def _menu(self) -> str:
        return self._box(Hint.MENU, self._links(1, 2))

    def _advert(self) -> str:
        return self._box(
            Hint.ADVERT,
            self._blurb(2, 35),
            self._link(1, 6) if self._chance(0.4) else "",
        )

    def _banner(self) -> str:
        return self._box(Hint.HEADER, self._blurb(2, 35))

    def _notice(self) -> str:
        actions = self._some(
            {
                lambda: _render_tag("button", self._words(1, 2)): 0.5,
                lambda: self._link(1, 3): 0.4,
            }
        )
        return self._box(Hint.NOTICE, self._blurb(8, 60), *actions)

    def _form(self) -> str:
        fields = _render_tag(
            "form",
            _render_tag("label", self._words(1, 5)),
            "<input>",
            _render_tag("button", self._words(1, 2)),
        )
        return self._box(Hint.FORM, self._blurb(3, 25), fields)

    def _promotion(self) -> str:
        def render_teaser() -> str:
            tag = "article" if self._style == "semantic" else "div"
            return _render_tag(
                tag, _render_tag("h3", self._link(3, 9)), self._blurb(8, 30)
            )

        items = (
            self._several(render_teaser) if self._chance(0.3) else [self._links(1, 9)]
        )
        return self._box(Hint.PROMOTION, *self._some({self._heading: 0.6}), *items)

    def _sidebar(self) -> str:
        widgets = self._some(
            {self._heading: 0.7, lambda: self._blurb(10, 70): 0.6, self._advert: 0.2}
        )
        return self._box(
            Hint.SIDEBAR, *widgets, self._links(1, 7) if self._chance(0.8) else ""
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._style == "semantic" else "div")
        )
        render_author = self._random.choice((self._link, self._words, lambda *_: ""))
        comments = self._several(
            lambda: _render_tag(
                tag,
                _render_tag("div", render_author(1, 4)),
                _render_tag("p", self._words(4, 90)),
            )
        )
        return self._box(
            Hint.COMMENTS,
            *self._some({self._heading: 0.7}),
            *comments,
            *self._some({self._form: 0.3}),
        )

    def _nested_comments(self) -> str:
        comments = self._several(
            lambda: _label_element(
                _render_tag("article", self._blurb(1, 3), self._blurb(4, 90)), "false"
            )
        )[1:]
        return (
            _render_tag("section", *self._some({self._heading: 1.5}), *comments)
            if self._chance(0.5)
            else "".join(comments)
        )

    def _footer(self) -> str:
        return self._box(
            Hint.FOOTER,
            self._blurb(3, 50),
            *self._some({lambda: self._links(1, 3): 0.5}),
        )

    def _box(self, hint: Hint, *content: str) -> str:
        """Wrap content in a container for ``hint``. Some are left unnamed, even on pages with descriptive names."""
        if self._style == "semantic" and hint in _SECTIONING_TAGS:
            return _render_tag(_SECTIONING_TAGS[hint], *content)
        if self._style == "anonymous" or self._chance(self._unnamed_share):
            return _render_tag("div", *content)
        tag = "section" if self._style == "semantic" and self._chance(0.3) else "div"
        return _render_tag(
            tag,
            *content,
            attributes=f' {"id" if self._chance(0.25) else "class"}="{self._name(hint)}"',
        )

    def _name(self, hint: Hint) -> str:
        words = HINT_WORDS[hint].split()
        word = words[0] if self._chance(0.4) else self._random.choice(words)
        return self._random.choice(
            (word, word, f"{word}-{self._random.choice(_LAYOUT)}", f"lorem-{word}")
        )

    def _heading(self) -> str:
        return _render_tag("h3", self._words(1, 3))

    def _blurb(self, min_words: int, max_words: int) -> str:
        return (
            _render_tag("p", self._words(min_words, max_words))
            if self._chance(0.5)
            else self._words(min_words, max_words)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = self._several(lambda: self._link(min_words, max_words))
        return (
            _render_tag("ul", *(_render_tag("li", link) for link in links))
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return _render_tag(
            "a", self._words(min_words, max_words), attributes=' href="/"'
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "lorem " * self._random.randint(min_words, max_words)

    def _several(self, factory) -> list[str]:
        return [factory() for _ in range(self._random.randint(2, 5))]

    def _some(self, factory_rates: dict) -> list[str]:
        return [
            factory()
            for factory, rate in factory_rates.items()
            if self._chance(rate * self._clutter)
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _label_element(element: str, label: str) -> str:
    """Add a ``data-main`` label to the element unless it already has one."""
    return (
        element
        if "data-main" in element.partition(">")[0]
        else element.replace(">", f' data-main="{label}">', 1)
    )

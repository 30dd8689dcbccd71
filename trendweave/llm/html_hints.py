"""Hints about an element's purpose from its tag, role, classes and id, with the strength of the evidence.

This module does not classify elements. ``with-sidebar``, ``side-effects`` and ``sidebar`` all hint at a
sidebar with different kinds of evidence, and the extractor learns how reliable each kind is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from enum import IntEnum

Hint = IntEnum(
    "Hint",
    "NONE CONTENT HEADER MENU FOOTER SIDEBAR NOTICE ADVERT FORM COMMENTS PROMOTION",
    start=0,
)
Hint.__doc__ = "What a word suggests. All after ``CONTENT`` are furniture."
Form = IntEnum("Form", "NONE QUALIFIED PART WHOLE TAG NESTED", start=0)
Form.__doc__ = "Where it stands: after a qualifier, in a longer name, as the name, as tag or role; or a nested article."

# Keywords that sites use in tags, classes, ids and roles. When evidence is tied, later entries take precedence.
HINT_WORDS = {
    Hint.CONTENT: "article articlebody content entry main post prose story",
    Hint.HEADER: "header masthead logo topbar brand branding banner",
    Hint.MENU: "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip",
    Hint.FOOTER: "footer foot contentinfo copyright colophon legal imprint",
    Hint.SIDEBAR: "aside sidebar side complementary widget widgets rail",
    Hint.NOTICE: "cookie cookies consent gdpr notice notification alert alertdialog dialog modal overlay popup paywall",
    Hint.ADVERT: "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted",
    Hint.FORM: "form button label fieldset search login signin signup subscribe subscription newsletter",
    Hint.COMMENTS: "comment comments commentlist reply replies respond responses discussion disqus feedback",
    Hint.PROMOTION: "related recommended recommendations popular trending teaser teasers share sharing social tags",
}
# Hint words that may also appear in an article's own topic or headings.
AMBIGUOUS_WORDS = frozenset(
    "advertising alert brand branding complementary consent copyright discussion feedback foot form label legal notice"
    " popular rail recommendations recommended related respond responses search share sharing side skip social"
    " subscription trending".split()
)
# Words that only describe a container's position or shape, so they do not weaken a hint in the same name.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons col column container icons inner item items left links list page panel posts"
    " primary right secondary section site slot top unit wrap wrapper".split()
)
# Name prefixes that indicate a state or a topic.
QUALIFIERS = frozenset(
    "category has is no show status tag topic type with without".split()
)

NUM_EVIDENCE_KINDS = 4 * len(Form)

_WORD_TO_HINT = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Hint words that are distinctive enough to match as substrings of compound words.
_WORD_IN_COMPOUND = re.compile(
    r"advert|breadcrumb|comment(?!ar)|cookie|footer|menu|newsletter|sidebar|sponsor|nav\b"
)


def encode_evidence(
    form: Form, is_unambiguous: bool = True, in_id: bool = False
) -> int:
    """Encode evidence as an integer below ``NUM_EVIDENCE_KINDS``; 0 means no evidence."""
    return 4 * form + 2 * is_unambiguous + (not in_id)


def extract_hints(tag: str, attributes: Mapping[str, str]) -> tuple[bool, int, int]:
    """Return whether the element has a content hint, its strongest boilerplate evidence, and the corresponding hint."""
    names = [
        (name, key)
        for key in ("role", "class", "id", "itemprop")
        for name in attributes.get(key, "").split()
    ]
    matches = [
        match for name in [(tag, "role"), *names] for match in _iter_hints(*name)
    ]
    best_boilerplate = max(
        ((evidence, hint) for evidence, hint in matches if hint > Hint.CONTENT),
        default=(0, Hint.NONE),
    )
    return any(hint == Hint.CONTENT for _, hint in matches), *best_boilerplate


def _iter_hints(name: str, attribute: str) -> Iterator[tuple[int, Hint]]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    is_full_match = all(word in _WORD_TO_HINT or word in LAYOUT_WORDS for word in words)
    if is_full_match:
        form = Form.TAG if attribute == "role" else Form.WHOLE
    else:
        form = Form.QUALIFIED if words[0] in QUALIFIERS else Form.PART
    for word in words:
        for hint_word in (
            [word] if word in _WORD_TO_HINT else _WORD_IN_COMPOUND.findall(word)
        ):
            is_unambiguous = form == Form.TAG or hint_word not in AMBIGUOUS_WORDS
            yield encode_evidence(
                form, is_unambiguous, attribute == "id"
            ), _WORD_TO_HINT[hint_word]

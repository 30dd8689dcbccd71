from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import unseen_layouts
from tests.llm.making import create_test_df
from trendweave.llm.html_extraction import Extractor
from trendweave.llm.html_tree import Kind, parse
from trendweave.llm.starter_pages import generate_starter_pages
from trendweave.llm.tree_crf import Forest, TreeCRF

FIRST = "The river rose through the night and by morning the lower town was cut off."
SECOND = "Nobody was hurt."
BODY = f"<p>{FIRST}<p>{FIRST}<p>{SECOND}</p>"
STORY = f"<h1>Flood</h1>{BODY}"
TEXT = f"Flood {FIRST} {FIRST} {SECOND}"
LINKS = "<ul>" + "<li><a href=/x>Section</a>" * 5 + "</ul>"
# A synthetic reader comment, longer than the article.
COMMENT = (
    "<div><b>reader1</b><p>"
    + "I remember the flood of my childhood very well. " * 9
    + "</p></div>"
)

LAYOUTS = {
    "sectioning tags": f"""<header><h1>The Daily</h1></header><nav>{LINKS}</nav><main><article>{STORY}
        <div class="adSlot">Buy boots now.</div></article><section id="comments">{COMMENT * 200}</section></main>
        <aside><p>{FIRST}</aside><form><label>Mail</label><input><button>Go</button></form><footer>Imprint</footer>""",
    "class names": f"""<form id="page"><div class="wrap has-sidebar"><div class="cookie-bar">We use cookies.</div>
        <div class="entry-content">{STORY}</div><div class="comments">{COMMENT}</div></div></form>""",
    "compound names": f"""<article>{STORY.replace("<h1", "<h1 id=related-floods")}<div class=banner>Buy boots now.</div>
        <div class=usercomments>{COMMENT}</div></article>""",
    "no names": f"<div>{LINKS}</div><div>Buy boots now.</div><div>{STORY}</div><div>{LINKS}</div><div>Imprint</div>",
    "no wrapper": f"<title>Tab</title><nav>{LINKS}</nav>{STORY}<footer>Imprint",
    "topics as classes": f"""<nav>{LINKS}</nav><main><article class="post category-social tag-search">
        <h2>Flood</h2>{BODY}</article></main>""",
    "a wrapper named after its neighbour": f"""<div class="layout with-sidebar"><article><h2>Flood</h2>{BODY}</article>
        <aside>{LINKS}</aside></div>""",
    "a state as a class": f'<h1>Flood</h1><article class="post has-comments">{BODY}</article><footer>Imprint',
    **{
        f"a section called {slug}": f"""<article><h1>Flood</h1><p>{FIRST}</p><section id="{slug}"><p>{FIRST}</section>
            <p>{SECOND}</article>"""
        for slug in ("side-effects", "legal-background")
    },
    "a standfirst": f"<article><header><h1>Flood</h1><p>{FIRST}</p></header><p>{FIRST}<p>{SECOND}</article>",
    "two boxes around an advert": f"""<nav>{LINKS}</nav><div class="text"><h1>Flood</h1><p>{FIRST}</div>
        <div class="ad">Buy boots now.</div><div class="text"><p>{FIRST}<p>{SECOND}</div><footer>Imprint""",
    "comments as nested articles": f"""<article>{STORY}<section><h2>Two replies</h2>
        <article>{COMMENT}</article><article><p>So do I.</article></section></article>""",
    "an advert within a paragraph": f"""<article>{STORY}<p><span class="advert">Buy <span>boots</span> now.</span></p>
        </article>""",
    "a body with a state in its name": f"""<div class="one-sidebar sidebar-second"><div class=region-content>
        <h1>Flood</h1><div class="node node--promoted">{BODY}</div></div><div class=region-sidebar-second><h2>About</h2>
        <p>We report from the valley.</div></div>""",
    "an advert straight below the title": f"""<article><h1>Flood</h1><div class="leaderboard-advert">
        <p>Buy boots now, while the winter sale lasts, in all of our shops.</div>{BODY}</article>""",
    "a styled part of a word": f"""<article>{STORY.replace("Nobody", 'N<b class="brand">obod</b>y')}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert Extractor.starter().extract([LAYOUTS[layout]]) == [TEXT]


@pytest.mark.parametrize("name", ["comments", "comment-list"])
def test_excludes_comments_when_article_body_is_missing(name):
    page = f"<nav>{LINKS}</nav><article><h1>Flood</h1></article><div class={name}>{COMMENT * 3}</div>"
    assert Extractor.starter().extract([page]) == ["Flood"]


def test_batch_extraction_matches_single_page_extraction():
    pages = [
        *unseen_layouts.PAGES.values(),
        "<h1>Flood</h1>",
        f"<div class=node--promoted>{BODY}</div>",
    ]
    assert Extractor.starter().extract(pages) == [
        Extractor.starter().extract([page])[0] for page in pages
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&amp;b&#33;\n\t&lt;p&gt;&nbsp;&amp;lt; </p>", ["a&b! <p> &lt;"]),
        ("<p>un<b>bro<a href=x>k</a></b>en<br>line<p>next", ["unbroken line", "next"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<svg><path/></svg>c<i style='display:none'>x</i>",
            ["abc"],
        ),
        (
            "</div><TABLE><tr><td>a<td>b<tr><td>c</table>d<!-- cut off",
            ["a", "b", "c", "d"],
        ),
        (f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert parse([markup]).texts == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ p li td a svg div h1 body = " / hidden &# x <!-- \0'.split() + [" "]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert len(Extractor.starter().extract(["".join(fragments), ""])) == 2


def test_classifies_blocks_accurately_on_held_out_pages():
    pages = parse(generate_starter_pages(300, seed=99))
    marginals = Extractor.starter().marginals(pages)
    assert ((marginals > 0.5) == pages.marks)[pages.kinds == Kind.TEXT].mean() > 0.95


def test_extracts_exact_text_from_most_unseen_layouts():
    actual = Extractor.starter().extract(list(unseen_layouts.PAGES.values()))
    assert actual.count(unseen_layouts.MAIN_TEXT) >= 0.9 * len(actual)


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1])
    crf = TreeCRF(rng.normal(size=7), rng.normal(size=(7, 2, 2)))
    nodes = np.arange(7)
    states = np.array(list(product((0, 1), repeat=7)))
    weights = np.exp(
        states @ crf.unary
        + (crf.pairwise[nodes, states[:, parents], states] * (parents >= 0)).sum(1)
    )
    marginals, _ = crf.marginals(
        Forest(parents, np.array([0, 1, 2, 2, 1, 2, 0])), nodes[None], nodes
    )
    assert marginals == pytest.approx(weights @ states / weights.sum())


def test_fitting_on_custom_labelled_pages_changes_extracted_text(spark):
    page = f'<article data-main="true">{STORY}</article><aside data-main="true"><p>Fact box</p></aside>'
    extractor = Extractor.fit(
        create_test_df(spark, [(page,)] * 900 + [(None,), (STORY,)], "html string"),
        sample_size=900,
    )
    assert Extractor.starter().extract([page]) == [TEXT] and extractor.extract(
        [page]
    ) == [f"{TEXT} Fact box"]


def test_main_text_handles_edge_case_pages_and_empty_input(spark):
    long_page = "<article>" + "<div>" * 3_000 + f"<p>{FIRST}" * 60_000
    pages = [None, "", f"<nav>{LINKS}</nav>", STORY, STORY, long_page]
    text_col = Extractor.starter().main_text("html")
    actual = [
        row[0]
        for row in create_test_df(spark, [(page,) for page in pages], "html string")
        .select(text_col)
        .collect()
    ]
    assert (
        actual[:5] == ["", "", "", TEXT, TEXT]
        and len(actual[5]) == (len(FIRST) + 1) * 60_000 - 1
    )
    assert create_test_df(spark, [], "html string").select(text_col).collect() == []

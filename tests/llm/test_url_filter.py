import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_tuples
from tests.llm.making import (
    create_test_df,
    get_physical_plan,
    reference_connected_components,
)
from trendweave.llm.url_filter import extract_aliases, classify_urls, build_rule_table
from trendweave.llm.urls import extract_alias_links, resolve_url

PAGES = "page_id long, url string, html string"
ALIASES = "url string, target string"


def test_longest_matching_rule_takes_precedence_and_ties_resolve_to_allow(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://Blog.EXAMPLE.com/en/1?q=/#f": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.org/en/": ("example.com", "", None, "allow"),
        "http://É.tie.org/\n": ("É.tie.org", "/\n", "tie.org/", "allow"),
        f"x://{'a.' * 5_000}example.com/en/": (
            f"{'a.' * 5_000}example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = build_rule_table(
        spark,
        ["com/", "www.example.com/en/", "tie.org/"],
        ["example.com/en/", "tie.org/", None],
    )
    pages_df = create_test_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)] * 2, PAGES
    )
    classified_df = classify_urls(pages_df, rules_df, extract_aliases(pages_df))
    assert collect_sorted_tuples(classified_df) == [
        (page_id, *case, None)
        for page_id, case in enumerate(cases.values())
        for _ in range(2)
    ]
    assert not any(
        slow_operator in get_physical_plan(classified_df)
        for slow_operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    canonical_link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://short.org/0", None),
        (2, "https://mirror.org/a?utm_source=x#top", canonical_link("//short.org/7")),
        (3, "http://mirror.org/b", '<meta http-equiv="refresh" content="0; url=a">'),
        (4, "http://trusted.org/", canonical_link("http://bad.org/")),
        (5, "http://behind.org/", canonical_link("http://trusted.org")),
        (6, "http://mirror.org/a?page=2", canonical_link("/loop")),
        (7, "http://mirror.org/loop", canonical_link("/a?page=2")),
        (8, None, canonical_link("http://bad.org/")),
        (9, None, ""),
    ]
    pages += [
        (100 + n, f"http://farm.org/{n}", canonical_link("http://bad.org/"))
        for n in range(300)
    ]
    redirect_chain = [f"http://short.org/{n}" for n in range(12)] + ["http://bad.org/"]
    redirects_df = create_test_df(
        spark,
        [*zip(redirect_chain, redirect_chain[1:]), (None, redirect_chain[0])],
        ALIASES,
    ).select("url", "target")
    pages_df = create_test_df(spark, pages, PAGES)
    rules_df = build_rule_table(spark, allow=["trusted.org/"], block=["bad.org/"])
    classified_rows = classify_urls(
        pages_df, rules_df, extract_aliases(pages_df).union(redirects_df)
    ).collect()
    blocked_aliases = {
        row.page_id: row.blocked_alias
        for row in classified_rows
        if row.verdict == "block"
    }
    assert len(classified_rows) == len(pages) and blocked_aliases == dict.fromkeys(
        [1, 2, 3, 5, *range(100, 400)], "http://bad.org/"
    )


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path(num_labels):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 3))
        )

    rules = {
        generate_host_and_path(rng.randint(2, 3)): rng.choice(["allow", "block"])
        for _ in range(25)
    }
    urls = sorted({generate_host_and_path(rng.randint(1, 5)) for _ in range(500)})
    edges = [rng.sample(urls, 2) for _ in range(150)]

    def get_direct_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        return min(
            ((-len("".join(rule)), rules[rule]) for rule in matching_rules),
            default=(0, None),
        )[1]

    roots = reference_connected_components(urls, edges)
    url_strings = {url: "http://" + "".join(url) for url in urls}
    blocked_roots = {roots[url] for url in urls if get_direct_verdict(*url) == "block"}
    rules_df = create_test_df(
        spark,
        [("".join(rule), verdict) for rule, verdict in rules.items()],
        "rule string, verdict string",
    )
    pages_df = create_test_df(
        spark,
        [(page_id, url_strings[url], None) for page_id, url in enumerate(urls)],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df,
        rules_df,
        create_test_df(
            spark, [(url_strings[a], url_strings[b]) for a, b in edges], ALIASES
        ),
    )
    expected = [
        get_direct_verdict(*url)
        or ("block" if roots[url] in blocked_roots else "allow")
        for url in urls
    ]
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == list(
        enumerate(expected)
    )


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "ftp://z/y",
    ]
    cases = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a/") for link in links
    ]
    resolved_df = create_test_df(spark, cases, ALIASES).select(
        "url", "target", resolve_url(F.col("url"), F.col("target"))
    )
    assert collect_sorted_tuples(resolved_df) == sorted(
        (base, link, urljoin(base, link)) for base, link in cases
    )


def test_extract_alias_links_handles_markup_variants(spark):
    html = """<LINK HREF='/one?a=1&amp;b=2' REL=Canonical><link rel="stylesheet" href="canonical.css">
        <!-- <link rel=canonical href=/comment> --><script>"<link rel=canonical href=/script>"</script>
        <link rel="canonical"><meta http-equiv=refresh content=30>"""
    html += (
        "<p>text" * 100_000 + """<meta content="5;URL='/two'" http-equiv="Refresh" />"""
    )
    links = (
        create_test_df(spark, [(html,)], "html string")
        .select(extract_alias_links(F.col("html")))
        .first()[0]
    )
    assert links == ["/one?a=1&b=2", "/two"]


def test_empty_tables(spark):
    pages_df = create_test_df(spark, [], PAGES)
    assert (
        classify_urls(
            pages_df, build_rule_table(spark), extract_aliases(pages_df)
        ).collect()
        == []
    )

"""Rule-based URL filtering that propagates blocks to a URL's aliases. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm.urls import (
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_url,
    normalize_url,
)
from trendweave.operators.components import find_connected_components
from trendweave.operators.relational import join_summary, one_row
from trendweave.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of rules from two short lists, each rule written as host and path: ``example.com/en/``."""
    rules = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    rule_array = F.array(
        *(F.struct(F.lit(rule), F.lit(verdict)) for rule, verdict in rules)
    )
    return one_row(
        spark, F.inline(rule_array.cast("array<struct<rule: string, verdict: string>>"))
    )


def extract_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh. Null HTML yields no rows."""
    links = pages.select(
        F.col(url_column).alias("url"),
        F.explode(extract_alias_links(F.col(html_column))).alias("link"),
    )
    return links.select("url", resolve_url(F.col("url"), F.col("link")).alias("target"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page by its matching rule. Unmatched pages are allowed unless an alias is blocked.

    A rule matches its host and all subdomains, by path prefix. The longest rule takes precedence, and
    ties resolve to allow. Aliases are URLs connected by any chain of redirects and canonical links, in
    either direction and whether or not they were crawled. An explicit allow always applies to the
    matching URL, but does not propagate to its aliases.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict`` and ``blocked_alias``, the lexicographically first blocked alias of an unmatched page.
    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Duplicate
    rows are preserved, and rules and aliases containing nulls are ignored. Any input may be empty.

    Args:
        rules: A table of any size with ``rule`` and ``verdict`` columns; see ``build_rule_table``.
        aliases: ``url`` and ``target`` pairs from crawler redirects, ``extract_aliases``, or their union.
    """
    page_urls = pages.select(
        F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url")
    )
    aliases = checkpoint(aliases.select("url", "target"))
    alias_urls = aliases.select(F.explode(F.array("url", "target")).alias("url"))
    rule_matches = checkpoint(
        _match_rules(page_urls.select("url").union(alias_urls), rules)
    )
    edges = aliases.select(
        *(normalize_url(F.col(column)).alias(column) for column in aliases.columns)
    ).dropna()
    components = find_connected_components(edges)

    blocked_urls = _with_alias_group(
        rule_matches.filter(F.col("ruled") == BLOCK), components
    )
    blocked_groups = blocked_urls.groupBy("family").agg(
        F.min("url").alias("blocked_alias")
    )
    annotated_pages = join_summary(
        _with_alias_group(page_urls, components), blocked_groups, ["family"], "left"
    )
    alias_verdict = F.when(F.col("blocked_alias").isNotNull(), BLOCK).otherwise(ALLOW)
    return join_summary(annotated_pages, rule_matches, ["url"], "left").select(
        F.col("id").alias(id_column),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("ruled", alias_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Equi-join on host suffix and return each matched ``url`` with its best ``rule`` and verdict (``ruled``)."""
    rule_url = F.concat(F.lit("://"), "rule")
    parsed_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        extract_host(rule_url).alias("suffix"),
        extract_path(rule_url).alias("prefix"),
        "rule",
        "verdict",
    )
    url_parts = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    # Skip suffixes with more domain labels than any rule has, since they cannot match.
    max_labels = (
        parsed_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    num_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    suffixes = url_parts.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), num_labels))
    ).withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    return (
        suffixes.join(parsed_rules.filter(F.col("suffix") != ""), "suffix")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(precedence).alias("winner"))
        .select("url", "winner.rule", F.col("winner.verdict").alias("ruled"))
    )


def _with_alias_group(urls: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``family`` column holding the group key shared by a URL and all its aliases."""
    joined = join_summary(
        urls.withColumn("node", normalize_url(F.col("url"))),
        components,
        ["node"],
        "left",
    )
    return joined.withColumn("family", F.coalesce("root", "node")).drop("root", "node")

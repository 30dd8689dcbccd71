"""Column expressions for parsing URLs, resolving links and extracting the aliases that a page declares."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
# Match entire comments and scripts with an empty capture group, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(_extract_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_part(url, 2)


def _extract_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize a URL, dropping its scheme, fragment and tracking parameters. Return null if it has no host."""
    params = F.filter(
        F.split(_extract_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(params, "&"), F.lit(""))
    location = F.concat(
        extract_host(url),
        F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
    )
    return F.when(_extract_part(url, 1) != "", F.concat_ws("?", location, query))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to get an absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    link_path = F.regexp_extract(link, r"^[^?#]*", 0)
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(extract_path(base), r"(?s)^.*/", 0), F.lit("")),
        F.lit("/"),
    )
    path = (
        F.when(link_path == "", extract_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(F.concat(base_dir, link_path))
    )
    link_suffix = F.substr(link, F.length(link_path) + 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("#"), base)
        .otherwise(
            F.concat(
                scheme,
                F.lit("://"),
                extract_host(base),
                _remove_dot_segments(path),
                link_suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def extract_alias_links(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = _extract_attribute(tag, "http-equiv").rlike(r"(?i)^refresh$")
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    return F.filter(F.transform(tags, extract_target), lambda link: link != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")

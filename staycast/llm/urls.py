"""Column expressions for parsing URLs, resolving links and extracting aliases from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)="

# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and the path, or an empty string if absent."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.

    Returns null for a URL without a host.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = F.concat(
        host,
        F.regexp_replace(extract_path(url), r"/\z", ""),
        F.lit("?"),
        F.array_join(parameters, "&"),
    )
    return F.when(extract_host(url) != "", normalized)


def resolve(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` and return the absolute URL."""
    scheme = F.regexp_extract(base_url, r"^([^:]*:)//", 1)
    origin = F.concat(scheme, F.lit("//"), extract_host(base_url))
    path, query_and_fragment = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(
        link, r"(?s)[?#].*", 0
    )
    base_dir = F.when(link.startswith("/"), "").otherwise(
        F.regexp_extract(extract_path(base_url), r"(?s)^.*/", 0)
    )
    segments = F.aggregate(
        F.split(F.regexp_replace(F.concat(base_dir, path), "^/", ""), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: (
            F.when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        ),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("#"), base_url)
        .when(link.startswith("?"), F.concat(origin, extract_path(base_url), link))
        .otherwise(
            F.concat(
                origin, F.lit("/"), F.array_join(segments, "/"), query_and_fragment
            )
        )
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
        )
        return F.btrim(value, F.lit("\"' \t\r\n"))

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_url_pattern = r"""(?is)^[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?(.*)"""
        link = F.when(is_canonical, extract_attribute(tag, "href"))
        link = link.when(
            is_refresh,
            F.regexp_extract(extract_attribute(tag, "content"), refresh_url_pattern, 1),
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN), 1), "")
    return F.filter(F.transform(tags, extract_target), lambda link: link != "")

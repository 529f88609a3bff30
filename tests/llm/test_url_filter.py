import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from staycast.llm.reports import URL_RULES, url_verdicts
from staycast.llm.url_filter import RULE_SCHEMA, apply_url_rules
from staycast.llm.urls import extract_alias_links, resolve
from tests.llm.support import (
    collect_column,
    collect_sorted,
    lower_ascii,
    with_clashing_columns,
)
from tests.support import read_table_rows


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    return apply_url_rules(
        with_clashing_columns(
            spark.createDataFrame(pages, "page_id long, url string, html string")
        ),
        spark.createDataFrame(list(rules), RULE_SCHEMA),
        spark.createDataFrame(list(redirects), "url string, target string"),
    )


def by_rules(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def collect_summary(df):
    return [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in collect_sorted(df)
    ]


def test_sample_verdicts_match_rules(spark, sample_dir):
    pages = sorted(
        read_table_rows(sample_dir, "pages"), key=lambda page: page["page_id"]
    )
    assert collect_summary(url_verdicts(spark, sample_dir)) == [
        by_rules(page["url"]) for page in pages
    ]


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "http://example.org",
        "http://A.Example.ORG/es/É?x#y",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/en/12",
        "http://example.org/EN/1",
        "http://É.com/de/\n",
    ]
    urls += [
        "http://a.com:80/de/x",
        "http://a.com?u=http://b.org/",
        "http://" + "a." * 50_000 + "com/fr/",
    ]
    pages = [
        (n, url, "<!--" * 100_000 if n == 0 else None) for n, url in enumerate(urls)
    ]
    assert collect_summary(run_url_filter(spark, pages)) == list(map(by_rules, urls))


def test_link_resolution_matches_urljoin(spark):
    base_url = "https://a.net/x/y/z?q=1"
    links = [
        "http://b.net/",
        "//c.net/p",
        "/p?r=2",
        "p",
        "./p/q",
        "../p",
        "../../../p#f",
        "?r=2",
    ]
    resolved = (
        spark.range(1)
        .select(*(resolve(F.lit(base_url), F.lit(link)) for link in links))
        .first()
    )
    assert list(resolved) == [urljoin(base_url, link) for link in links]


def test_extracts_alias_links_from_html(spark):
    html = """<LINK href='/a?x=1&amp;y=2' REL=canonical><link rel="stylesheet" href="/no">
        <!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>
        <meta content="0; URL='/b'" http-equiv="Refresh"/><meta http-equiv="refresh" content="30">"""
    assert spark.range(1).select(extract_alias_links(F.lit(html))).first()[0] == [
        "/a?x=1&y=2",
        "/b",
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    canonical_link = '<link rel="canonical" href="{}">'.format
    pages = [
        (
            0,
            "http://mirror.net/a",
            canonical_link("https://example.org/es/never-crawled"),
        ),
        (
            1,
            "http://short.net/1",
            '<meta http-equiv="refresh" content="0;url=//www.mirror.net/a/?utm_source=x#top">',
        ),
        (2, "http://good.org/", canonical_link("http://mirror.net/a")),
        (3, "http://mirror.net/b", canonical_link("http://good.org/b")),
        (4, "http://mirror.net/a?page=2", None),
        (5, None, canonical_link("http://mirror.net/a")),
    ]
    assert (
        collect_column(run_url_filter(spark, pages), "blocked_by")
        == ["example.org/es/"] * 2 + [None] * 4
    )


def test_block_propagation_matches_flood_fill_on_random_graph(spark, no_broadcasts):
    rng = random.Random(0)
    urls = [
        f"http://{rng.choices(['a.net/', 'a.com/de/', 'a.org/'], [30, 1, 2])[0]}{n}"
        for n in range(300)
    ]
    redirects = [
        *zip(urls[:40], urls[1:41]),
        *(rng.sample(urls, 2) for _ in range(130)),
    ]
    reachable = {url for url in urls if by_rules(url)[3] == "block"}
    for _ in urls:
        reachable.update(
            node
            for edge in redirects
            if not reachable.isdisjoint(edge)
            for node in edge
        )
    expected = [
        "block" if url in reachable and ".org" not in url else "allow" for url in urls
    ]
    pages = [(n, url, "") for n, url in enumerate(urls)]
    assert (
        collect_column(run_url_filter(spark, pages, redirects=redirects), "verdict")
        == expected
    )


def test_handles_rule_ties_nulls_duplicates_and_empty_tables(spark):
    pages = [
        (None, "http://a.net/", None),
        (1, "http://a.net/", None),
        (1, "http://a.net/", None),
    ]
    rules = [
        ("block", "a.net", "/"),
        ("allow", "A.net", "/"),
        ("block", None, "/"),
        ("block", "a.net", None),
    ]
    assert (
        collect_summary(run_url_filter(spark, pages, rules, [(None, None)]))
        == [("a.net", "/", "a.net/", "allow")] * 3
    )
    assert collect_column(run_url_filter(spark, pages, []), "verdict") == ["allow"] * 3
    assert run_url_filter(spark, []).isEmpty()
    with pytest.raises(ValueError):
        run_url_filter(spark, pages, [("deny", "a.net", "/")])

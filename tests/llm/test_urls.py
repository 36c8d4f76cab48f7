"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import urljoin

from starmart.llm.queries import URL_RULES
from starmart.llm.urls import (
    build_alias_links,
    infer_redirects,
    apply_url_rules,
    extract_page_links,
)
from tests.llm.corpus import sort_rows, preserves_extra_columns, add_extra_columns
from tests.support import get_final_plan, rows

RULE_SCHEMA = "host string, path string, verdict string"
LINK_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence(table):
    long_host = "a." * 5000 + "com"
    expected = [
        (
            "http://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/?u=http://b.org/", "É.com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie.net/x", "tie.net", "/x", "tie.net/", "allow"),
        (f"://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*URL_RULES, ("Tie.net", "/", "allow"), ("tie.net", "/", "block")]
    rules += [(None, "", "block"), ("org", None, "block")]
    pages_df = add_extra_columns(
        table("url string", [row[:1] for row in expected]), "host", "verdict"
    )
    verdicts_df = apply_url_rules(
        pages_df, table(RULE_SCHEMA, rules), table(LINK_SCHEMA, [])
    )
    assert rows(verdicts_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )
    assert preserves_extra_columns(verdicts_df)


def test_verdicts_match_union_find_on_random_graph(table):
    rng = random.Random(1)
    urls = [
        f"http://h{n}.{rng.choice(['net/'] * 12 + ['com/de/', 'com/fr/'])}"
        for n in range(500)
    ]
    links = [rng.sample(urls, 2) for _ in range(260)]
    parents = {}

    def find_root(url):
        return find_root(parents[url]) if url in parents else url

    for source, target in links:
        if find_root(source) != find_root(target):
            parents[find_root(source)] = find_root(target)
    expected = []
    for url in urls[:400]:
        blocked_aliases = [
            other[7:]
            for other in urls
            if other.endswith("/de/") and find_root(other) == find_root(url)
        ]
        alias = (
            min(blocked_aliases) if blocked_aliases and url.endswith("net/") else None
        )
        expected.append(
            (url, "block" if alias or url.endswith("/de/") else "allow", alias)
        )
    verdicts_df = apply_url_rules(
        table("url string", zip(urls[:400])),
        table(RULE_SCHEMA, URL_RULES),
        table(LINK_SCHEMA, links),
    )
    assert rows(verdicts_df, "url", "verdict", "blocked_alias") == sort_rows(expected)


def test_block_propagates_to_aliases_unless_explicitly_allowed(table):
    links = [(f"http://hop.net/{n}", f"https://HOP.net/{n + 1}#top") for n in range(6)]
    links += [
        ("http://hop.net/6", "http://a.com/fr/"),
        ("http://a.com/fr/", "http://uncrawled.com/de/"),
    ]
    links += [
        ("http://b.com/de/", "http://target.net/"),
        ("http://x.net/", "http://y.net/"),
        ("http://x.net/",) * 2,
    ]
    links += [
        (source, target)
        for source in ("http://b.com/de/", "http://x.net/")
        for target in (None, "junk")
    ]
    expected = [
        ("http://a.com/fr/", "allow", None),
        ("http://b.com/de/", "block", None),
        ("http://hop.net/0", "block", "uncrawled.com/de/"),
        ("http://hop.net/0?other", "allow", None),
        ("http://target.net/", "block", "b.com/de/"),
        ("http://x.net/", "allow", None),
        ("junk", "allow", None),
    ]
    pages_df = table("url string", [row[:1] for row in expected])
    verdicts_df = apply_url_rules(
        pages_df, table(RULE_SCHEMA, URL_RULES), table(LINK_SCHEMA, links)
    )
    assert rows(verdicts_df, "url", "verdict", "blocked_alias") == expected
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(verdicts_df)
    )


def test_extracts_links_from_canonical_and_refresh_tags_only(table):
    html = """<!-- <link rel=canonical href=/comment> --><script>'<link rel=canonical href=/script>'</script>
        <LINK HREF='/one?a=1&amp;b=2' REL="alternate Canonical"/><link rel="stylesheet" href="/style">
        <link rel=canonical data-href="/no" href=/two><link rel="canonical" href=""><a rel=canonical href=/anchor>
        <meta content="0; URL='/three'" http-equiv="Refresh"><meta http-equiv="refresh" content="30">"""
    long_html = (
        "<p>text</p>" * 100_000 + "<link rel=canonical href=/end><!--" + "x" * 100_000
    )
    pages_df = table(
        "url string, html string",
        zip((f"http://{name}.net/" for name in "abc"), (html, long_html, None)),
    )
    targets = [
        "http://a.net/one?a=1&b=2",
        "http://a.net/three",
        "http://a.net/two",
        "http://b.net/end",
    ]
    assert [
        target for target, in rows(extract_page_links(pages_df), "target")
    ] == targets


def test_relative_url_resolution_matches_urljoin(table):
    bases = ["http://a.net", "http://a.net/b/c/d?q=/x#f", "https://a.net/b/"]
    targets = "g ./g g/ /g //o.net/g ?y #s ../g ../../../g .. g/./h/../i?a/../b ftp://z/".split()
    cases = [(base, target) for base in bases for target in targets]
    pages_df = table(
        "url string, html string",
        [(base, f'<link rel="canonical" href="{href}">') for base, href in cases],
    )
    assert rows(extract_page_links(pages_df)) == sorted(
        (base, urljoin(base, target)) for base, target in cases
    )


def test_urls_redirect_to_normalized_form(table):
    expected_redirects = [
        ("HTTP://me:x@A.net.:80", "http://a.net/"),
        ("https://a.net:443/b/../c/./d#top", "https://a.net/c/d"),
        ("http://a.net/%64%7e%2F%zz+é%/%2e%2E/x%2564", "http://a.net/x%2564"),
        ("http://a.net/%64%7e%2F%zz+é%", "http://a.net/d~%2F%zz+é%"),
        ("http://a.net/?utm_source=x&page=2&gclid=1", "http://a.net/?page=2"),
        *[("http://a.net/?UTM_medium", "http://a.net/")] * 2,
    ]
    unchanged_urls = [
        "http://a.net:443/",
        "https://a.net:80/b.#c",
        "http://a.net/?gclids=1&u=/../",
        "a.net:80",
        "",
        None,
    ]
    urls_df = table(
        "url string",
        [
            (url,)
            for url in [*unchanged_urls, *(source for source, _ in expected_redirects)]
        ],
    )
    assert rows(
        infer_redirects(add_extra_columns(urls_df, "source", "target"))
    ) == sorted(expected_redirects)


def test_unnormalized_urls_do_not_bypass_block_rules(table):
    expected = [
        ("http://a.com./de/", "block", "a.com/de/"),
        ("http://a.com:80/fr/", "allow", None),
        ("http://a.com:8080/de/", "allow", None),
        ("http://b.com/x/../%64e/", "block", "b.com/de/"),
        ("http://mirror.net/", "block", "c.com/de/"),
        ("http://mirror.net/?utm_source=feed", "block", "c.com/de/"),
    ]
    html_by_url = {
        "http://mirror.net/": "<link rel=canonical href=https://c.com:443/de/>"
    }
    pages_df = table(
        "url string, html string", [(url, html_by_url.get(url)) for url, *_ in expected]
    )
    verdicts_df = apply_url_rules(
        pages_df, table(RULE_SCHEMA, URL_RULES), build_alias_links(pages_df)
    )
    assert rows(verdicts_df, "url", "verdict", "blocked_alias") == expected


def test_empty_tables(table):
    pages_df = table("url string, html string", [])
    assert (
        rows(
            apply_url_rules(
                pages_df, table(RULE_SCHEMA, []), extract_page_links(pages_df)
            )
        )
        == []
    )
    assert rows(build_alias_links(pages_df)) == []

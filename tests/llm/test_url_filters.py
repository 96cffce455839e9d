"""Tests for URL filtering. All URLs and pages are synthetic."""

import itertools
import random
import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from featureworks.llm.jobs import URL_RULES
from featureworks.llm.url_filters import filter_urls, create_rule_table
from featureworks.llm.urls import extract_declared_targets, resolve_url
from tests.frames import collect_by_key, make_df, values
from tests.llm.corpus import lower_ascii, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def reference_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    parts = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host, path = lower_ascii(parts[1]), parts[2]
    matching_rules = [
        (-len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = min(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    rules = [
        *URL_RULES,
        ("block", "a.org", "/f"),
        ("block", "example.net", "/en/"),
        ("block", "b.example.com", ""),
    ]
    hosts = [
        "net",
        "x.net",
        "xnet",
        "A.Example.NET",
        "myexample.net",
        "b.example.com",
        "a.org",
    ]
    hosts += ["É.org", "x.net:80", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/1",
        "/EN/",
        "/de/x?y=/en/",
        "/fr/#/de/",
        "?/en/",
        "#x",
        "/x://example.com/de/",
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [
        None,
        "",
        "example.net/de/",
        "://net/",
        "a\n://x.net/\n",
        "http://" + "a." * 5000 + "net/" + "x" * 100_000,
    ]
    pages_df = with_conflicting_columns(
        make_df(PAGES_SCHEMA, [(None, url, None) for url in urls] * 2)
    )
    result_df = filter_urls(
        pages_df,
        create_rule_table(spark, [*rules, ("maybe", "org", "/"), ("block", None, "/")]),
        None,
        False,
    )
    expected = Counter(reference_url_verdict(url, rules) for url in urls * 2)
    # A variant of a blocked URL inherits the block unless it matches a rule directly.
    direct_verdicts = [
        (row.host, row.path, row.rule, "allow" if row.blocked_through else row.verdict)
        for row in result_df.collect()
    ]
    assert Counter(direct_verdicts) == expected


def test_verdicts_on_random_link_graph_match_reference(spark):
    rng = random.Random(0)
    sites = rng.choices(["spam.net/", "example.net/en/", "a.test/"], [3, 1, 16], k=400)
    urls = [f"https://{site}{page_id}" for page_id, site in enumerate(sites)]
    canonical_urls = {url: rng.choice(urls) for url in urls[:300] if rng.random() < 0.4}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(50)]
    aliases = {url: {url} for url in urls}
    for source, target in [*canonical_urls.items(), *redirects]:
        component = aliases[source] | aliases[target]
        aliases |= dict.fromkeys(component, component)
    direct_verdicts = {
        url: verdict
        for url in urls
        for *_, rule, verdict in [reference_url_verdict(url, URL_RULES)]
        if rule
    }
    inherited_verdicts = {
        url: min(
            (
                direct_verdicts[alias]
                for alias in aliases[url]
                if alias in direct_verdicts
            ),
            default="allow",
        )
        for url in urls
    }
    expected = {
        page_id: direct_verdicts.get(url, inherited_verdicts[url])
        for page_id, url in enumerate(urls[:300])
    }
    assert (
        sum(
            verdict == "block" and urls[page_id] not in direct_verdicts
            for page_id, verdict in expected.items()
        )
        > 20
    )

    rows = [
        (
            n,
            url,
            canonical_link_html(canonical_urls[url]) if url in canonical_urls else None,
        )
        for n, url in enumerate(urls[:300])
    ]
    redirects_df = make_df("source string, target string", redirects)
    result_df = filter_urls(
        make_df(PAGES_SCHEMA, rows), create_rule_table(spark, URL_RULES), redirects_df
    )
    assert collect_by_key(result_df, "page_id", "verdict") == expected


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    refresh_html = "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//a.test/1'\">"
    expected_verdicts = {
        ("https://spam.net/x", canonical_link_html("http://a.test/1")): "block",
        ("https://a.test/1?utm_source=feed#top", None): "block",
        ("https://b.test/2", refresh_html): "block",
        ("https://www.b.test/2/index.html", ""): "block",
        ("https://short.test/q", None): "block",
        ("https://c.test/", canonical_link_html("https://never-crawled.net/")): "block",
        ("https://a.test/1?page=2", None): "allow",
        (
            "https://d.test/",
            f"<!-- {canonical_link_html('https://spam.net/x')} -->",
        ): "allow",
        ("https://example.net/en/1", canonical_link_html("https://e.test/")): "allow",
        ("https://example.net/de/1", canonical_link_html("../en/1")): "block",
        ("https://e.test/", canonical_link_html("https://example.net/de/1")): "allow",
        (None, canonical_link_html("https://spam.net/x")): "allow",
    }
    hops = [
        "https://short.test/q",
        *(f"https://hop{n}.test/" for n in range(5)),
        "https://b.test/2",
        None,
    ]
    redirects_df = make_df("source string, target string", itertools.pairwise(hops))
    pages_df = make_df(
        PAGES_SCHEMA, [(n, *page) for n, page in enumerate(expected_verdicts)]
    )
    actual = collect_by_key(
        filter_urls(pages_df, create_rule_table(spark, URL_RULES), redirects_df),
        "page_id",
        "verdict",
        "blocked_through",
    )
    assert [actual[n][0] for n in range(len(expected_verdicts))] == list(
        expected_verdicts.values()
    )
    assert [actual[n][1] for n in (0, 4, 5, 6)] == [
        None,
        "spam.net/x",
        "never-crawled.net/",
        None,
    ]


def test_resolve_url_matches_urljoin():
    base = "https://h.test/a/b/c?x=1"
    links = [
        "d",
        "./d",
        "../d",
        "../../../d",
        "..",
        ".",
        "/d/../e",
        "?y=2",
        "d?u=../v#w",
    ]
    links += ["//o.test/d", "http://o.test"]
    actual = values(make_df("link string", links), resolve_url(col("link"), lit(base)))
    assert actual == [urljoin(base, link) for link in links]


def test_extracts_targets_only_from_canonical_links_and_meta_refresh():
    html = """<link href='/a?b=1&amp;c=2' rel='Canonical nofollow'/><link rel=stylesheet href=/s><link rel=canonical>
        <script>w('<link rel=canonical href=/no>')</script><meta http-equiv="refresh" content="30"><a rel=canonical
        href=/no><meta content="5;url=next" http-equiv="refresh"><!-- <link rel=canonical href=/no>"""
    pages_df = make_df("html string", [html, None, "<!--" * 50_000])
    actual = values(pages_df, extract_declared_targets(col("html"), lit("http://h/")))
    assert actual == [["http://h/a?b=1&c=2", "http://h/next"], [], []]


def test_handles_empty_page_or_rule_table(spark):
    assert (
        filter_urls(
            make_df(PAGES_SCHEMA, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    pages_df = make_df(PAGES_SCHEMA, [(1, "http://x.net/", None)])
    assert values(filter_urls(pages_df, create_rule_table(spark, [])), "verdict") == [
        "allow"
    ]

"""Test URL rule matching and block propagation across aliases. All hosts and pages are synthetic."""

import random

import pytest

from barsieve.llm.queries import URL_RULES
from barsieve.llm.url_filter import (
    RULES_SCHEMA,
    extract_declared_aliases,
    classify_urls,
)
from tests.llm.made_up_text import to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def judge(frame):
    def classify(pages, rules=URL_RULES, redirects=()):
        pages_df = frame(PAGES_SCHEMA, pages).selectExpr(
            "*", "1 AS host", "2 AS node", "3 AS verdict"
        )
        redirects_df = frame("url string, target string", redirects)
        return classify_urls(
            pages_df, frame(RULES_SCHEMA, rules), redirects_df
        ).collect()

    return classify


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(judge):
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/1": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://internet/?u=http://a.net/": ("internet", "/", None, "allow"),
        "http://É.org?/fr/": ("É.org", "", None, "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test", "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [("block", "tie.test", None), ("allow", "TIE.test", "")]
    edge_case_rules += [("block", None, "/"), (None, "org", "")]
    rows = judge(
        [(None, url, None) for url in expected] * 2, [*URL_RULES, *edge_case_rules]
    )
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(url, *rest) for url, rest in expected.items()] * 2
    )


def test_blocks_propagate_to_aliases_but_not_through_allowlisted_urls(judge):
    refresh_html = (
        "<p>filler</p>" * 50_000
        + "<META http-equiv=Refresh content='0; URL=//s.test/0'>"
    )
    pages = [
        (1, "http://a.test/", make_canonical_link("https://spam.net/x")),
        (2, "http://b.test/", refresh_html),
        (3, "https://B.test:443?utm_source=feed#top", ""),
        (4, "http://spam.net/y", make_canonical_link("http://good.org/fr/")),
        (5, "http://good.org/fr/", make_canonical_link("http://spam.net/y")),
        (6, "http://mirror.test/", make_canonical_link("http://good.org/fr/")),
        (7, "http://c.test/", f"<!-- {make_canonical_link('http://spam.net/x')} -->"),
        (8, "http://spam.net/z", make_canonical_link("http://c.test/?id=2")),
        (9, "http://c.test/?id=2", None),
        (10, None, make_canonical_link("http://spam.net/x")),
    ]
    redirect_cycle = [
        (f"http://s.test/{n}", f"http://s.test/{(n + 1) % 9}") for n in range(9)
    ]
    rows = judge(
        pages,
        redirects=[*redirect_cycle, ("http://s.test/5", "http://a.test"), (None, "x")],
    )
    blocked = {row.page_id: row.blocked_by for row in rows if row.verdict == "block"}
    assert blocked == dict.fromkeys([1, 2, 3, 4, 8, 9], "net/")
    assert len(rows) == len(pages)


@pytest.mark.parametrize("n_links", [150, 260])
def test_blocked_pages_match_union_find_on_random_graph(judge, n_links):
    rng = random.Random(n_links)
    suffixes = rng.choices(["net/", "org/fr/", "test/"], [1, 3, 16], k=300)
    urls = [f"http://site{n}.{suffix}" for n, suffix in enumerate(suffixes)]
    links = [rng.choices(range(300), k=2) for _ in range(n_links)]
    parent = list(range(300))

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for a, b in links:
        if "org/fr/" not in (suffixes[a], suffixes[b]):
            parent[find_root(a)] = find_root(b)
    blocked_roots = {
        find_root(n) for n, suffix in enumerate(suffixes) if suffix == "net/"
    }
    # Some URLs are intermediate hops with no page. About half of the links are canonical tags.
    declared = [link for link in links[::2] if link[0] < 250]
    redirects = [(urls[a], urls[b]) for a, b in links if [a, b] not in declared]
    html = [
        "".join(make_canonical_link(urls[b]) for a, b in declared if a == n)
        for n in range(250)
    ]
    rows = judge(zip(range(250), urls, html), redirects=redirects)
    blocked = {row.page_id for row in rows if row.verdict == "block"}
    assert blocked == {n for n in range(250) if find_root(n) in blocked_roots}
    assert suffixes[:250].count("net/") + 5 < len(blocked) < 200


def test_aliases_are_resolved_against_base_url():
    html = f"""<base href="/d/">{make_canonical_link("../p?a=1&amp;b=2&copy=3")}{make_canonical_link("http://[bad")}
        <script>{make_canonical_link("/script")}</script><meta http-equiv="refresh" content="30">
        <link rel=stylesheet href=style.css><LINK HREF=q REL='x Canonical'>"""
    aliases = extract_declared_aliases("http://a.test/x/y", html)
    assert aliases == ["http://a.test/d/q", "http://a.test/p?a=1&b=2&copy=3"]


def test_handles_empty_pages_or_rules(judge):
    assert judge([]) == []
    assert [row.verdict for row in judge([(1, "http://a.net/", "")], rules=[])] == [
        "allow"
    ]

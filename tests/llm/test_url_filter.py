"""All URLs and pages in these tests are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from leadlink.llm.queries import URL_RULES, url_verdicts
from leadlink.llm.url_filter import classify_urls, resolve_url
from tests.helpers import assert_same_rows, create_df, to_tuples, read_arrow_table
from tests.llm.corpora import with_extra_columns


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages = with_extra_columns(
        create_df(spark, page_rows, "page_id long, url string, html string"),
        "host",
        "verdict",
    )
    rules = create_df(spark, rules, "verdict string, host string, path string")
    return classify_urls(
        pages, rules, create_df(spark, redirects, "url string, location string")
    ).orderBy("page_id")


def html_with_canonical_link(link: str) -> str:
    return f'<html><link rel="canonical" href="{link}"></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://bare.net?x=/": ("bare.net", "", None, "allow"),
        "http://port.net:8080/a": ("port.net:8080", "/a", None, "allow"),
        "http://tie.io/a": ("tie.io", "/a", "tie.io", "allow"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "file:///a.net/": ("", "/a.net/", None, "allow"),
        "example.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("block", "TIE.io", None),
        ("allow", "tie.io", ""),
        ("block", None, "/"),
        ("maybe", "com", "/"),
    ]
    classified_df = run_url_filter(
        spark,
        [(url, None) for url in cases] * 2,
        [*URL_RULES, *URL_RULES, *edge_case_rules],
    )
    assert (
        to_tuples(classified_df.select("host", "path", "rule", "verdict"))
        == [*cases.values()] * 2
    )


def test_verdicts_propagate_to_aliases_and_allow_takes_precedence(spark):
    blocked = ("block", "alias")
    allowed = ("allow", "alias")
    unrelated = ("allow", "default")
    cases = [
        (
            "http://a.com/1",
            " " * 500_000 + html_with_canonical_link("https://never-crawled.net/x"),
            blocked,
        ),
        (
            "http://a.com/dir/2",
            "<META content='0; URL=../1' http-equiv=Refresh>",
            blocked,
        ),
        ("https://www.a.com/dir/2/?utm_source=feed#top", "", blocked),
        (
            "http://spam.net/1",
            html_with_canonical_link("//b.com/?x=1&amp;y=2"),
            ("block", "rule"),
        ),
        ("http://b.com?x=1&y=2", None, blocked),
        ("http://b.com?x=2", None, unrelated),
        ("http://hop0.com/", None, blocked),
        ("http://c.com/", html_with_canonical_link("http://mirror.net/c"), allowed),
        (
            "http://mirror.net/c",
            html_with_canonical_link("http://good.org/fr/c"),
            ("block", "rule"),
        ),
        (
            "http://good.org/fr/c",
            html_with_canonical_link("http://good.org/fr/c"),
            ("allow", "rule"),
        ),
        (
            "http://d.com/",
            f"<!-- {html_with_canonical_link('http://x.net/')} --><script>{html_with_canonical_link('http://x.net/')}",
            unrelated,
        ),
        (
            "http://e.com/",
            '<link rel="stylesheet" href="http://cdn.net/a.css">',
            unrelated,
        ),
        (None, html_with_canonical_link("http://x.net/"), unrelated),
    ]
    redirect_chain = [
        (f"http://hop{i}.com/", f"http://hop{i + 1}.com/") for i in range(20)
    ]
    redirects = [
        *redirect_chain,
        ("http://hop20.com/", "http://end.net/"),
        (None, "http://e.com/"),
        ("http://e.com/", None),
    ]
    classified_df = run_url_filter(
        spark, [case[:2] for case in cases], redirects=redirects
    )
    assert to_tuples(classified_df.select("verdict", "reason")) == [
        case[2] for case in cases
    ]


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//h/g",
        "?y",
        "#s",
        "g?y#s",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
        "https://z/k",
    ]
    cases = [
        (base, link) for base in ("http://a/b/c/d?q=/1", "http://a/") for link in links
    ]
    resolved_df = create_df(spark, cases, "base string, link string").select(
        resolve_url(F.col("base"), F.col("link"))
    )
    assert to_tuples(resolved_df) == [(urljoin(*case),) for case in cases]


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert (
        run_url_filter(spark, [("http://a.net/", None)], rules=[]).first().verdict
        == "allow"
    )


def test_sample_page_verdicts_match_brute_force(spark, medium_dir):
    expected = []
    for page in read_arrow_table(medium_dir, "pages").to_pylist():
        _, host, path, _, _ = urlsplit(page["url"])
        matching_rules = [
            (suffix + prefix, verdict)
            for verdict, suffix, prefix in URL_RULES
            if f".{host.lower()}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host.lower(), path, *longest_match))
    assert_same_rows(
        url_verdicts(spark, medium_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )

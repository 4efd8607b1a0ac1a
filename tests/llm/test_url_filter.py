"""All URLs and blocklists in this module are synthetic test data."""

import posixpath
from collections import Counter
from urllib.parse import quote, unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_multiset, make_pages_df
from tickerloom.llm.queries import url_verdicts
from tickerloom.llm.url_filter import (
    Rule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "ab.test", "/"),
    Rule("block", "test", "/abc"),
]


def test_uses_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "https://WWW.Example.ORG/en/17?x=/a#b": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "https://example.org?/en/1": ("example.org", "", None, "allow"),
        "https://ab.test/abc": ("ab.test", "/abc", "test/abc", "block"),
        "x://É.net/A\nb://c": ("É.net", "/A\nb://c", None, "allow"),
        "http://www.bad.test/a/?utm_source=x": ("www.bad.test", "/a/", None, "block"),
        "http://bad.test/b": ("bad.test", "/b", None, "allow"),
        "http://long.test/"
        + "a/" * 100_000: ("long.test", "/" + "a/" * 100_000, None, "allow"),
        "bad.test/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 7, 7)]
    blocklist = [
        (0, url)
        for url in [
            "https://bad.test/a",
            "https://bad.test/a",
            "https://example.org/en/2",
            "",
            None,
        ]
    ]

    verdicts_df = classify_urls(
        make_pages_df(spark, rows), make_pages_df(spark, blocklist), RULES
    )

    assert to_multiset(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((n, *cases[url]) for n, url in rows)


def test_equivalent_urls_share_canonical_url(spark):
    equivalent_urls = [
        "http://site.test/a/b+c?p=1&q=2",
        "HTTPS://someone@WWW.Site.Test.:443//a/./x/../%62+c/?q=2&utm_medium=m&p=1#top",
    ]
    distinct_urls = [
        "http://site.test:8080/a/b+c?p=1&q=2",
        "http://site.test/A/b+c?p=1&q=2",
        "http://site.test/100%",
    ]

    counts = to_multiset(
        make_pages_df(spark, list(enumerate(equivalent_urls + distinct_urls))).select(
            canonical_url("url")
        )
    )

    assert counts.pop(("site.test/a/b+c?p=1&q=2",)) == 2
    assert len(counts) == 3


@pytest.mark.parametrize("bits_per_url", [0.01, 16])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(spark, bits_per_url):
    urls_df = spark.range(9000).selectExpr(
        "id AS page_id", "concat('http://site.test/', IF(id % 3 = 0, 0, id)) AS url"
    )
    blocklist_df = spark.range(0, 9000, 5).selectExpr(
        "concat('https://www.site.test/', id) AS url"
    )

    blocked_df = classify_urls(urls_df, blocklist_df, bits_per_url=bits_per_url).filter(
        "verdict = 'block'"
    )

    assert to_multiset(blocked_df, "page_id") == Counter(
        (n,) for n in range(9000) if n % 3 == 0 or n % 5 == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(110_000).selectExpr(
        "id", "concat('site.test/', id) AS canonical_url"
    )
    num_blocks = 10_000 * 16 // 512

    candidates_df = probe_bloom_filter(
        urls_df,
        build_bloom_filter(urls_df.filter("id < 10000"), num_blocks),
        num_blocks,
    ).filter("possible")

    assert candidates_df.filter("id < 10000").count() == 10_000
    assert 0 < candidates_df.filter("id >= 10000").count() < 200


def page_of(url: str) -> tuple:
    """Return a URL's canonical (host, path, query parameters), computed with the standard library."""
    parts = urlsplit(url)
    query_params = sorted(
        pair
        for pair in parts.query.split("&")
        if pair and not pair.startswith(("utm_", "ref="))
    )
    return (
        parts.hostname.removeprefix("www."),
        posixpath.normpath(unquote(parts.path)),
        tuple(query_params),
    )


def respelled(url: str) -> str:
    parts = urlsplit(url)
    path = quote(parts.path).replace("e", "%65")
    return f"HTTP://{parts.hostname.upper()}:80/x/..{path}/?utm_medium=list&{parts.query}#listed"


def test_sample_verdicts_match_brute_force_with_non_canonical_blocklist(
    spark, sample_corpus
):
    rules = {"org/": "allow", "com/fr/": "allow"} | dict.fromkeys(
        ["example.org/es/", "example.org/en/1", "com/de/"], "block"
    )
    pages = pq.read_table(
        f"{sample_corpus}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    urls = [page["url"] for page in pages]
    blocklist = [
        *map(respelled, urls[::3]),
        *(url.replace(".example.", ".elsewhere.") for url in urls),
    ]

    verdicts_df = url_verdicts(
        spark, sample_corpus, make_pages_df(spark, list(enumerate(blocklist)))
    )

    expected = Counter()
    blocked_keys = set(map(page_of, blocklist))
    for page in pages:
        host, path = urlsplit(page["url"]).netloc.lower(), urlsplit(page["url"]).path
        domains = [
            host.split(".", num_splits)[-1] for num_splits in range(host.count(".") + 1)
        ]
        matching_rules = (
            rule
            for rule in rules
            for domain in domains
            if (domain + path).startswith(rule)
        )
        rule = max(matching_rules, key=len, default=None)
        verdict = rules.get(
            rule, "block" if page_of(page["url"]) in blocked_keys else "allow"
        )
        expected[page["page_id"], host, path, rule, verdict] += 1
    assert (
        to_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert {row[3:] for row in expected} == {
        *rules.items(),
        (None, "allow"),
        (None, "block"),
    }
    assert set(blocklist).isdisjoint(urls)


def test_empty_tables(spark):
    pages_df = make_pages_df(spark, [(1, "http://site.test/")])

    assert classify_urls(make_pages_df(spark, []), pages_df, RULES).isEmpty()
    assert classify_urls(pages_df, make_pages_df(spark, [])).first().verdict == "allow"
